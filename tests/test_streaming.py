"""Streams end with the batch results, across stops and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from orderlake.plans import queries
from orderlake.operators import feed, marts, synth
from orderlake.schemas import  RAW_ORDERS
from orderlake.sources.tables import read_order_feed
from orderlake.streaming import feed as stream_feed
from orderlake.streaming import landing

from .helpers import assert_same_rows, spark_rows


def landed_orders(spark):
    """Generated raw orders whose copies are identical, with arrival times; any
    surviving copy then gives the same cleaned rows."""
    orders = spark.range(3000).select((F.col("id") + 1).alias("o_orderkey"))
    dirty = synth.generate_dirty_orders(orders, seed=9, as_of=dt.date(2025, 6, 30))
    arrival = F.to_timestamp(F.date_add(F.lit(dt.date(2025, 1, 1)), (F.abs(F.hash("order_id", "email")) % 200).cast("int")))
    return dirty.withColumn("ingested_at", arrival).select(*[f.name for f in RAW_ORDERS.fields])


def land_in_parts(df, folder, parts):
    df.repartitionByRange(parts, "ingested_at").write.mode("overwrite").parquet(folder)


def run(query):
    query.awaitTermination()


def test_feed_stream_matches_batch(spark, data_root, tmp_path):
    feed_df = read_order_feed(spark, os.path.join(data_root, "sf0.01"))
    landing_dir = str(tmp_path / "landing")
    feed_df.repartition(4).write.parquet(landing_dir)
    valid, quarantine = str(tmp_path / "valid"), str(tmp_path / "quarantine")
    ck = str(tmp_path / "ck")
    for q in stream_feed.start_feed_ingest(spark, landing_dir, valid, quarantine, ck, available_now=True, max_files_per_trigger=1):
        run(q)
    assert_same_rows(spark_rows(spark.read.parquet(valid)), spark_rows(feed.parse_order_feed(feed_df)))
    assert_same_rows(spark_rows(spark.read.parquet(quarantine)), spark_rows(feed.feed_quarantine(feed_df)))
    # A restart with nothing new adds nothing.
    for q in stream_feed.start_feed_ingest(spark, landing_dir, valid, quarantine, ck, available_now=True):
        run(q)
    assert spark.read.parquet(valid).count() == feed.parse_order_feed(feed_df).count()


def test_raw_ingest_counts_each_row_once(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    table, ck = str(tmp_path / "raw"), str(tmp_path / "ck")
    for _ in range(2):
        run(landing.start_raw_ingest(spark, data_dir, table, ck, file_glob="raw_orders.parquet", available_now=True))
    expected = spark.read.parquet(os.path.join(data_dir, "raw_orders.parquet"))
    assert_same_rows(spark_rows(spark.read.parquet(table)), spark_rows(expected))


def test_state_provider_kept_when_chosen(spark):
    key = landing.STATE_PROVIDER_KEY
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        assert landing.prefer_rocksdb_state(spark) == landing.ROCKSDB_PROVIDER
        assert spark.conf.get(key) == landing.ROCKSDB_PROVIDER
        chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        spark.conf.set(key, chosen)
        assert landing.prefer_rocksdb_state(spark) == chosen
    finally:
        if before:
            spark.conf.set(key, before)
        else:
            spark.conf.unset(key)
