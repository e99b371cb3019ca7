"""Layer jobs: a refresh writes every table, a rerun replaces them, the marts
reconcile with each other, the feed lands each message once, and status
merges are repeatable."""

import datetime as dt
import os
import threading

from pyspark.sql import functions as F

from orderlake.operators import audit, cleanse, updates
from orderlake.operators.feed import parse_order_feed
from orderlake.plans import jobs, queries
from orderlake.schemas import FEED_ORDERS
from orderlake.sources.layers import CLEANED, QUARANTINE, RAW, Layout, new_layout, read_layer
from orderlake.sources.tables import SchemaMismatch, read_order_feed, read_raw_orders, read_status_updates


def test_refresh_twice_replaces_tables(spark, data_root, tmp_path):
    raw = read_raw_orders(spark, os.path.join(data_root, "odd"))
    layout = new_layout("test")
    first = {r["table_name"]: r["row_count"] for r in jobs.refresh_all_layers(spark, raw, layout).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.refresh_all_layers(spark, raw, layout).collect()}
    assert first == second
    assert first["raw_orders"] == raw.count()
    assert first["quality_dashboard"] == 1
    assert first["orders"] == cleanse.clean_orders(raw).count()
    deduped = cleanse.dedupe_raw(raw).count()
    rejected = read_layer(spark, layout, QUARANTINE, jobs.REJECTED_TABLE).count()
    assert rejected + first["orders"] == deduped
    funnel = read_layer(spark, layout, QUARANTINE, jobs.FUNNEL_TABLE).first()
    counts = list(funnel)
    assert counts == sorted(counts, reverse=True) and counts[-1] == first["orders"]


def test_marts_are_written_several_at_a_time(spark, monkeypatch):
    both = threading.Barrier(2)  # breaks unless two writers wait at once
    monkeypatch.setattr(jobs.marts, "build_marts", lambda clean: {"first": clean, "second": clean})
    monkeypatch.setattr(jobs, "read_layer", lambda *_: None)
    monkeypatch.setattr(jobs, "write_layer", lambda *_: both.wait(20))
    assert jobs.build_mart_tables(spark, new_layout("test")) == ["first", "second"]


def test_landing_refuses_other_schemas(spark, data_root, tmp_path):
    raw = read_raw_orders(spark, os.path.join(data_root, "sf0.001"))
    layout = new_layout("test")
    try:
        jobs.land_raw_orders(spark, raw.withColumn("quantity", F.col("quantity").cast("string")), layout)
    except SchemaMismatch as err:
        assert "quantity" in str(err)
    else:
        raise AssertionError("a string quantity was accepted")
    assert jobs.land_raw_orders(spark, raw, layout) == raw.count()
    assert read_layer(spark, layout, RAW, jobs.RAW_TABLE).count() == raw.count()


def test_marts_reconcile(spark, data_root):
    raw = read_raw_orders(spark, os.path.join(data_root, "sf0.01"))
    checks = audit.mart_reconciliation(cleanse.clean_orders(raw)).collect()
    assert len(checks) == 14
    assert all(r["passed"] for r in checks), [r for r in checks if not r["passed"]]


def test_written_cleaned_table_keeps_schema(spark, data_root, tmp_path):
    raw = read_raw_orders(spark, os.path.join(data_root, "sf0.001"))
    layout = new_layout("test")
    jobs.run_cleansing(spark, raw, layout)
    written = read_layer(spark, layout, CLEANED, jobs.CLEANED_TABLE)
    assert [f.name for f in written.schema.fields][:3] == ["order_id", "customer_id", "order_date"]
    assert written.schema["order_date"].dataType.simpleString() == "date"


def test_feed_job_splits_every_message_once(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    feed_rows = read_order_feed(spark, data_dir)
    layout = new_layout("test")
    report = jobs.ingest_order_feed(spark, feed_rows, layout)
    again = jobs.ingest_order_feed(spark, feed_rows, layout)
    assert report == again
    assert report.messages == feed_rows.count()
    valid = read_layer(spark, layout, RAW, jobs.FEED_TABLE)
    quarantined = read_layer(spark, layout, QUARANTINE, jobs.FEED_QUARANTINE_TABLE)
    assert valid.count() == report.valid and quarantined.count() == report.quarantined
    offsets = valid.select("feed_offset").unionByName(quarantined.select("feed_offset"))
    assert offsets.distinct().count() == report.messages
    assert sorted(valid.columns) == sorted(FEED_ORDERS.fieldNames())
    assert quarantined.filter(F.col("reason").isNull()).count() == 0


def test_status_merge_job_is_repeatable(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    raw = read_raw_orders(spark, data_dir)
    ups = read_status_updates(spark, data_dir)
    layout = new_layout("test")
    jobs.run_cleansing(spark, raw, layout)
    before = read_layer(spark, layout, CLEANED, jobs.CLEANED_TABLE).count()
    first = jobs.merge_status_updates(spark, ups, layout)
    merged = sorted(map(tuple, read_layer(spark, layout, CLEANED, jobs.CLEANED_TABLE).drop("processed_timestamp").collect()), key=repr)
    second = jobs.merge_status_updates(spark, ups, layout)
    again = sorted(map(tuple, read_layer(spark, layout, CLEANED, jobs.CLEANED_TABLE).drop("processed_timestamp").collect()), key=repr)
    assert first == second and first.rows == before
    assert merged == again
    clean = cleanse.clean_orders(raw)
    expected = updates.apply_status_updates(clean, ups).drop("processed_timestamp")
    assert sorted(map(tuple, expected.collect()), key=repr) == merged
    assert first.unmatched_updates == updates.unmatched_status_updates(clean, ups).count()


def test_named_tables_are_updated_in_place(spark, data_root):
    raw = read_raw_orders(spark, os.path.join(data_root, "odd"))
    layout = Layout("orderlake_test_")
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_all_layers(spark, raw, layout).collect()}
    assert spark.catalog.tableExists("orderlake_test_marts.daily_sales")
    report = jobs.merge_status_updates(spark, read_status_updates(spark, os.path.join(data_root, "odd")), layout)
    assert report.rows == counts["orders"] == spark.table("orderlake_test_cleaned.orders").count()


def test_cleaning_does_not_depend_on_partitioning(spark, data_root):
    raw = read_raw_orders(spark, os.path.join(data_root, "odd"))
    at = cleanse.CleansingRules(processed_at=dt.datetime(2025, 1, 1))
    one = cleanse.clean_orders(raw, at)
    many = cleanse.clean_orders(raw.repartition(7, "amount").sortWithinPartitions("email"), at)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


def test_refresh_with_feed_cleans_both_sources(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    raw, feed_rows = read_raw_orders(spark, data_dir), read_order_feed(spark, data_dir)
    layout = new_layout("test")
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_all_layers(spark, raw, layout, feed=feed_rows).collect()}
    assert counts["raw_orders"] == raw.count()
    assert counts["orders"] == queries.clean_all_orders(spark, data_dir).count()
    assert counts["orders"] > cleanse.clean_orders(raw).count()


def test_queries_that_load_a_layer_write_it(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = read_raw_orders(spark, folder)
    expected = {
        queries.ingest_raw_orders: raw,
        queries.clean_orders: cleanse.clean_orders(raw),
        queries.rejected_orders: cleanse.rejected_orders(raw),
        queries.ingest_order_feed: parse_order_feed(read_order_feed(spark, folder)),
        queries.apply_status_updates: updates.apply_status_updates(
            cleanse.clean_orders(raw), read_status_updates(spark, folder)
        ),
    }
    for query, rows in expected.items():
        written = query(spark, folder)
        assert written.inputFiles() and all(f"/{query.__name__}_" in f for f in written.inputFiles())
        columns = [c for c in rows.columns if c != "processed_timestamp"]
        assert written.columns == rows.columns
        assert written.select(columns).exceptAll(rows.select(columns)).isEmpty()
        assert written.count() == rows.count()


def test_refresh_from_all_sources_twice(spark, data_root):
    """Without feed messages the cleaned rows are those after the status updates, and a second run changes nothing."""
    data_dir = os.path.join(data_root, "sf0.001")
    raw, changes = read_raw_orders(spark, data_dir), read_status_updates(spark, data_dir)
    layout = new_layout("test")
    expected = updates.apply_status_updates(cleanse.clean_orders(raw), changes).drop("processed_timestamp")
    expected = sorted(map(tuple, expected.collect()), key=repr)
    for _ in range(2):
        jobs.refresh_from_all_sources(spark, raw, read_order_feed(spark, data_dir).limit(0), changes, layout)
        got = spark.table(layout.table_name(CLEANED, "orders")).drop("processed_timestamp")
        assert sorted(map(tuple, got.collect()), key=repr) == expected
    assert spark.table(layout.table_name("marts", "quality_dashboard")).first().total_records == len(expected)
