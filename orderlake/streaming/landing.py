"""Streams over landing folders and the raw layer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.schemas import RAW_ORDERS

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> str:
    """Keep stateful streams' state in RocksDB unless the session chose a provider.

    Deduplication state holds every raw key ever seen and grows with the
    history, past what the default in-memory provider can hold on an
    executor; RocksDB keeps it on local disk and snapshots it to the
    checkpoint. A stream records its provider in its checkpoint, so a
    restarted stream keeps the one it started with. Returns the provider in
    effect.
    """
    chosen = spark.conf.get(STATE_PROVIDER_KEY, None)
    if chosen:
        return chosen
    spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return ROCKSDB_PROVIDER


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = RAW_ORDERS,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, under an explicit schema.

    ``file_glob`` names one table when a folder holds several: a single file
    or a folder of part files. Reading it as a pattern lets Spark take either.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        folder = os.path.join(folder, f"{file_glob[:-1]}[{file_glob[-1]}]")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by a file sink, read as a stream of its committed files."""
    return spark.readStream.schema(schema).parquet(path)


def trigger_kwargs(available_now: bool, interval: str | None) -> dict:
    if available_now:
        return {"availableNow": True}
    return {"processingTime": interval or "1 minute"}


def start_append(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_kwargs(available_now, interval))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_raw_ingest(
    spark: SparkSession,
    landing_folder: str,
    table_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append landed raw order files to the raw layer as they arrive."""
    stream = read_landing(spark, landing_folder, RAW_ORDERS, file_glob, max_files_per_trigger)
    return start_append(stream, table_path, checkpoint, available_now, name=None)
