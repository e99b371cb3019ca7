"""The JSON order feed parsed continuously into raw rows and a quarantine."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.feed import classify_feed, quarantined_messages, valid_messages
from orderlake.schemas import ORDER_FEED
from orderlake.streaming.landing import read_landing, start_append


def start_feed_ingest(
    spark: SparkSession,
    landing_folder: str,
    valid_path: str,
    quarantine_path: str,
    checkpoints: str,
    file_glob: str | None = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Append valid rows and quarantined messages to a Parquet table each, through
    Spark's exactly-once file sink. Both streams read the feed at their own pace."""
    messages = classify_feed(read_landing(spark, landing_folder, ORDER_FEED, file_glob, max_files_per_trigger))
    parts = {valid_path: valid_messages(messages), quarantine_path: quarantined_messages(messages)}
    return [
        start_append(rows, path, os.path.join(checkpoints, name), available_now)
        for name, (path, rows) in zip(("valid", "quarantine"), parts.items())
    ]
