"""Incremental cleansing: raw orders are cleaned as their files land and merged
into the cleaned table by raw key.

A file stream reads what has landed since the last run. Its checkpoint records
which files are done, so rows count once whatever their arrival time says, and
a stopped run resumes where it was. Every raw row becomes a change: its cleaned
row, or a deletion marker when it fails validation. Spark's file sink appends
each batch of changes exactly once. Reading the table keeps, per raw key, the
change of the latest raw copy, so a late older copy never replaces a newer one
or brings a deleted key back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleanse
from orderlake.operators.cleanse import DEFAULT_RULES, CleansingRules
from orderlake.schemas import CLEAN_COLUMNS, CLEAN_ORDERS
from orderlake.streaming.landing import read_landing, start_append

KEY_COLUMNS = ("order_id", "customer_id", "_raw_order_date")
#: The raw date text completes the key; the rest of the raw row decides which
#: copy of a key is the latest, as it does when a whole table is cleaned.
HIDDEN_COLUMNS = ("_raw_order_date", "_order")


class IncrementalCleaner:
    """The cleaned table under ``root``, brought up to date by ``run``."""

    def __init__(self, spark: SparkSession, root: str, rules: CleansingRules = DEFAULT_RULES):
        self.spark = spark
        self.rules = rules
        self.changes = os.path.join(root, "changes")
        self.checkpoint = os.path.join(root, "checkpoint")

    def run(self, landing_folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
        """Process every raw order file that no earlier run has processed.
        Without new files the table stays as it is."""
        raw = read_landing(self.spark, landing_folder, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger)
        start_append(self._changes(raw), self.changes, self.checkpoint, available_now=True).awaitTermination()

    def _changes(self, raw: DataFrame) -> DataFrame:
        """Each raw row cleaned, or marked as a deletion."""
        others = [c for c in raw.columns if c not in (*self.rules.key, "ingested_at")]
        hidden = {"_raw_order_date": F.col("order_date"), "_order": F.struct("ingested_at", *others)}
        classified = cleanse.classify_deduplicated(raw.withColumns(hidden), self.rules)
        kept = classified.filter(F.col("reject_reason").isNull()).drop("reject_reason")
        cleaned = cleanse.cleanse_deduplicated(kept, self.rules, keep=HIDDEN_COLUMNS).withColumn("_deleted", F.lit(False))
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in CLEAN_ORDERS.fields if f.name not in KEY_COLUMNS]
        deleted = classified.filter(F.col("reject_reason").isNotNull())
        deleted = deleted.select(*empty, *KEY_COLUMNS, "_order", F.lit(True).alias("_deleted"))
        return cleaned.unionByName(deleted)

    def read(self) -> DataFrame:
        """The cleaned table as of the last run.

        Finding the latest copies sorts the whole rows of each partition. A split of
        compressed files can hold millions, so the rows are dealt evenly first,
        by their place, as copies of one key may be many."""
        changes = self.spark.read.parquet(self.changes).repartition(F.monotonically_increasing_id())
        latest = cleanse.deduplicate(changes, keys=list(KEY_COLUMNS), order_by="_order")
        return latest.filter(~F.col("_deleted")).select(*CLEAN_COLUMNS)
