"""The raw, cleaned and mart layers as tables of the session catalog.

A layer table is named ``<prefix><layer>.<table>``, and any job opens it with
``spark.table``. Every write replaces the table as a whole: the rows go to a new
table first, and the name, a view, is then switched to it. So readers never see a
half-written table, a job may read a table and replace it in one go, and a run that
stops midway leaves the table as it was. What a table held before stays in the
catalog as ``<table>__<id>`` until you drop it.

Intermediate results go to fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW = "raw"
CLEANED = "cleaned"
MARTS = "marts"
QUARANTINE = "quarantine"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Layout:
    """Names of the layers' databases, one per layer, created when missing, and the
    format of their tables (any that the session can write)."""

    prefix: str
    fmt: str = "parquet"

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"


def new_layout(purpose: str) -> Layout:
    """Databases that no other run uses."""
    return Layout(f"{purpose}_{uuid.uuid4().hex[:12]}_")


def write_layer(df: DataFrame, layout: Layout, layer: str, table: str) -> str:
    """Create or fully replace a layer table; returns the name of the table that
    now holds its rows."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layout.database(layer)}")
    name = layout.table_name(layer, table)
    written = f"{name}__{uuid.uuid4().hex}"
    df.write.format(layout.fmt).saveAsTable(written)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {written}")
    return written


def read_layer(spark: SparkSession, layout: Layout, layer: str, table: str) -> DataFrame:
    return spark.table(layout.table_name(layer, table))


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and staged tables.

    It is the cluster's ``spark.checkpoint.dir``; when that is unset, the
    context's checkpoint directory, and last a folder under the warehouse
    directory, which a cluster also keeps on shared storage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, "_orderlake_state")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the state root for one run of one job."""
    return os.path.join(state_root(spark), purpose, uuid.uuid4().hex)


def saved(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as Parquet under the state root and read back:
    later steps read only the columns they need, and a lost executor costs no
    recomputation. The shuffle files behind it are removed once it is written.
    ``compression`` is the session's unless given."""
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
