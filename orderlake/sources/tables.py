"""Reading input tables with their declared schemas.

Inputs are read without inference and checked against the expected column
names and types; a source that differs is refused instead of coerced.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.schemas import ORDER_FEED, RAW_ORDERS, STATUS_UPDATES


class SchemaMismatch(ValueError):
    """A source's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(df: DataFrame, expected: T.StructType, what: str = "source") -> DataFrame:
    """Return ``df`` projected to ``expected``'s column order, or raise when a
    column is missing, extra, or of another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in expected.fields}
    problems = []
    for name, dtype in wanted.items():
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != dtype:
            problems.append(f"{name} is {actual[name].simpleString()}, expected {dtype.simpleString()}")
    for name in actual:
        if name not in wanted:
            problems.append(f"unexpected column {name}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_checked(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table and enforce ``schema`` on it."""
    return check_schema(spark.read.format(fmt).load(path), schema, path)


def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "raw_orders"), RAW_ORDERS)


def read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "order_feed"), ORDER_FEED)


def read_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "status_updates"), STATUS_UPDATES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other Parquet table of a data folder, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_orders_from_records(
    spark: SparkSession, records: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Raw orders from a small local collection under the explicit raw schema.

    A record is a tuple in raw column order or a mapping by column name
    (missing names are NULL). Meant for hand-made inputs such as fixes and
    examples; landed files and tables are read with ``read_raw_orders``.
    """
    names = [f.name for f in RAW_ORDERS.fields]
    rows = [tuple(r.get(n) for n in names) if isinstance(r, Mapping) else tuple(r) for r in records]
    return spark.createDataFrame(rows, RAW_ORDERS)
