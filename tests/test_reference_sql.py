"""Every query with a reference statement returns the statement's rows, on a
regular data size and on the small table copy with nulls, repeated rows and
repeated keys."""

import os

import pytest

from orderlake.plans import queries
from orderlake.plans.reference_sql import REFERENCE_SQL, WITHOUT_RUN_TIME_SQL

from .helpers import assert_same_rows, duckdb_over, duckdb_rows, spark_rows

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    df = getattr(queries, name)(spark, data_dir)
    con = duckdb_over(data_dir)
    assert_same_rows(spark_rows(df), duckdb_rows(con, REFERENCE_SQL[name]))


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(WITHOUT_RUN_TIME_SQL))
def test_timestamped_query_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    df = getattr(queries, name)(spark, data_dir)
    stamps = df.select("processed_timestamp").distinct().count()
    assert stamps <= 1
    con = duckdb_over(data_dir)
    expected = duckdb_rows(con, WITHOUT_RUN_TIME_SQL[name])
    assert_same_rows(spark_rows(df.drop("processed_timestamp")), expected)
