"""Layer tables: any job can open them, and a write replaces them as a whole."""

import pytest
from pyspark.errors import AnalysisException

from orderlake.sources.layers import RAW, new_layout, read_layer, write_layer


def _values(df):
    return sorted(r[0] for r in df.collect())


def test_a_write_replaces_the_table(spark):
    layout = new_layout("test")
    with pytest.raises(AnalysisException):
        read_layer(spark, layout, RAW, "t")
    write_layer(spark.createDataFrame([(1,), (2,)], "v int"), layout, RAW, "t")
    write_layer(spark.createDataFrame([(3,)], "v int"), layout, RAW, "t")
    opened = spark.table(layout.table_name(RAW, "t"))
    assert opened.columns == ["v"] and _values(opened) == [3]


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    layout = new_layout("test")
    write_layer(spark.createDataFrame([(1,)], "v int"), layout, RAW, "t")
    with pytest.raises(Exception):
        write_layer(spark.createDataFrame([(0,)], "v int").selectExpr("cast(raise_error('stop') as int) as v"), layout, RAW, "t")
    assert _values(read_layer(spark, layout, RAW, "t")) == [1]


def test_table_can_be_read_and_replaced_in_one_job(spark):
    layout = new_layout("test")
    write_layer(spark.createDataFrame([(1,), (2,)], "v int"), layout, RAW, "t")
    write_layer(read_layer(spark, layout, RAW, "t").selectExpr("v * 10 AS v"), layout, RAW, "t")
    assert _values(read_layer(spark, layout, RAW, "t")) == [10, 20]
