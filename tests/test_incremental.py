"""Incremental cleansing ends equal to cleansing the whole table at once,
whatever the order in which files land, and processes every file once."""

import datetime as dt
import os

from orderlake.operators import cleanse
from orderlake.plans.incremental import IncrementalCleaner
from orderlake.sources.tables import read_raw_orders

from .helpers import assert_same_rows, spark_rows
from .rows import raw_frame

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 5, 1)


def order(order_id, at, **values):
    return dict(order_id=order_id, customer_id="c", order_date="2024-01-01", ingested_at=at) | values


def without_time(df):
    return df.drop("processed_timestamp")


def test_parts_landing_in_any_order_equal_the_whole_table(spark, data_root, tmp_path):
    raw = read_raw_orders(spark, os.path.join(data_root, "odd"))
    landing = str(tmp_path / "landing")
    cleaner = IncrementalCleaner(spark, str(tmp_path / "table"))
    for part in (2, 0, 1):  # arrival times of later parts are equal, earlier and later
        raw.where(f"pmod(xxhash64(phone, status), 3) = {part}").write.mode("append").parquet(landing)
        cleaner.run(landing)
    assert_same_rows(spark_rows(without_time(cleaner.read())), spark_rows(without_time(cleanse.clean_orders(raw))))
    before = spark_rows(cleaner.read())
    cleaner.run(landing)
    assert spark_rows(cleaner.read()) == before


def test_late_older_copies_change_nothing(spark, tmp_path):
    landing = str(tmp_path / "landing")
    cleaner = IncrementalCleaner(spark, str(tmp_path / "table"))
    raw_frame(spark, [order("a", T2, status="Delivered"), order("b", T3, email="broken")]).write.parquet(landing)
    cleaner.run(landing)
    late = [order("a", T1, status="Pending"), order("b", T1), order("c", T2), order("d", T1)]
    raw_frame(spark, late).write.mode("append").parquet(landing)
    cleaner.run(landing)
    assert {(r.order_id, r.status) for r in cleaner.read().collect() if r.order_id in "ab"} == {("a", "Delivered")}
    assert {r.order_id for r in cleaner.read().collect()} == {"a", "c", "d"}


def test_later_invalid_copy_removes_the_key(spark, tmp_path):
    landing = str(tmp_path / "landing")
    cleaner = IncrementalCleaner(spark, str(tmp_path / "table"))
    for row in (order("a", T1), order("a", T2, email="broken")):
        raw_frame(spark, [row]).write.mode("append").parquet(landing)
        cleaner.run(landing)
    assert cleaner.read().count() == 0


def test_changes_are_dealt_evenly_before_they_are_sorted(spark, tmp_path):
    landing = str(tmp_path / "landing")
    cleaner = IncrementalCleaner(spark, str(tmp_path / "table"))
    raw_frame(spark, [order("a", T1), order("a", T2), order("b", T1)]).write.parquet(landing)
    cleaner.run(landing)
    steps = cleaner.read()._jdf.queryExecution().executedPlan().toString().splitlines()
    dealt = next(i for i, step in enumerate(steps) if "REPARTITION_BY_COL" in step)
    assert dealt > max(i for i, step in enumerate(steps) if "Sort" in step)  # inputs are listed below
    assert {r.order_id for r in cleaner.read().collect()} == {"a", "b"}
