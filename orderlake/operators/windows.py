"""Ranking, period-over-period and share-of-total helpers for aggregated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import percent
from orderlake.sources.layers import saved


def rank_within(df: DataFrame, measure: str, within: str, name: str = "revenue_rank") -> DataFrame:
    """Row number by ``measure`` descending inside each ``within`` group.

    After a ``groupBy(within)`` the data is already hash-partitioned on
    ``within``, so this adds a local sort but no shuffle.
    """
    w = Window.partitionBy(within).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.row_number().over(w))


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Gap-free 1-based position (bigint) of each row in the total order ``order``.

    Numbering is distributed with a single shuffle: rows are range-partitioned
    on the sort key and sorted inside each range; a row's position inside its
    range comes from ``monotonically_increasing_id`` (partition index in the
    upper bits, position in the partition in the lower 33 bits), and is
    shifted by the row counts of the earlier ranges (a table with one row per
    partition, broadcast). No single task sees all rows, unlike an
    unpartitioned window. ``order`` must be a total order.

    The range bounds are sampled from the input, so the counts and the
    positions must come from one evaluation of it: the numbered ranges are
    saved in the session's checkpoint folder, and both read that
    copy. A second evaluation could split the rows differently.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().alias("_id"),
    )
    numbered = saved(numbered, "numbered_rows")
    local = F.col("_id") - F.shiftleft(F.col("_range").cast("bigint"), 33)
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    # One row per partition of the range shuffle: bounded by the partition count.
    out = numbered.join(F.broadcast(offsets), "_range")
    return out.withColumn(name, F.col("_offset") + local + F.lit(1)).drop("_range", "_id", "_offset")


def running_total(df: DataFrame, order: Sequence[Column], measure: str, name: str) -> DataFrame:
    """Sum of ``measure`` over all earlier rows of the total order ``order``.

    Rows are range-partitioned, summed inside each range, and shifted by the sums of
    the earlier ranges, so no task sees all rows. As in ``global_row_number``, the
    ranges are saved once, because their bounds are sampled.
    """
    ranged = saved(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "running_total")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(F.sum(measure).alias("_sum"))
    offsets = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier.orderBy("_range")), F.lit(0)).alias("_offset"))
    inside = F.coalesce(F.sum(measure).over(earlier.partitionBy("_range").orderBy(*order)), F.lit(0))
    # One row per partition of the range shuffle: bounded by the partition count.
    joined = ranged.withColumn("_inside", inside).join(F.broadcast(offsets), "_range")
    return joined.withColumn(name, F.col("_offset") + F.col("_inside")).drop("_range", "_inside", "_offset")


def period_growth(
    df: DataFrame,
    period: str,
    measure: str,
    prev_name: str = "prev_month_revenue",
    growth_name: str = "mom_growth_pct",
) -> DataFrame:
    """Previous row's ``measure`` in ``period`` order and the percent change.

    The previous row is the latest earlier period present in ``df`` (periods
    without rows are skipped). Growth is NULL when the previous value is NULL
    or 0. ``df`` holds one row per period, a calendar-bounded table, so the
    ordered window runs over at most a few rows per month of history.
    """
    w = Window.orderBy(F.col(period).asc())
    prev = F.lag(F.col(measure)).over(w)
    out = df.withColumn(prev_name, prev)
    growth = percent(F.col(measure) - F.col(prev_name), F.col(prev_name))
    return out.withColumn(growth_name, growth)


def share_of_total(df: DataFrame, measure: str, name: str = "percentage") -> DataFrame:
    """Each row's ``measure`` as a rounded percent of the column total.

    ``df`` is a small aggregate, such as one row per status label, so one
    window over its rows gives the total without computing ``df`` twice.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(name, percent(F.col(measure), total))
