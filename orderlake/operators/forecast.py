"""Forecast of completed sales per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.predicates import completed_sales
from orderlake.sources.layers import saved

YEAR = 364  # days; a whole number of weeks, so weekdays meet


def sales_forecast(clean: DataFrame, days: int = 28) -> DataFrame:
    """Completed sales expected on each of the ``days`` days after the last one, and,
    to show how far to trust that, on the last ``days`` known days as they would have
    been forecast before them.

    A day's forecast is what was sold around it a year before, times the growth of the
    latest eight weeks over the same weeks of the year before, times its weekday's
    usual share. Without sales a year before, it is the mean of the latest four weeks
    times the weekday's share. Days without sales count 0.

    Orders are reduced to one row per day first; all else works on the calendar.
    """
    counts = saved(completed_sales(clean).groupBy("order_date").agg(F.count(F.lit(1)).alias("n")), "daily_counts")
    span = counts.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("last is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("order_date"), "last")
    daily = calendar.join(counts, "order_date", "left").select("order_date", "last", F.coalesce("n", F.lit(0)).alias("n"))
    daily = saved(daily, "daily_sales_counts")

    # What was known when each forecast was made: ``age`` 0 is the last day before it.
    made = F.explode(F.array(F.date_sub("last", days), F.col("last"))).alias("made")
    known = daily.select("order_date", "n", made).withColumn("age", F.datediff("made", "order_date")).where("age >= 0")
    share = known.where(F.col("age") < YEAR).groupBy("made", F.weekday("order_date").alias("weekday")).agg(F.avg("n").alias("mean"))
    usual = share.groupBy("made").agg(F.avg("mean").alias("usual"))
    share = share.join(usual, "made").select("made", "weekday", F.coalesce(F.expr("mean / nullif(usual, 0)"), F.lit(1.0)).alias("share"))

    def sold(low: int, high: int):
        return F.coalesce(F.sum(F.when(F.col("age").between(low, high - 1), F.col("n"))), F.lit(0))

    level = known.groupBy("made").agg(
        (sold(0, 28) / F.least(F.lit(28), F.max("age") + 1)).alias("recent"),
        (sold(0, 56) / F.nullif(sold(YEAR, YEAR + 56), F.lit(0))).alias("grown"),
        F.max("age").alias("oldest"),
    ).withColumn("growth", F.when(F.col("oldest") >= YEAR + 55, F.col("grown"))).select("made", "recent", "growth")

    # A year before, smoothed over three days and freed of the weekday.
    plain = known.withColumn("weekday", F.weekday("order_date")).join(share, ["made", "weekday"]).where("share > 0")
    around = plain.select("made", (F.col("n") / F.col("share")).alias("n"), F.explode(F.expr("sequence(date_add(order_date, 363), date_add(order_date, 365))")).alias("order_date"))
    before = around.groupBy("made", "order_date").agg(F.avg("n").alias("before"))

    ahead = level.select("*", F.explode(F.sequence(F.date_add("made", 1), F.date_add("made", days))).alias("order_date"))
    ahead = ahead.withColumn("weekday", F.weekday("order_date")).join(share, ["made", "weekday"], "left").join(before, ["made", "order_date"], "left")
    expected = F.coalesce(F.col("before") * F.col("growth"), F.col("recent")) * F.coalesce("share", F.lit(1.0))
    actual = daily.select("order_date", F.col("n").cast("bigint").alias("actual_orders"))
    return ahead.join(actual, "order_date", "left").select("order_date", "actual_orders", F.coalesce(expected, F.lit(0.0)).alias("forecast_orders"))
