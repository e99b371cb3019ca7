"""Audits of raw arrivals and cross-checks of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_mixed_date, parse_with_format, utc_date
from orderlake.functions.numbers import count_where, percent
from orderlake.operators import marts
from orderlake.operators.cleanse import DEFAULT_RULES, CleansingRules, classify_deduplicated, deduplicate, dedupe_raw
from orderlake.operators.predicates import DELIVERED, completed_sales
from orderlake.schemas import RAW_KEY, RAW_ORDER_FIELDS


def duplicate_order_keys(raw: DataFrame) -> DataFrame:
    """Raw keys held by more than one row, with copies, differing versions and
    the first and last arrival.

    Two aggregations, each combined map-side: first per distinct row content,
    then per key.
    """
    content = [f.name for f in RAW_ORDER_FIELDS.fields]
    per_version = raw.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
    )
    return (
        per_version.groupBy(*RAW_KEY)
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_ingested_at"),
            F.max("_last").alias("last_ingested_at"),
        )
        .filter(F.col("copies") > 1)
    )


def latest_order_versions(raw: DataFrame) -> DataFrame:
    """Latest-ingested raw row per non-NULL order id, with the number of rows
    carrying that id."""
    return deduplicate(
        raw.filter(F.col("order_id").isNotNull()),
        keys=["order_id"],
        order_by="ingested_at",
        copies_col="versions",
    )


def late_arrivals(raw: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Raw rows whose UTC arrival date is more than ``late_after_days`` after
    their parsed order date."""
    parsed = raw.withColumn("order_date", parse_mixed_date("order_date"))
    return (
        parsed.withColumn("days_late", F.datediff(utc_date("ingested_at"), F.col("order_date")))
        .filter(F.col("order_date").isNotNull() & (F.col("days_late") > late_after_days))
        .select("order_id", "customer_id", "order_date", "ingested_at", "days_late")
    )


def rejection_trend(raw: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Rejected rows per UTC arrival day and reason, against all rows that day.

    Raw rows are deduplicated and classified as the cleansing job does them
    (same survivors, first failing rule); a day is the UTC date of the
    surviving copy's arrival. ``arrived_rows`` counts every deduplicated row
    of the day, kept or rejected, and ``reject_rate_pct`` is the reason's
    share of them. Days and reasons with no rejected row are absent.

    One aggregation by (day, reason), combined map-side, reduces the rows to
    at most five per day; the per-day total is a window over those few rows.
    """
    classified = classify_deduplicated(dedupe_raw(raw, rules), rules)
    per_reason = (
        classified.select(utc_date("ingested_at").alias("arrival_date"), "reject_reason")
        .groupBy("arrival_date", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    with_total = per_reason.withColumn(
        "arrived_rows", F.sum("rejected_rows").over(Window.partitionBy("arrival_date"))
    )
    return (
        with_total.filter(F.col("reject_reason").isNotNull())
        .withColumn("reject_rate_pct", percent("rejected_rows", "arrived_rows"))
        .select("arrival_date", "reject_reason", "rejected_rows", "arrived_rows", "reject_rate_pct")
        .orderBy("arrival_date", "reject_reason")
    )


def sales_arrival_lag(clean_with_arrival: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Completed sales per order day, split by how late they reached the landing zone.

    ``clean_with_arrival`` is the cleaned table carrying each surviving copy's
    ``ingested_at``. A sale is late when its UTC arrival date is more than
    ``late_after_days`` after its order date; ``late_revenue_pct`` is the late
    share of the day's revenue and ``max_days_late`` the longest lag, so a
    reader sees how long a day's figures keep moving. One aggregation by
    order day, combined map-side.
    """
    days_late = F.datediff(utc_date("ingested_at"), F.col("order_date"))
    rows = completed_sales(clean_with_arrival).select(
        "order_date", "order_id", "amount", days_late.alias("days_late")
    )
    late = F.col("days_late") > F.lit(late_after_days)
    return (
        rows.groupBy("order_date")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("amount").alias("total_revenue"),
            count_where(late).cast("bigint").alias("late_orders"),
            F.sum(F.when(late, F.col("amount")).otherwise(F.lit(0))).cast("bigint").alias("late_revenue"),
            F.max("days_late").alias("max_days_late"),
        )
        .withColumn("late_revenue_pct", percent("late_revenue", "total_revenue"))
        .orderBy("order_date")
    )


# Mart -> (its order-count column, its money column), checked against completed sales.
RECONCILED_MARTS = (
    ("daily_sales", "total_orders", "total_revenue"),
    ("customer_clv", "total_orders", "lifetime_value"),
    ("product_performance", "total_orders", "total_revenue"),
    ("city_performance", "total_orders", "total_revenue"),
    ("payment_analysis", "total_transactions", "total_amount"),
    ("monthly_trend", "total_orders", "total_revenue"),
)


def _measures(df: DataFrame, side: str, pairs: list[tuple[str, object]]) -> DataFrame:
    """One aggregation of ``df`` unpivoted to (check_name, side, value) rows."""
    agg = df.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(f"_v{i}") for i, (_, expr) in enumerate(pairs)])
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("check_name"), F.lit(side).alias("side"), F.col(f"_v{i}").alias("value"))
            for i, (name, _) in enumerate(pairs)
        ]
    )
    return agg.select(F.inline(rows))


def mart_reconciliation(clean: DataFrame, built: dict[str, DataFrame] | None = None) -> DataFrame:
    """Cross-check the marts against each other and the cleaned table.

    Every figure is an aggregate unpivoted to (check, side, value) rows; a
    final group-by pairs expected with actual, so no join is needed.
    """
    built = built if built is not None else marts.build_marts(clean)
    sales = completed_sales(clean)
    expected_pairs = []
    for name, _, _ in RECONCILED_MARTS:
        expected_pairs.append((f"orders_{name}", F.count(F.lit(1))))
        expected_pairs.append((f"revenue_{name}", F.sum("amount")))
    parts = [_measures(sales, "expected", expected_pairs)]
    for name, count_col, money_col in RECONCILED_MARTS:
        parts.append(
            _measures(
                built[name],
                "actual",
                [(f"orders_{name}", F.sum(count_col)), (f"revenue_{name}", F.sum(money_col))],
            )
        )
    parts.append(
        _measures(built["quality_dashboard"], "expected", [("status_rows", F.sum("total_records"))])
    )
    parts.append(_measures(built["status_summary"], "actual", [("status_rows", F.sum("order_count"))]))
    cohorts = marts.customer_cohorts(clean)
    parts.append(
        _measures(cohorts, "expected", [("cohort_customers", F.count("customer_id"))])
    )
    same_month = built["cohort_analysis"].filter(F.col("cohort_month") == F.col("order_month"))
    parts.append(_measures(same_month, "actual", [("cohort_customers", F.sum("active_customers"))]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (
        stacked.groupBy("check_name")
        .agg(
            F.sum(F.when(F.col("side") == "expected", F.col("value"))).cast("bigint").alias("expected"),
            F.sum(F.when(F.col("side") == "actual", F.col("value"))).cast("bigint").alias("actual"),
        )
        .withColumn("passed", F.col("expected") == F.col("actual"))
    )


def misread_order_dates(raw: DataFrame) -> DataFrame:
    """Raw rows whose date reads both day first and month first, and where only the
    month-first reading fits the arrival: it lies closest before it, while the
    day-first date, which cleansing takes, is later than the arrival or older."""
    both = raw.select(
        "order_id", "customer_id", "order_date", "ingested_at",
        parse_with_format("order_date", "dd/MM/yyyy").alias("read_date"),
        parse_with_format("order_date", "MM/dd/yyyy").alias("likely_date"),
    ).where(F.col("order_date").rlike("^[0-9/]{10}$"))
    arrived = utc_date("ingested_at")
    fits = (F.col("likely_date") <= arrived) & ((F.col("read_date") > arrived) | (F.col("read_date") < F.col("likely_date")))
    return both.where(fits).withColumn("days_off", F.datediff("likely_date", "read_date"))


def double_counted_orders(clean: DataFrame) -> DataFrame:
    """Orders that are in the cleaned table more than once, mostly because they were
    sent again with their date in another format, and the revenue counted too much:
    all their completed sales but the largest."""
    sale = F.when((F.col("status") == DELIVERED) & ~F.col("is_refund"), F.col("amount"))
    revenue = F.coalesce(F.sum(sale), F.lit(0))
    orders = clean.where(F.col("order_id").rlike(r"\S")).groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.count_distinct("order_date").alias("order_dates"),
        revenue.alias("counted_revenue"),
        (revenue - F.coalesce(F.max(sale), F.lit(0))).alias("surplus_revenue"),
    )
    return orders.where("cleaned_rows > 1")
