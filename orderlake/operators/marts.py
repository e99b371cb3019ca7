"""The reporting marts, each a function of the cleaned order table.

Column names, including their historical spellings (``customer_tenure_dayes``,
``total_unit_sold``, ``unique_customer``), are part of the published schema.
Distinct counts are exact and ignore NULL. Ratios are rounded half-up to two
places and are NULL where the divisor is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import year_month
from orderlake.functions.numbers import count_where, percent, ratio
from orderlake.operators.predicates import completed_sales, delivered, valid_deliveries
from orderlake.operators.windows import global_row_number, period_growth, rank_within, share_of_total

# Lifetime-value tiers: a customer is in the first tier whose bound the value
# strictly exceeds, else in the default tier.
SEGMENT_TIERS = ((100000, "VIP"), (50000, "Premium"), (20000, "Regular"))
SEGMENT_DEFAULT = "New"

MART_NAMES = (
    "daily_sales",
    "customer_clv",
    "product_performance",
    "city_performance",
    "payment_analysis",
    "monthly_trend",
    "status_summary",
    "delivery_performance",
    "cohort_analysis",
    "quality_dashboard",
)


def segment(column: str, tiers: Sequence[tuple[int, str]] = SEGMENT_TIERS, default: str = SEGMENT_DEFAULT):
    """Label of the first tier whose bound ``column`` strictly exceeds."""
    expr = None
    for bound, label in tiers:
        cond = F.col(column) > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def daily_sales(clean: DataFrame) -> DataFrame:
    """Completed sales per order day: orders, revenue, customers, units."""
    return (
        completed_sales(clean)
        .groupBy("order_date")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("amount").alias("total_revenue"),
            F.avg("amount").alias("avg_amount"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .withColumn("revenue_per_customer", ratio("total_revenue", "unique_customers"))
        .orderBy("order_date")
    )


def customer_clv(
    clean: DataFrame, tiers: Sequence[tuple[int, str]] = SEGMENT_TIERS, default: str = SEGMENT_DEFAULT
) -> DataFrame:
    """Lifetime value, tenure, segment and order frequency per customer."""
    return (
        completed_sales(clean)
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("amount").alias("lifetime_value"),
            F.avg("amount").alias("average_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("product_name").alias("unique_product_purchased"),
            F.count_distinct("city").alias("cities_ordered_from"),
        )
        .withColumn("customer_tenure_dayes", F.datediff("last_order_date", "first_order_date"))
        .withColumn("customer_segment", segment("lifetime_value", tiers, default))
        .withColumn(
            "order_frequency", ratio(F.col("total_orders"), F.col("customer_tenure_dayes") + 1)
        )
    )


def customer_segment_counts(clv: DataFrame) -> DataFrame:
    """Customers and summed lifetime value per segment of ``customer_clv``."""
    return clv.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lifetime_value").alias("lifetime_value")
    )


def _product_totals(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("product_name")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("amount").alias("total_revenue"),
            F.sum("quantity").alias("total_unit_sold"),
            F.avg("amount").alias("average_selling_price"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .withColumn("revenue_per_unit", ratio("total_revenue", "total_unit_sold"))
    )


def product_performance(clean: DataFrame, rank_scope: str = "product") -> DataFrame:
    """Revenue, units and revenue per unit per product, with a revenue rank.

    ``rank_scope="product"`` ranks each product within its own group, which
    is always 1; ``"global"`` numbers products by revenue descending, ties by
    name ascending with NULL last.
    """
    totals = _product_totals(completed_sales(clean))
    if rank_scope == "product":
        ranked = rank_within(totals, "total_revenue", "product_name")
    elif rank_scope == "global":
        ranked = global_row_number(
            totals,
            [F.col("total_revenue").desc(), F.col("product_name").asc_nulls_last()],
            "revenue_rank",
        ).withColumn("revenue_rank", F.col("revenue_rank").cast("int"))
    else:
        raise ValueError("rank_scope must be 'product' or 'global'")
    return ranked.orderBy(F.col("total_revenue").desc(), F.col("product_name").asc_nulls_last())


def city_performance(clean: DataFrame) -> DataFrame:
    """Revenue, customers and product range per city.

    ``order_per_customer`` is revenue per customer, as historically published.
    """
    return (
        completed_sales(clean)
        .groupBy("city")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("amount").alias("total_revenue"),
            F.avg("amount").alias("average_order_value"),
            F.count_distinct("customer_id").alias("unique_customer"),
            F.count_distinct("product_name").alias("product_sold"),
        )
        .withColumn("order_per_customer", ratio("total_revenue", "unique_customer"))
        .orderBy(F.col("total_revenue").desc())
    )


def payment_analysis(clean: DataFrame, include_refunds: bool = False) -> DataFrame:
    """Volume and refund metrics per payment method.

    By default rows are completed sales, so refunds are already excluded and
    the refund columns are 0; ``include_refunds=True`` uses every delivered row.
    """
    rows = delivered(clean) if include_refunds else completed_sales(clean)
    return (
        rows.groupBy("payment_method")
        .agg(
            F.count("order_id").alias("total_transactions"),
            F.sum("amount").alias("total_amount"),
            F.avg("amount").alias("average_transaction_value"),
            count_where("is_refund").cast("bigint").alias("refund_count"),
            F.sum(F.when(F.col("is_refund"), F.col("amount")).otherwise(F.lit(0)))
            .cast("bigint")
            .alias("refund_amount"),
        )
        .withColumn("refund_rate", percent("refund_count", "total_transactions"))
        .orderBy(F.col("total_amount").desc())
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Completed sales per month with growth over the previous month that had sales."""
    months = (
        completed_sales(clean)
        .withColumn("year_month", year_month("order_date"))
        .groupBy("year_month")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("amount").alias("total_revenue"),
            F.avg("amount").alias("avg_order_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    return period_growth(months, "year_month", "total_revenue").orderBy("year_month")


def status_summary(clean: DataFrame) -> DataFrame:
    """Orders, amount and share of all cleaned orders per exact status label."""
    per_status = clean.groupBy("status").agg(
        F.count("order_id").alias("order_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("average_amount"),
    )
    return share_of_total(per_status, "order_count", "percentage")


def delivery_performance(clean: DataFrame, exact: bool = False) -> DataFrame:
    """Mean, minimum, maximum and median delivery days per city.

    The median is ``percentile_approx`` (a mergeable sketch at default
    accuracy) or, with ``exact=True``, the lower median: the ceil(n/2)-th
    smallest value, from ``percentile_disc``, whose buffer is a mergeable
    value -> count map. Both aggregate map-side, so a hot city does not gather
    its rows in one task.
    """
    rows = valid_deliveries(clean).withColumn(
        "delivery_days", F.datediff("delivery_date", "order_date")
    )
    if exact:
        median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delivery_days)")
    else:
        median = F.percentile_approx("delivery_days", 0.5)
    return (
        rows.groupBy("city")
        .agg(
            F.count("order_id").alias("order_count"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.min("delivery_days").alias("minimum_delivery_days"),
            F.max("delivery_days").alias("maximum_delivery_days"),
            median.cast("int").alias("median_delivery_days"),
        )
        .orderBy("avg_delivery_days")
    )


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """First delivered order date and its month per customer (refunds included)."""
    return (
        delivered(clean)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
        .withColumn("cohort_month", year_month("first_order_date"))
    )


def delivered_revenue(clean: DataFrame) -> DataFrame:
    """Delivered revenue (refunds included) by customer and order month, a row per
    cleaned row that has a customer."""
    rows = delivered(clean).filter(F.col("customer_id").isNotNull())
    return rows.select("customer_id", year_month("order_date").alias("order_month"), F.col("amount").alias("revenue"))


def customer_months(revenue: DataFrame) -> DataFrame:
    """One row per (customer, order month) with its revenue: the input of the cohort cells."""
    return revenue.groupBy("customer_id", "order_month").agg(F.sum("revenue").alias("revenue"))


def cohort_cells(per_month: DataFrame) -> DataFrame:
    """Active customers and revenue per (cohort month, order month) from one
    row per (customer, order month) with its revenue.

    A customer's cohort month is the earliest of its order months, taken by a
    window over its few rows (at most one per month), so no join is needed
    and the distinct customer count of a cell is a plain row count.
    """
    tagged = per_month.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )
    return (
        tagged.groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("revenue").alias("cohort_revenue"),
        )
        .orderBy("cohort_month", "order_month")
    )


def cohort_analysis(clean: DataFrame) -> DataFrame:
    """Active customers and revenue per acquisition month and order month.

    Delivered rows are first reduced to one row per (customer, order month),
    which bounds every customer, however many orders it has, to a row per
    month before the cohort cells are formed.
    """
    return cohort_cells(customer_months(delivered_revenue(clean)))


def _month_index(year_month_text: Column) -> Column:
    """Months since year 0 of ``yyyy-MM`` text, so month gaps are differences."""
    year = F.substring(year_month_text, 1, 4).cast("int")
    month = F.substring(year_month_text, 6, 2).cast("int")
    return year * F.lit(12) + month


def cohort_retention(cells: DataFrame) -> DataFrame:
    """Share of each acquisition cohort active in each later month.

    ``cells`` are the rows of ``cohort_analysis``. Every customer is active in
    its own cohort month, so a cohort's size is that cell's customer count;
    the window runs over one cohort's cells (at most one per month), never
    over orders.
    """
    size = F.max(
        F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))
    ).over(Window.partitionBy("cohort_month"))
    return (
        cells.select(
            "cohort_month",
            "order_month",
            (_month_index(F.col("order_month")) - _month_index(F.col("cohort_month"))).alias("months_since_first"),
            "active_customers",
            size.alias("cohort_customers"),
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_customers"))
        .orderBy("cohort_month", "order_month")
    )


def new_and_returning_customers(cells: DataFrame) -> DataFrame:
    """Active customers and revenue per order month, split into customers in
    their first month (new) and customers acquired earlier (returning).

    ``cells`` are the rows of ``cohort_analysis``; one aggregation by order
    month over those few rows.
    """
    new = F.col("cohort_month") == F.col("order_month")
    return (
        cells.groupBy("order_month")
        .agg(
            F.sum("active_customers").alias("active_customers"),
            F.sum(F.when(new, F.col("active_customers")).otherwise(F.lit(0))).alias("new_customers"),
            F.sum(F.when(~new, F.col("active_customers")).otherwise(F.lit(0))).alias("returning_customers"),
            F.sum(F.when(new, F.col("cohort_revenue")).otherwise(F.lit(0))).alias("new_revenue"),
            F.sum(F.when(~new, F.col("cohort_revenue")).otherwise(F.lit(0))).alias("returning_revenue"),
        )
        .withColumn("returning_pct", percent("returning_customers", "active_customers"))
        .orderBy("order_month")
    )


def product_refund_rates(clean: DataFrame) -> DataFrame:
    """Refunds per product over every delivered row, refunds included.

    ``refund_amount`` is the refunded money (amounts are magnitudes after
    cleansing) and ``refund_rate_pct`` the refunded share of the product's
    delivered orders. One aggregation by product, combined map-side.
    """
    refund = F.col("is_refund")
    return (
        delivered(clean)
        .groupBy("product_name")
        .agg(
            F.count("order_id").alias("delivered_orders"),
            count_where(refund).cast("bigint").alias("refund_orders"),
            F.sum(F.when(refund, F.col("amount")).otherwise(F.lit(0))).cast("bigint").alias("refund_amount"),
            F.sum(F.when(~refund, F.col("amount")).otherwise(F.lit(0))).cast("bigint").alias("sold_amount"),
        )
        .withColumn("refund_rate_pct", percent("refund_orders", "delivered_orders"))
        .orderBy(F.col("refund_amount").desc(), F.col("product_name").asc_nulls_last())
    )


def quality_dashboard(clean: DataFrame) -> DataFrame:
    """One row of quality counters over the cleaned table.

    Flag counts are conditional sums, so they are NULL (not 0) over no rows.
    """
    return clean.agg(
        F.count(F.lit(1)).alias("total_records"),
        count_where("is_valid_phone").cast("bigint").alias("valid_phones"),
        count_where("is_refund").cast("bigint").alias("refund_records"),
        count_where("delivery_before_order").cast("bigint").alias("delivery_date_errors"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("order_id").alias("unique_orders"),
    ).withColumn("refund_rate_pct", percent("refund_records", "total_records"))


def build_marts(clean: DataFrame) -> dict[str, DataFrame]:
    """The ten published marts, keyed by table name."""
    return {
        "daily_sales": daily_sales(clean),
        "customer_clv": customer_clv(clean),
        "product_performance": product_performance(clean),
        "city_performance": city_performance(clean),
        "payment_analysis": payment_analysis(clean),
        "monthly_trend": monthly_trend(clean),
        "status_summary": status_summary(clean),
        "delivery_performance": delivery_performance(clean),
        "cohort_analysis": cohort_analysis(clean),
        "quality_dashboard": quality_dashboard(clean),
    }
