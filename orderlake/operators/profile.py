"""Profiles of the raw and cleaned tables, each a single aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import date_format_class
from orderlake.functions.text import is_blank, normalize_label_expr
from orderlake.operators import cleanse
from orderlake.operators.cleanse import (
    DEFAULT_RULES,
    REJECT_INVALID_EMAIL,
    REJECT_INVALID_PHONE,
    REJECT_MISSING_ORDER_ID,
    REJECT_UNPARSED_ORDER_DATE,
    CleansingRules,
)

# Labels profiled against their normalized form, with whether the rule trims.
LABEL_COLUMNS = (("status", False), ("city", True), ("payment_method", True))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows, optionally projected (a sampling view, not a report)."""
    return (df.select(*columns) if columns else df).limit(n)


def cleansing_funnel(raw: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after each dropping rule, from one pass over the deduplicated rows.

    Deduplication keeps a count of copies per key, so the raw row count comes
    from the same aggregation.
    """
    classified = cleanse.classify_deduplicated(
        cleanse.dedupe_raw(raw, rules, copies_col="_copies"), rules
    )
    return funnel_counts(classified)


def funnel_counts(classified: DataFrame) -> DataFrame:
    """Funnel counts from deduplicated rows carrying ``_copies`` and ``reject_reason``."""
    r = F.col("reject_reason")

    def left_after(*dropped: str):
        return F.count_if(r.isNull() | ~r.isin(*dropped))

    return classified.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("after_dedup"),
        left_after(REJECT_MISSING_ORDER_ID).alias("after_order_id"),
        left_after(REJECT_MISSING_ORDER_ID, REJECT_UNPARSED_ORDER_DATE).alias("after_order_date"),
        left_after(REJECT_MISSING_ORDER_ID, REJECT_UNPARSED_ORDER_DATE).alias("after_quantity_repair"),
        left_after(REJECT_MISSING_ORDER_ID, REJECT_UNPARSED_ORDER_DATE, REJECT_INVALID_EMAIL).alias(
            "after_email"
        ),
        left_after(
            REJECT_MISSING_ORDER_ID, REJECT_UNPARSED_ORDER_DATE, REJECT_INVALID_EMAIL, REJECT_INVALID_PHONE
        ).alias("after_phone"),
    )


def violations(df: DataFrame, predicate, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows matching ``predicate`` (a Column), optionally projected."""
    out = df.filter(predicate)
    return out.select(*columns) if columns else out


def quantity_violations(raw: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Rows with a quantity of 0 or less as they reach the quantity repair.

    NULL quantities are not listed, although the repair does replace them.
    """
    reached = (
        cleanse.dedupe_raw(raw, rules)
        .transform(cleanse.require, "order_id")
        .transform(cleanse.parse_order_dates, rules)
        .transform(cleanse.require, "order_date")
    )
    return violations(
        reached,
        F.col("quantity") <= 0,
        ["order_id", "customer_id", "order_date", "product_name", "quantity"],
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included as one value."""
    return df.select(column).distinct()


def distinct_payment_methods(raw: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Raw payment labels of the rows that survive up to phone validation."""
    kept = cleanse.classify_deduplicated(cleanse.dedupe_raw(raw, rules), rules).filter(
        F.col("reject_reason").isNull()
    )
    return distinct_values(kept, "payment_method")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and blank texts (empty or only spaces, tabs,
    CR, LF; 0 for non-text columns), computed in one aggregation."""
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        blank = F.count_if(is_blank(c)) if c in text else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"_b{i}"))
    counts = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_b{i}").alias("blank_count"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(per_column))


def raw_label_profile(raw: DataFrame, missing: str = "Unknown") -> DataFrame:
    """Row count and normalized form of every raw status, city and payment label.

    The three label columns are unpivoted in one scan and counted in one
    aggregation; partial aggregation keeps hot labels from piling up.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c, _ in LABEL_COLUMNS]
    )
    counted = raw.select(F.inline(pairs)).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    normalized = None
    for c, trim in LABEL_COLUMNS:
        expr = normalize_label_expr(F.col("raw_value"), trim, missing)
        cond = F.col("column_name") == F.lit(c)
        normalized = F.when(cond, expr) if normalized is None else normalized.when(cond, expr)
    return counted.withColumn("normalized_value", normalized)


def order_date_format_profile(raw: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Raw order dates counted by the first format that parses them."""
    return (
        raw.withColumn("date_format", date_format_class("order_date", rules.order_date_formats))
        .groupBy("date_format")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
