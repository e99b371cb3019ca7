"""Applying later status changes to the cleaned orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import strict_iso_date
from orderlake.functions.text import normalize_label_expr
from orderlake.operators.cleanse import deduplicate
from orderlake.schemas import CLEAN_COLUMNS


def latest_status_updates(updates: DataFrame) -> DataFrame:
    """The latest update per order id (by ``updated_at``, ties to the larger
    ``update_id``); updates without an order id are left out."""
    ordered = updates.select("order_id", "updated_at", "update_id", "status", "delivery_date")
    return deduplicate(ordered.filter(F.col("order_id").isNotNull()), keys=["order_id"], order_by="updated_at")


def apply_status_updates(clean: DataFrame, updates: DataFrame, missing: str = "Unknown") -> DataFrame:
    """Cleaned rows with the latest status change of their order applied.

    A matched row takes the update's normalized status and, when the update's
    delivery date is strict ISO, that date; ``delivery_before_order`` is then
    recomputed. Unmatched rows are unchanged and the row count never changes.
    The join is many-to-one on the exact order id text.
    """
    latest = latest_status_updates(updates).select(
        F.col("order_id").alias("_u_order_id"),
        normalize_label_expr(F.col("status"), False, missing).alias("_u_status"),
        strict_iso_date(F.col("delivery_date")).alias("_u_delivery"),
    )
    joined = clean.join(latest, clean["order_id"] == latest["_u_order_id"], "left")
    matched = F.col("_u_order_id").isNotNull()
    new_delivery = F.coalesce(F.col("_u_delivery"), F.col("delivery_date"))
    return joined.withColumns(
        {
            "status": F.when(matched, F.col("_u_status")).otherwise(F.col("status")),
            "delivery_date": F.when(matched, new_delivery).otherwise(F.col("delivery_date")),
            "delivery_before_order": F.when(
                matched, F.coalesce(new_delivery < F.col("order_date"), F.lit(False))
            ).otherwise(F.col("delivery_before_order")),
        }
    ).select(*CLEAN_COLUMNS)


def orphan_status_updates(updates: DataFrame, raw: DataFrame) -> DataFrame:
    """Updates that cannot be applied: no order id, or an id no raw order has."""
    known = raw.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    missing = updates.filter(F.col("order_id").isNull()).withColumn("reason", F.lit("missing_order_id"))
    unknown = (
        updates.filter(F.col("order_id").isNotNull())
        .join(known, "order_id", "left_anti")
        .withColumn("reason", F.lit("unknown_order"))
    )
    cols = ["update_id", "order_id", "status", "delivery_date", "updated_at", "reason"]
    return missing.select(*cols).unionByName(unknown.select(*cols))


def unmatched_status_updates(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates whose order id matches no cleaned order (reported by the merge job)."""
    ids = clean.select("order_id").distinct()
    return updates.join(ids, "order_id", "left_anti")


def order_status_history(raw: DataFrame, updates: DataFrame, missing: str = "Unknown") -> DataFrame:
    """Every order's status with the time it began and ended: ``order_id``, ``status``,
    ``valid_from``, ``valid_to`` (null for the last) and ``is_current``.

    An order is seen in its updates and in the raw rows that arrived before the first
    of these. Rows of one instant are combined first (the largest update id, or the
    greatest status of raw rows), then unbroken runs of one status become periods.
    Updates of unknown orders and ids of white space are left out.
    """
    label = normalize_label_expr(F.col("status"), False, missing)
    received = raw.where(F.col("order_id").rlike(r"\S")).groupBy("order_id", F.col("ingested_at").alias("at")).agg(F.max(label).alias("status"))
    changed = updates.where("order_id is not null").groupBy("order_id", F.col("updated_at").alias("at"))
    changed = changed.agg(F.max_by(label, "update_id").alias("status"))
    seen = received.withColumn("received", F.lit(True)).unionByName(changed.withColumn("received", F.lit(False)))

    order, in_time = Window.partitionBy("order_id"), Window.partitionBy("order_id").orderBy("at")
    seen = seen.withColumn("known", F.max("received").over(order)).withColumn("first", F.min(F.when(~F.col("received"), F.col("at"))).over(order))
    seen = seen.where("known and (not received or first is null or at < first)")
    begun = seen.withColumn("before", F.lag("status").over(in_time)).where("before is null or before != status")
    periods = begun.withColumn("valid_to", F.lead("at").over(in_time))
    return periods.select("order_id", "status", F.col("at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
