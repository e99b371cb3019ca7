"""Row selections the marts are built on. Status comparisons are exact:
case and surrounding spaces count, so ' Delivered' is not delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERED = "Delivered"


def delivered(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'Delivered', refunds included."""
    return df.filter(F.col("status") == F.lit(DELIVERED))


def completed_sales(df: DataFrame) -> DataFrame:
    """Delivered rows that are not refunds."""
    return df.filter((F.col("status") == F.lit(DELIVERED)) & ~F.col("is_refund"))


def valid_deliveries(df: DataFrame) -> DataFrame:
    """Delivered rows (refunds included) whose delivery date is present and not
    earlier than the order date."""
    return df.filter(
        (F.col("status") == F.lit(DELIVERED))
        & ~F.col("delivery_before_order")
        & F.col("delivery_date").isNotNull()
    )
