"""Schemas of the raw, cleaned, feed and status-update tables."""

from pyspark.sql import types as T

# The twelve order fields as a source system sends them, in their fixed order.
RAW_ORDER_FIELDS = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("order_date", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("amount", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("delivery_date", T.StringType(), True),
    ]
)

# The landed raw layer: the twelve fields plus the arrival time.
RAW_ORDERS = T.StructType(
    RAW_ORDER_FIELDS.fields + [T.StructField("ingested_at", T.TimestampType(), True)]
)

RAW_KEY = ("order_id", "customer_id", "order_date")

# The cleaned order table, in its published column order.
CLEAN_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("amount", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("is_refund", T.BooleanType(), True),
        T.StructField("is_valid_phone", T.BooleanType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("delivery_date", T.DateType(), True),
        T.StructField("delivery_before_order", T.BooleanType(), True),
        T.StructField("processed_timestamp", T.TimestampType(), True),
        T.StructField("data_source", T.StringType(), True),
    ]
)

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_ORDERS.fields)

ORDER_FEED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# Rows parsed out of the feed: message position, arrival, channel, twelve fields.
FEED_ORDERS = T.StructType(ORDER_FEED.fields[:3] + RAW_ORDER_FIELDS.fields)

STATUS_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("delivery_date", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for ``spark.read.schema`` and readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
