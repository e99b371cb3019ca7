"""Parsing the JSON order feed into raw rows and a quarantine.

Each message is classified once: 'empty' (NULL or only white space),
'malformed' (not exactly one complete JSON object), 'wrong_type' (a known
field holds a value of the wrong JSON type) or valid. Valid messages become
one row each with the twelve raw fields; missing fields are NULL and unknown
fields are ignored. Messages sent twice stay as two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import count_where, percent
from orderlake.functions.payload import (
    field_type,
    field_type_ok,
    field_value,
    is_single_object,
    message_object,
    wrapped_variant,
)
from orderlake.schemas import RAW_ORDER_FIELDS

# Reasons a feed message is quarantined, in the order they are checked.
FEED_REASONS = ("empty", "malformed", "wrong_type")


def classify_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with ``reason`` (NULL when valid) and ``fields``, a struct of the
    twelve raw fields (NULL unless valid).

    Each payload is parsed once, and each field's JSON type and value are
    read once, in their own projection: the checks use them several times
    inside a conditional, where Spark would not share a repeated expression.
    """
    p = F.col("payload")
    names = [f.name for f in RAW_ORDER_FIELDS.fields]
    parsed = feed.withColumn("_msg", wrapped_variant(p))
    checked = parsed.select(
        *feed.columns,
        F.coalesce(is_single_object(F.col("_msg")), F.lit(False)).alias("_single"),
        message_object(F.col("_msg")).alias("_obj"),
    )
    typed = checked.select(
        *feed.columns,
        "_single",
        *[field_type(F.col("_obj"), n).alias(f"_t_{n}") for n in names],
        *[field_value(F.col("_obj"), n).alias(f"_v_{n}") for n in names],
    )
    types_ok = F.lit(True)
    for n in names:
        types_ok = types_ok & field_type_ok(F.col(f"_t_{n}"), F.col(f"_v_{n}"), n)
    reason = (
        F.when(p.isNull() | p.rlike(r"^\s*$"), F.lit("empty"))
        .when(~F.col("_single"), F.lit("malformed"))
        .when(~types_ok, F.lit("wrong_type"))
    )
    values = [f"_v_{n}" for n in names]
    with_reason = typed.select(*feed.columns, reason.alias("reason"), *values)
    fields = F.struct(*[F.col(f"_v_{n}").alias(n) for n in names])
    return with_reason.select(
        *feed.columns, "reason", F.when(F.col("reason").isNull(), fields).alias("fields")
    )


def _rows_where(cond, row):
    """Zero or one output row per input row, without a Filter node: a filter
    would be pushed below the parsing projection and repeat the parse."""
    return F.inline(F.when(cond, F.array(row)))


def valid_messages(classified: DataFrame) -> DataFrame:
    return classified.select(
        "feed_offset",
        "received_at",
        "channel",
        _rows_where(F.col("reason").isNull(), F.col("fields")),
    )


def quarantined_messages(classified: DataFrame) -> DataFrame:
    row = F.struct(F.col("payload").alias("payload"), F.col("reason").alias("reason"))
    return classified.select(
        "feed_offset", "received_at", _rows_where(F.col("reason").isNotNull(), row)
    )


def parse_order_feed(feed: DataFrame) -> DataFrame:
    """Valid feed messages as raw order rows."""
    return valid_messages(classify_feed(feed))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Invalid feed messages with the reason they failed."""
    return quarantined_messages(classify_feed(feed))


def feed_rows_as_raw(feed_rows: DataFrame) -> DataFrame:
    """Parsed feed rows in the raw-orders layout, the arrival time as
    ``ingested_at``, so they are cleaned with the landed raw orders. A message
    sent twice gives two copies of one raw key; deduplication keeps one."""
    return feed_rows.select(
        *[F.col(f.name) for f in RAW_ORDER_FIELDS.fields], F.col("received_at").alias("ingested_at")
    )


def channel_counts(classified: DataFrame) -> DataFrame:
    """Messages per channel, parsed ones and failed ones by reason, from
    ``classify_feed`` rows (a batch or a stream)."""
    reason = F.col("reason")
    per_reason = [
        count_where(reason == F.lit(r)).cast("bigint").alias(f"{r}_messages") for r in FEED_REASONS
    ]
    return (
        classified.select("channel", "reason")
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            count_where(reason.isNull()).cast("bigint").alias("valid_messages"),
            *per_reason,
        )
    )


def with_invalid_rate(counts: DataFrame) -> DataFrame:
    """``channel_counts`` with the failed share of messages, by channel."""
    return counts.withColumn(
        "invalid_rate_pct", percent(F.col("messages") - F.col("valid_messages"), "messages")
    ).orderBy(F.col("channel").asc_nulls_last())


def feed_channel_quality(feed: DataFrame) -> DataFrame:
    """Messages per channel, how many parsed and how many failed for each reason.

    ``invalid_rate_pct`` is the failed share of the channel's messages, to
    point at the sender whose messages break. Messages sent twice count
    twice, as they were received. One aggregation by channel, combined
    map-side, over the one classification of each message.
    """
    return with_invalid_rate(channel_counts(classify_feed(feed)))
