"""Jobs that write the layers: raw landing, cleansing (with its quarantine and
funnel), the ten marts, and the full refresh in that order; also landing the
JSON order feed with its quarantine, and merging later status changes into
the cleaned table.

Every table is replaced as a whole, and each stage reads only the complete
output of the stage before it, so a refresh stopped midway is made whole by
running it again. The cleansing job deduplicates and classifies the raw rows
once, saves that result in the shared checkpoint folder, and derives the
cleaned table, the rejected rows and the funnel counts from it.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from orderlake.operators import cleanse, marts, updates
from orderlake.operators.cleanse import DEFAULT_RULES, CleansingRules
from orderlake.operators.feed import classify_feed, feed_rows_as_raw, quarantined_messages, valid_messages
from orderlake.operators.profile import funnel_counts
from orderlake.sources.layers import CLEANED, MARTS, QUARANTINE, RAW, Layout, read_layer, saved, write_layer
from orderlake.sources.tables import check_schema
from orderlake.schemas import ORDER_FEED, RAW_ORDERS, STATUS_UPDATES

log = logging.getLogger(__name__)

RAW_TABLE = "raw_orders"
CLEANED_TABLE = "orders"
REJECTED_TABLE = "rejected_orders"
FUNNEL_TABLE = "cleansing_funnel"
FEED_TABLE = "feed_orders"
FEED_QUARANTINE_TABLE = "feed_quarantine"
UNMATCHED_UPDATES_TABLE = "unmatched_status_updates"
MARTS_AT_ONCE = 4


@dataclass(frozen=True)
class CleansingReport:
    """Row counts after each dropping rule of one cleansing run."""

    raw_rows: int
    after_dedup: int
    after_order_id: int
    after_order_date: int
    after_quantity_repair: int
    after_email: int
    after_phone: int


@dataclass(frozen=True)
class FeedReport:
    """Messages read from the feed and where they went."""

    messages: int
    valid: int
    quarantined: int


@dataclass(frozen=True)
class StatusUpdateReport:
    """Cleaned rows after a merge (the count never changes) and updates that
    matched no cleaned order."""

    rows: int
    unmatched_updates: int


def land_raw_orders(spark: SparkSession, source: DataFrame, layout: Layout) -> int:
    """Write raw records unchanged under the enforced raw schema; returns the
    written row count (read back from the written files)."""
    checked = check_schema(source, RAW_ORDERS, "raw orders")
    write_layer(checked, layout, RAW, RAW_TABLE)
    written = read_layer(spark, layout, RAW, RAW_TABLE).count()
    log.info("raw layer: %d rows", written)
    return written


def run_cleansing(
    spark: SparkSession, raw: DataFrame, layout: Layout, rules: CleansingRules = DEFAULT_RULES
) -> CleansingReport:
    """Write the cleaned table, the rejected rows and the funnel; return the funnel."""
    deduplicated = cleanse.dedupe_raw(raw, rules, copies_col="_copies")
    classified = saved(cleanse.classify_deduplicated(deduplicated, rules, "_order_date"), "classified_orders")
    kept = classified.filter(F.col("reject_reason").isNull())
    write_layer(cleanse.rewrite_kept(kept, rules), layout, CLEANED, CLEANED_TABLE)
    quarantine_rejected(classified.drop("_copies", "_order_date"), layout)
    funnel = funnel_counts(classified)
    write_layer(funnel, layout, QUARANTINE, FUNNEL_TABLE)
    row = read_layer(spark, layout, QUARANTINE, FUNNEL_TABLE).first()
    report = CleansingReport(**row.asDict())
    log.info("cleansing funnel: %s", report)
    return report


def quarantine_rejected(classified: DataFrame, layout: Layout) -> None:
    """Write the deduplicated rows that cleansing drops, with the first rule each fails."""
    write_layer(classified.filter(F.col("reject_reason").isNotNull()), layout, QUARANTINE, REJECTED_TABLE)


def ingest_order_feed(spark: SparkSession, feed: DataFrame, layout: Layout) -> FeedReport:
    """Parse the JSON order feed under the explicit schema: valid messages go to
    the raw layer as raw order rows (with their offset, arrival and channel),
    invalid ones to the quarantine with their reason.

    Each payload is parsed once; the classified messages are saved in the shared checkpoint folder and both tables are written from them. Both
    tables are replaced as a whole, so a rerun after a stop is safe.
    """
    checked = check_schema(feed, ORDER_FEED, "order feed")
    classified = saved(classify_feed(checked), "classified_feed")
    write_layer(valid_messages(classified), layout, RAW, FEED_TABLE)
    write_layer(quarantined_messages(classified), layout, QUARANTINE, FEED_QUARANTINE_TABLE)
    valid = read_layer(spark, layout, RAW, FEED_TABLE).count()
    quarantined = read_layer(spark, layout, QUARANTINE, FEED_QUARANTINE_TABLE).count()
    report = FeedReport(messages=valid + quarantined, valid=valid, quarantined=quarantined)
    log.info("order feed: %s", report)
    return report


def merge_status_updates(
    spark: SparkSession, status_updates: DataFrame, layout: Layout, missing: str = "Unknown"
) -> StatusUpdateReport:
    """Merge the latest status change of each order into the cleaned table and
    write the updates that matched no cleaned order to the quarantine.

    The merged rows replace the table once they are complete, so a run that
    stops midway leaves it as it was. Applying the same updates again gives the same table.
    """
    checked = check_schema(status_updates, STATUS_UPDATES, "status updates")
    clean = read_layer(spark, layout, CLEANED, CLEANED_TABLE)
    merged = updates.apply_status_updates(clean, checked, missing)
    unmatched = updates.unmatched_status_updates(clean, checked)
    write_layer(unmatched, layout, QUARANTINE, UNMATCHED_UPDATES_TABLE)
    write_layer(merged, layout, CLEANED, CLEANED_TABLE)
    report = StatusUpdateReport(
        rows=read_layer(spark, layout, CLEANED, CLEANED_TABLE).count(),
        unmatched_updates=read_layer(spark, layout, QUARANTINE, UNMATCHED_UPDATES_TABLE).count(),
    )
    log.info("status updates: %s", report)
    return report


def build_mart_tables(spark: SparkSession, layout: Layout) -> list[str]:
    """Rebuild the ten marts from the cleaned layer, replacing each table. Several
    are written at a time, so that one's last tasks don't keep the others waiting."""
    found = marts.build_marts(read_layer(spark, layout, CLEANED, CLEANED_TABLE))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layout.database(MARTS)}")
    with ThreadPoolExecutor(MARTS_AT_ONCE) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(write_layer), df, layout, MARTS, name) for name, df in found.items()]:
            done.result()
    return list(found)


def refresh_all_layers(
    spark: SparkSession,
    source: DataFrame,
    layout: Layout,
    rules: CleansingRules = DEFAULT_RULES,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Land raw orders, clean them and rebuild the marts, each replacing its
    table; returns the row count of the raw, cleaned and mart tables.

    With ``feed`` (order feed messages), the feed is landed too and its valid
    messages are cleaned together with the raw orders.
    """
    land_raw_orders(spark, source, layout)
    landed = read_layer(spark, layout, RAW, RAW_TABLE)
    if feed is not None:
        ingest_order_feed(spark, feed, layout)
        landed = landed.unionByName(feed_rows_as_raw(read_layer(spark, layout, RAW, FEED_TABLE)))
    run_cleansing(spark, landed, layout, rules)
    build_mart_tables(spark, layout)
    return layer_row_counts(spark, layout)


def refresh_from_all_sources(
    spark: SparkSession, source: DataFrame, feed: DataFrame, status_updates: DataFrame, layout: Layout, rules: CleansingRules = DEFAULT_RULES
) -> StatusUpdateReport:
    """Land both order sources, clean them together, apply the status changes to the
    result and rebuild the marts from it. What is refused on the way (messages,
    orders, updates) is kept in the quarantine. Running it again gives the same tables."""
    land_raw_orders(spark, source, layout)
    ingest_order_feed(spark, feed, layout)
    received = feed_rows_as_raw(read_layer(spark, layout, RAW, FEED_TABLE))
    run_cleansing(spark, read_layer(spark, layout, RAW, RAW_TABLE).unionByName(received), layout, rules)
    report = merge_status_updates(spark, status_updates, layout)
    build_mart_tables(spark, layout)
    return report


def table_catalogue(spark: SparkSession, layout: Layout) -> DataFrame:
    """Columns of the raw, cleaned and mart tables with their place, type and missing
    values, and each table's rows. Every table is read once, as any other job would."""
    parts = []
    for layer, table in _tables():
        df = spark.table(layout.table_name(layer, table))
        columns = [
            F.struct(
                F.lit(field.name).alias("column_name"), F.lit(i).alias("column_position"), F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count(F.lit(1)).alias("row_count"), (F.count(F.lit(1)) - F.count(F.col(field.name))).alias("null_count"),
            )
            for i, field in enumerate(df.schema.fields, 1)
        ]
        parts.append(df.agg(F.array(*columns).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)


def _tables() -> list[tuple[str, str]]:
    """Layer and name of the tables that a refresh writes."""
    return [(RAW, RAW_TABLE), (CLEANED, CLEANED_TABLE), *((MARTS, name) for name in marts.MART_NAMES)]


def layer_row_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows in the raw table, the cleaned table and each mart, as written."""
    return _row_counts(spark, layout, _tables())


def mart_row_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows in each written mart."""
    return _row_counts(spark, layout, [(MARTS, name) for name in marts.MART_NAMES])


def _row_counts(spark: SparkSession, layout: Layout, tables: list[tuple[str, str]]) -> DataFrame:
    parts = [
        read_layer(spark, layout, layer, table).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count")
        for layer, table in tables
    ]
    return reduce(DataFrame.unionByName, parts)
