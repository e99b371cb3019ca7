"""Named queries over a data folder holding ``raw_orders.parquet``,
``order_feed.parquet``, ``status_updates.parquet`` and the shared tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame over the
whole input. Jobs write their tables first and return what they wrote. Marts are computed from the cleaned
table that ``clean_orders`` makes, so all of them see the same survivors.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import audit, cleanse, customers, feed, forecast, marts, predicates, profile, synth, updates
from orderlake.operators.cleanse import DEFAULT_RULES, CleansingRules
from orderlake.plans import jobs
from orderlake.plans.incremental import IncrementalCleaner
from orderlake.schemas import CLEAN_ORDERS, ORDER_FEED
from orderlake.sources.layers import CLEANED, QUARANTINE, RAW, new_layout, new_run_dir, read_layer, saved
from orderlake.streaming import feed as stream_feed
from orderlake.streaming import landing
from orderlake.sources.tables import read_order_feed, read_raw_orders, read_status_updates, read_table

KEEP_INVALID_PHONES = CleansingRules(invalid_phone="null")

# Parameters of the generated dirty orders.
GENERATOR_SEED = 42
GENERATOR_AS_OF = _dt.date(2026, 12, 31)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_orders(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    return cleanse.clean_orders(_raw(spark, data_dir), rules)


# --- single cleansing rules, each applied to the raw rows ---------------------


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per (order_id, customer_id, order_date text)."""
    return cleanse.dedupe_raw(_raw(spark, data_dir))


def require_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with an order id (empty ids pass), copies kept."""
    return cleanse.require(_raw(spark, data_dir), "order_id")


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the order date text parsed by the mixed-format rule (NULL when it fails)."""
    return cleanse.parse_order_dates(_raw(spark, data_dir))


def parse_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the delivery date parsed as strict yyyy-MM-dd (NULL otherwise)."""
    return cleanse.parse_delivery_dates(_raw(spark, data_dir))


def repair_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with zero, negative and missing quantities replaced by 1."""
    return cleanse.repair_non_positive(_raw(spark, data_dir), "quantity", 1)


def normalize_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with refunds flagged and amounts made non-negative (missing as 0)."""
    return cleanse.normalize_amount(_raw(spark, data_dir))


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with status title-cased, padding kept, missing as 'Unknown'."""
    return cleanse.normalize_status(_raw(spark, data_dir))


def normalize_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with city trimmed of spaces and title-cased, missing as 'Unknown'."""
    return cleanse.normalize_city(_raw(spark, data_dir))


def normalize_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with payment method trimmed of spaces and title-cased, missing as 'Unknown'."""
    return cleanse.normalize_payment_method(_raw(spark, data_dir))


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose email contains '@', the email lower-cased and trimmed."""
    return cleanse.validate_email(_raw(spark, data_dir))


def validate_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose phone holds exactly 12 digits, flagged valid, text unchanged."""
    return cleanse.validate_phone(_raw(spark, data_dir))


def check_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with both dates parsed, early deliveries flagged and missing
    delivery dates filled with the order date."""
    parsed = cleanse.parse_delivery_dates(cleanse.parse_order_dates(_raw(spark, data_dir)))
    return cleanse.check_delivery_dates(parsed)


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows stamped with the run time and the source tag."""
    return cleanse.add_lineage(_raw(spark, data_dir))


# --- the cleaned table and its variants -------------------------------------------


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order table, written by the cleansing job together with the
    rejected rows and the row counts after each dropping rule."""
    layout = new_layout("clean_orders")
    jobs.run_cleansing(spark, _raw(spark, data_dir), layout)
    return read_layer(spark, layout, CLEANED, jobs.CLEANED_TABLE)


def clean_orders_latest_survivor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-ingested copy of each raw key survives (the default rule)."""
    return _clean(spark, data_dir, CleansingRules(survivor_order="ingested_at"))


def clean_orders_keep_invalid_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table, with bad phones blanked and flagged instead of dropping the row."""
    return _clean(spark, data_dir, KEEP_INVALID_PHONES)


def clean_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders from the landed raw orders and the valid JSON feed messages together."""
    feed_rows = feed.feed_rows_as_raw(feed.parse_order_feed(read_order_feed(spark, data_dir)))
    return cleanse.clean_orders(_raw(spark, data_dir).unionByName(feed_rows))


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of the cleansing job: deduplicated raw rows that it
    drops, with the first rule each fails."""
    layout = new_layout("rejected_orders")
    jobs.quarantine_rejected(cleanse.classify_deduplicated(cleanse.dedupe_raw(_raw(spark, data_dir))), layout)
    return read_layer(spark, layout, QUARANTINE, jobs.REJECTED_TABLE)


# --- row selections ------------------------------------------------------------------


def completed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows that count as completed sales: exactly 'Delivered' and not a refund."""
    return predicates.completed_sales(_clean(spark, data_dir))


def valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered cleaned rows (refunds included) whose delivery date is usable for delivery times."""
    return predicates.valid_deliveries(_clean(spark, data_dir))


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with status exactly 'Delivered', refunds included."""
    return predicates.delivered(_clean(spark, data_dir))


# --- marts -------------------------------------------------------------------------------


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sales per order day: orders, revenue, mean amount, customers, units."""
    return marts.daily_sales(_clean(spark, data_dir))


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value, tenure, segment and order frequency per customer from completed sales."""
    return marts.customer_clv(_clean(spark, data_dir))


def customer_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and their summed lifetime value per value segment."""
    return marts.customer_segment_counts(marts.customer_clv(_clean(spark, data_dir)))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, revenue per unit and (within-product) rank per product."""
    return marts.product_performance(_clean(spark, data_dir))


def product_performance_global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product performance ranked by revenue across all products."""
    return marts.product_performance(_clean(spark, data_dir), rank_scope="global")


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, customers and product range per city from completed sales."""
    return marts.city_performance(_clean(spark, data_dir))


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and refund figures per payment method from completed sales."""
    return marts.payment_analysis(_clean(spark, data_dir))


def payment_analysis_with_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment method figures over all delivered rows, so refund counts and rates are meaningful."""
    return marts.payment_analysis(_clean(spark, data_dir), include_refunds=True)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly completed sales with growth over the previous month that had sales."""
    return marts.monthly_trend(_clean(spark, data_dir))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, amount and share of all cleaned orders per exact status label."""
    return marts.status_summary(_clean(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, extremes and approximate median delivery days per city."""
    return marts.delivery_performance(_clean(spark, data_dir))


def delivery_performance_exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery days per city with the exact lower median."""
    return marts.delivery_performance(_clean(spark, data_dir), exact=True)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered order date and cohort month per customer."""
    return marts.customer_cohorts(_clean(spark, data_dir))


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and revenue per acquisition month and order month."""
    return marts.cohort_analysis(_clean(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each acquisition cohort's customers active in each later month."""
    return marts.cohort_retention(marts.cohort_analysis(_clean(spark, data_dir)))


def new_and_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and revenue per order month, new against returning."""
    return marts.new_and_returning_customers(marts.cohort_analysis(_clean(spark, data_dir)))


def product_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded orders, refunded money and refund rate per product over delivered rows."""
    return marts.product_refund_rates(_clean(spark, data_dir))


def quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of data quality counters over the cleaned table."""
    return marts.quality_dashboard(_clean(spark, data_dir))


# --- customers and forecast --------------------------------------------------------------


def link_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer id with the person behind it, found by shared emails and phones."""
    return customers.link_customer_ids(_raw(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought."""
    return customers.customer_rfm_scores(_clean(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that the same customers buy, with their lift."""
    return customers.products_bought_together(_clean(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sales expected per day for the coming four weeks, and for the past
    four weeks as they would have been forecast."""
    return forecast.sales_forecast(_clean(spark, data_dir))


# --- landing and feed -----------------------------------------------------------------


def ingest_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer table, written from the raw orders under the enforced schema."""
    layout = new_layout("ingest_raw_orders")
    jobs.land_raw_orders(spark, _raw(spark, data_dir), layout)
    return read_layer(spark, layout, RAW, jobs.RAW_TABLE)


def ingest_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer table of the feed: valid JSON messages as raw order rows
    with their offset, arrival and channel. Invalid ones go to a quarantine table."""
    layout = new_layout("ingest_order_feed")
    jobs.ingest_order_feed(spark, read_order_feed(spark, data_dir), layout)
    return read_layer(spark, layout, RAW, jobs.FEED_TABLE)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid JSON feed messages with the reason each fails."""
    return feed.feed_quarantine(read_order_feed(spark, data_dir))


def feed_channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages per channel, parsed and failed by reason, with the failed share."""
    return feed.feed_channel_quality(read_order_feed(spark, data_dir))


# --- status updates ----------------------------------------------------------------------


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table after the latest status change of each order was merged
    into it. Updates that match no order go to a quarantine table."""
    layout = new_layout("apply_status_updates")
    jobs.run_cleansing(spark, _raw(spark, data_dir), layout, CleansingRules(survivor_order="ingested_at"))
    jobs.merge_status_updates(spark, read_status_updates(spark, data_dir), layout)
    return read_layer(spark, layout, CLEANED, jobs.CLEANED_TABLE)


def orphan_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status updates without an order id, or naming no raw order."""
    return updates.orphan_status_updates(read_status_updates(spark, data_dir), _raw(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of every order's status, from its raw rows and later updates."""
    return updates.order_status_history(_raw(spark, data_dir), read_status_updates(spark, data_dir))


# --- profiles and audits ----------------------------------------------------------------


def cleansing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each dropping rule of the cleansing job."""
    return profile.cleansing_funnel(_raw(spark, data_dir))


def preview_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty raw orders as they were received, for a first look before cleansing."""
    return profile.preview(_raw(spark, data_dir), 20)


def quantity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows with a parsed order date whose quantity is zero or negative before repair."""
    return profile.quantity_violations(_raw(spark, data_dir))


def distinct_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw payment method labels as they reach normalization."""
    return profile.distinct_payment_methods(_raw(spark, data_dir))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and blank values per raw column."""
    return profile.null_profile(_raw(spark, data_dir))


def raw_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status, city and payment labels with their counts and normalized form."""
    return profile.raw_label_profile(_raw(spark, data_dir))


def order_date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order dates counted by the format that parses them."""
    return profile.order_date_format_profile(_raw(spark, data_dir))


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys held by several rows, with copies, differing versions and arrival span."""
    return audit.duplicate_order_keys(_raw(spark, data_dir))


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest received raw row of each order id, with how many rows carry the id."""
    return audit.latest_order_versions(_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that arrived more than two days after their order date."""
    return audit.late_arrivals(_raw(spark, data_dir))


def rejected_orders_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per arrival day and reason, to watch a source's quality over time."""
    return audit.rejection_trend(_raw(spark, data_dir))


def sales_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sales per order day with the orders and revenue that arrived
    more than two days late, to show when a day's figures settle."""
    clean = cleanse.cleanse_deduplicated(cleanse.dedupe_raw(_raw(spark, data_dir)), keep=("ingested_at",))
    return audit.sales_arrival_lag(clean)


def misread_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose date was probably written month first but is read day first."""
    return audit.misread_order_dates(_raw(spark, data_dir))


def double_counted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with several cleaned rows, and the revenue they count too much."""
    return audit.double_counted_orders(_clean(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marts cross-checked; the cleaned table is saved once so the
    marts and the expected figures all read the same rows."""
    return audit.mart_reconciliation(saved(_clean(spark, data_dir), "reconciled_orders"))


# --- generated dirty orders ----------------------------------------------------------------


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.synthesize_orders(read_table(spark, data_dir, "orders"), GENERATOR_SEED, GENERATOR_AS_OF)


def synthesize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean generated base orders, one per shared orders row."""
    return _base(spark, data_dir)


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated orders with ids, amounts, emails and phones blanked by divisibility."""
    return synth.inject_nulls(_base(spark, data_dir))


def mix_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated orders with the order day written in three formats."""
    return synth.mix_date_formats(_base(spark, data_dir))


def inject_bad_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated orders with quantities redrawn from -1 to 5 on every thirtieth row."""
    return synth.inject_bad_quantities(_base(spark, data_dir), GENERATOR_SEED)


def inject_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated orders with refunds on every fortieth row."""
    return synth.inject_refunds(_base(spark, data_dir), GENERATOR_SEED)


def assign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated orders with status, city and payment labels, NULL and case variants included."""
    return synth.assign_labels(_base(spark, data_dir), GENERATOR_SEED)


def inject_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated orders with lower-cased, padded cities on every tenth row."""
    return synth.inject_padding(synth.assign_labels(_base(spark, data_dir), GENERATOR_SEED))


def inject_bad_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated orders with broken emails and short phones by divisibility."""
    return synth.inject_bad_contacts(_base(spark, data_dir), GENERATOR_SEED)


def assign_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated orders with delivery dates for delivered-looking statuses."""
    labelled = synth.assign_labels(_base(spark, data_dir), GENERATOR_SEED)
    return synth.assign_delivery_dates(labelled, GENERATOR_SEED)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated orders with every fiftieth row emitted twice."""
    return synth.inject_duplicates(_base(spark, data_dir))


def generate_dirty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated dirty raw orders: every defect rule in order, twelve raw columns."""
    return synth.generate_dirty_orders(read_table(spark, data_dir, "orders"), GENERATOR_SEED, GENERATOR_AS_OF)


def dirty_orders_from_shared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty raw orders built from the shared orders, part and nation tables by integer rules."""
    return synth.dirty_orders_from_shared(
        read_table(spark, data_dir, "orders"),
        read_table(spark, data_dir, "part"),
        read_table(spark, data_dir, "nation"),
    )


# --- jobs that write layers -----------------------------------------------------------------
# These run the job into databases of their own and return what the job reports.


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw orders, rebuild the ten mart tables and return their row counts."""
    layout = new_layout("build_marts")
    jobs.run_cleansing(spark, _raw(spark, data_dir), layout)
    jobs.build_mart_tables(spark, layout)
    return jobs.mart_row_counts(spark, layout)


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, clean and report in order; returns the row count of every table."""
    layout = new_layout("refresh_all_layers")
    return jobs.refresh_all_layers(spark, _raw(spark, data_dir), layout)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the row count of every written table."""
    layout = new_layout("layer_row_counts")
    jobs.refresh_all_layers(spark, _raw(spark, data_dir), layout)
    return jobs.layer_row_counts(spark, layout)


def refresh_from_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table after a refresh from raw orders, feed and status updates together."""
    layout = new_layout("refresh_from_all_sources")
    sources = _raw(spark, data_dir), read_order_feed(spark, data_dir), read_status_updates(spark, data_dir)
    jobs.refresh_from_all_sources(spark, *sources, layout)
    return read_layer(spark, layout, CLEANED, jobs.CLEANED_TABLE)


def table_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types, rows and missing values of all tables after two refreshes in a row."""
    layout = new_layout("table_catalogue")
    for _ in range(2):
        jobs.refresh_all_layers(spark, _raw(spark, data_dir), layout)
    return jobs.table_catalogue(spark, layout)


def incremental_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw order files that have landed and merge them into the cleaned table."""
    cleaner = IncrementalCleaner(spark, new_run_dir(spark, "incremental_clean_orders"))
    cleaner.run(data_dir, file_glob="raw_orders.parquet")
    return cleaner.read()


# --- streams, run until the available input is processed ----------------------------------


def _await(*started) -> None:
    for query in started:
        query.awaitTermination()


def streaming_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw order files as a stream into the raw layer; returns the landed table."""
    root = new_run_dir(spark, "streaming_ingest_orders")
    table = os.path.join(root, "raw_orders")
    _await(
        landing.start_raw_ingest(
            spark, data_dir, table, os.path.join(root, "_checkpoint"), file_glob="raw_orders.parquet", available_now=True
        )
    )
    return spark.read.parquet(table)


def streaming_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order feed as a stream into raw rows and a quarantine; returns the valid rows."""
    root = new_run_dir(spark, "streaming_feed_ingest")
    valid, quarantine = os.path.join(root, "feed_orders"), os.path.join(root, "feed_quarantine")
    _await(
        *stream_feed.start_feed_ingest(
            spark, data_dir, valid, quarantine, os.path.join(root, "_checkpoint"),
            file_glob="order_feed.parquet", available_now=True,
        )
    )
    return spark.read.parquet(valid)
