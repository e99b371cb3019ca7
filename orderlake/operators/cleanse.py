"""Cleansing rules for raw order records.

Each rule is a plain ``DataFrame -> DataFrame`` function taking column names and
thresholds, so it works on any table and chains with ``DataFrame.transform``.
``clean_orders`` applies them in the published order:

deduplicate -> require order id -> parse order dates -> drop unparsed dates ->
parse delivery dates -> repair quantity -> normalize amount -> normalize status
-> normalize city -> validate email -> validate phone -> normalize payment
method -> check delivery dates -> add lineage -> conform columns.

Deduplication runs before any parsing or validation, so a key whose surviving
copy is invalid is dropped even when another copy would have passed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.contacts import email_is_plausible, normalized_email, phone_is_valid
from orderlake.functions.dates import ORDER_DATE_FORMATS, parse_mixed_date
from orderlake.functions.text import normalize_label_expr
from orderlake.schemas import CLEAN_COLUMNS, RAW_KEY


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c

REJECT_MISSING_ORDER_ID = "missing_order_id"
REJECT_UNPARSED_ORDER_DATE = "unparsed_order_date"
REJECT_INVALID_EMAIL = "invalid_email"
REJECT_INVALID_PHONE = "invalid_phone"


@dataclass(frozen=True)
class CleansingRules:
    """Parameters of the cleansing job; the defaults are the published rules."""

    key: tuple[str, ...] = RAW_KEY
    survivor_order: str | None = "ingested_at"
    order_date_formats: tuple[str, ...] = ORDER_DATE_FORMATS
    lenient_order_dates: bool = True
    delivery_date_formats: tuple[str, ...] = ("yyyy-MM-dd",)
    quantity_default: int = 1
    amount_default: int = 0
    phone_digits: int = 12
    invalid_phone: str = "drop"  # or "null": blank the phone and keep the row
    missing_label: str = "Unknown"
    source: str = "ecommerce_orders"
    processed_at: _dt.datetime | None = None


DEFAULT_RULES = CleansingRules()


# --- deduplication ---------------------------------------------------------


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = RAW_KEY,
    order_by: str | None = "ingested_at",
    copies_col: str | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULLs equal), keeping all columns.

    The survivor is the copy with the greatest ``order_by`` value; remaining
    ties go to the copy whose other columns compare greatest, so the choice is
    repeatable. It is one hash-partitioned aggregation: copies of a key are
    merged map-side before the shuffle, so a key held by a large share of the
    rows does not pile up in one task. ``copies_col`` adds the number of raw
    rows per key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = ([order_by] if order_by else []) + [c for c in rest if c != order_by]
    aggs = [F.max(F.struct(*ordered)).alias("_survivor")]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    # A 64-bit hash of the key leads the grouping, so the sorts of the
    # sort-based aggregation compare a well-spread 8-byte prefix rather than
    # key text whose first bytes are alike in every row (ids share a prefix).
    out = df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"_survivor.{c}").alias(c) for c in df.columns]
    if copies_col:
        cols.append(F.col(copies_col))
    return out.select(*cols)


# --- filters ----------------------------------------------------------------


def require(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not NULL (empty strings pass)."""
    return df.filter(F.col(column).isNotNull())


# --- parsing ----------------------------------------------------------------


def parse_dates(
    df: DataFrame,
    column: str,
    formats: Sequence[str] = ORDER_DATE_FORMATS,
    fallback: bool = True,
) -> DataFrame:
    """Replace a text column by the first date that parses, else NULL."""
    return df.withColumn(column, parse_mixed_date(column, formats, fallback))


def parse_order_dates(df: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    return parse_dates(df, "order_date", rules.order_date_formats, rules.lenient_order_dates)


def parse_delivery_dates(df: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    return parse_dates(df, "delivery_date", rules.delivery_date_formats, fallback=False)


# --- value repair -----------------------------------------------------------


def positive_or(column: str | Column, default: int) -> Column:
    """The value when above 0; zero, negative and NULL give ``default``."""
    c = _as_col(column)
    return F.when(c > 0, c).otherwise(F.lit(default))


def is_negative(column: str | Column) -> Column:
    """True below 0, false otherwise (NULL too)."""
    return F.coalesce(_as_col(column) < 0, F.lit(False))


def magnitude_or(column: str | Column, default: int) -> Column:
    """The absolute value; NULL, and the smallest value of the type, which has
    no positive counterpart, give ``default``."""
    c = _as_col(column)
    return F.coalesce(F.when(c < 0, F.try_subtract(F.lit(0), c)).otherwise(c), F.lit(default))


def repair_non_positive(df: DataFrame, column: str = "quantity", default: int = 1) -> DataFrame:
    """Keep values above 0; zero, negative and NULL become ``default``."""
    return df.withColumn(column, positive_or(column, default))


def flag_negative(df: DataFrame, column: str = "amount", flag: str = "is_refund") -> DataFrame:
    """``flag`` is true when ``column`` is below 0, false otherwise (NULL too)."""
    return df.withColumn(flag, is_negative(column))


def normalize_amount(
    df: DataFrame, column: str = "amount", flag: str = "is_refund", default: int = 0
) -> DataFrame:
    """Flag negative amounts, then replace the amount by its magnitude (NULL -> default)."""
    return df.withColumns({flag: is_negative(column), column: magnitude_or(column, default)})


def normalize_label(
    df: DataFrame, column: str, trim: bool = True, missing: str = "Unknown"
) -> DataFrame:
    """Title-case a label (optionally trimming spaces first); NULL becomes ``missing``."""
    return df.withColumn(column, normalize_label_expr(column, trim, missing))


def normalize_status(df: DataFrame, missing: str = "Unknown") -> DataFrame:
    """Status labels are title-cased without trimming, so padding is kept."""
    return normalize_label(df, "status", trim=False, missing=missing)


def normalize_city(df: DataFrame, missing: str = "Unknown") -> DataFrame:
    return normalize_label(df, "city", trim=True, missing=missing)


def normalize_payment_method(df: DataFrame, missing: str = "Unknown") -> DataFrame:
    return normalize_label(df, "payment_method", trim=True, missing=missing)


# --- validation ---------------------------------------------------------------


def email_ok(column: str | Column = "email") -> Column:
    """True when the email contains '@'; false otherwise (NULL too)."""
    return F.coalesce(email_is_plausible(_as_col(column)), F.lit(False))


def phone_ok(column: str | Column = "phone", digits: int = 12) -> Column:
    """True when the phone holds exactly ``digits`` ASCII digits; false otherwise (NULL too)."""
    return F.coalesce(phone_is_valid(_as_col(column), digits), F.lit(False))


def validate_email(df: DataFrame, column: str = "email", on_invalid: str = "drop") -> DataFrame:
    """Keep rows whose email contains '@', lower-cased and trimmed.

    ``on_invalid="null"`` keeps other rows with a NULL email instead.
    """
    valid = email_ok(column)
    kept = df.filter(valid) if on_invalid == "drop" else df
    return kept.withColumn(column, F.when(valid, normalized_email(column)))


def validate_phone(
    df: DataFrame,
    column: str = "phone",
    digits: int = 12,
    on_invalid: str = "drop",
    flag: str = "is_valid_phone",
) -> DataFrame:
    """Phones must hold exactly ``digits`` ASCII digits; the text is kept as is.

    ``on_invalid="drop"`` drops other rows; ``"null"`` blanks their phone and
    keeps them. ``flag`` is true exactly when the phone is present afterwards.
    """
    _check_on_invalid(on_invalid)
    valid = phone_ok(column, digits)
    if on_invalid == "drop":
        return df.filter(valid).withColumn(flag, F.col(column).isNotNull())
    kept = F.when(valid, F.col(column))
    return df.withColumns({column: kept, flag: kept.isNotNull()})


def _check_on_invalid(on_invalid: str) -> None:
    if on_invalid not in ("drop", "null"):
        raise ValueError("on_invalid must be 'drop' or 'null'")


# --- delivery dates and lineage ---------------------------------------------


def is_before(column: str | Column, other: str | Column) -> Column:
    """True when both values exist and ``column`` is strictly earlier."""
    return F.coalesce(_as_col(column) < _as_col(other), F.lit(False))


def flag_before(
    df: DataFrame, column: str, reference: str, flag: str = "delivery_before_order"
) -> DataFrame:
    """``flag`` is true when both dates exist and ``column`` is strictly earlier."""
    return df.withColumn(flag, is_before(column, reference))


def fill_from(df: DataFrame, column: str, source: str) -> DataFrame:
    """A NULL ``column`` takes the value of ``source``."""
    return df.withColumn(column, F.coalesce(F.col(column), F.col(source)))


def check_delivery_dates(df: DataFrame) -> DataFrame:
    """Flag deliveries dated before their order, then fill missing ones with the order date."""
    return fill_from(flag_before(df, "delivery_date", "order_date"), "delivery_date", "order_date")


def run_time(at: _dt.datetime | None = None) -> Column:
    """``at`` as a timestamp, or the query's start time (one value per query)."""
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def add_lineage(
    df: DataFrame, source: str = "ecommerce_orders", at: _dt.datetime | None = None
) -> DataFrame:
    """Stamp rows with ``processed_timestamp`` (one value per run) and ``data_source``."""
    return df.withColumns({"processed_timestamp": run_time(at), "data_source": F.lit(source)})


def conform(df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Project the cleaned columns in their published order."""
    return df.select(*columns)


# --- the whole job -------------------------------------------------------------


def dedupe_raw(raw: DataFrame, rules: CleansingRules = DEFAULT_RULES, copies_col: str | None = None) -> DataFrame:
    """Deduplicate by the rules' key; without an arrival column (generated
    rows), ties are broken by the other columns alone."""
    order_by = rules.survivor_order if rules.survivor_order in raw.columns else None
    return deduplicate(raw, rules.key, order_by, copies_col)


def cleanse_deduplicated(
    deduped: DataFrame, rules: CleansingRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Every rule after deduplication, in order; returns the cleaned columns
    (and the ``keep`` columns, carried through unchanged).

    The rules are the single-rule functions above, fused: the dropping rules
    (order id, order date, email and, by default, phone) become one filter
    on the raw values and every rewrite one projection, which is the plan the
    optimizer would make of the chain, without building a DataFrame per rule.
    """
    _check_on_invalid(rules.invalid_phone)
    order_date = parse_mixed_date("order_date", rules.order_date_formats, rules.lenient_order_dates)
    keep_row = F.col("order_id").isNotNull() & order_date.isNotNull() & email_ok("email")
    if rules.invalid_phone == "drop":
        keep_row = keep_row & phone_ok("phone", rules.phone_digits)
    return rewrite_kept(deduped.filter(keep_row).withColumn("_order_date", order_date), rules, keep)


def rewrite_kept(kept: DataFrame, rules: CleansingRules = DEFAULT_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaned columns (and the ``keep`` columns) of rows that no rule drops.
    ``_order_date`` holds their parsed order date."""
    phone = F.col("phone")
    if rules.invalid_phone != "drop":
        phone = F.when(phone_ok("phone", rules.phone_digits), phone)
    # The parsed dates are used several times below; a projection of their
    # own computes each once per row.
    staged = kept.withColumn("_delivery", parse_mixed_date("delivery_date", rules.delivery_date_formats, False))
    order_date, delivery = F.col("_order_date"), F.col("_delivery")
    columns = {
        "order_id": F.col("order_id"),
        "customer_id": F.col("customer_id"),
        "order_date": order_date,
        "product_name": F.col("product_name"),
        "quantity": positive_or("quantity", rules.quantity_default),
        "amount": magnitude_or("amount", rules.amount_default),
        "status": normalize_label_expr("status", False, rules.missing_label),
        "city": normalize_label_expr("city", True, rules.missing_label),
        "payment_method": normalize_label_expr("payment_method", True, rules.missing_label),
        "is_refund": is_negative("amount"),
        "is_valid_phone": phone.isNotNull(),
        "email": normalized_email("email"),
        "phone": phone,
        "delivery_date": F.coalesce(delivery, order_date),
        "delivery_before_order": is_before(delivery, order_date),
        "processed_timestamp": run_time(rules.processed_at),
        "data_source": F.lit(rules.source),
    }
    return staged.select(*[columns[c].alias(c) for c in CLEAN_COLUMNS], *[F.col(c) for c in keep])


def clean_orders(raw: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate, parse, repair, validate and flag raw orders into the cleaned table."""
    return cleanse_deduplicated(dedupe_raw(raw, rules), rules)


def classify_deduplicated(deduped: DataFrame, rules: CleansingRules = DEFAULT_RULES, parsed_col: str | None = None) -> DataFrame:
    """Deduplicated raw rows with ``reject_reason`` (NULL for rows that are kept).
    ``parsed_col`` adds the parsed order date."""
    parsed = parse_mixed_date("order_date", rules.order_date_formats, rules.lenient_order_dates)
    if parsed_col:
        deduped = deduped.withColumn(parsed_col, parsed)
        parsed = F.col(parsed_col)
    reason = (
        F.when(F.col("order_id").isNull(), F.lit(REJECT_MISSING_ORDER_ID))
        .when(parsed.isNull(), F.lit(REJECT_UNPARSED_ORDER_DATE))
        .when(~email_ok("email"), F.lit(REJECT_INVALID_EMAIL))
    )
    if rules.invalid_phone == "drop":
        reason = reason.when(~phone_ok("phone", rules.phone_digits), F.lit(REJECT_INVALID_PHONE))
    return deduped.withColumn("reject_reason", reason)


def rejected_orders(raw: DataFrame, rules: CleansingRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicated raw rows that cleansing drops, with the first rule they fail."""
    return classify_deduplicated(dedupe_raw(raw, rules), rules).filter(
        F.col("reject_reason").isNotNull()
    )
