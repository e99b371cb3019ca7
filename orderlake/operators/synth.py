"""Repeatable generation of deliberately dirty raw orders, for load tests of
the cleansing job at any size.

Rows come from a table with one row per order (the shared ``orders`` table),
so the generated volume grows with it. ``i`` is the 1-based rank of the
order key, computed with a distributed numbering. Every random choice is
``draw(seed, field, i, m)``, a hash of its inputs, so the same parameters give
the same rows on any partitioning. Defects are placed by divisibility of
``i``: with ``every=n`` a rule applies where ``i % n = 0``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.draw import draw
from orderlake.operators.windows import global_row_number
from orderlake.schemas import RAW_ORDER_FIELDS

# Product names of the generated orders.
PRODUCTS = ("Laptop", "Mobile Phone", "Tablet", "Headphones", "Smart Watch", "Camera", "Keyboard", "Mouse")
# Status labels with their case variants and a missing value, drawn uniformly.
STATUSES = ("Delivered", "delivered", "DELIVERED", "Pending", "pending", "Cancelled", "CANCELLED", "Returned", None, "Unknown")
# Cities, one of them missing.
CITIES = ("Mumbai", "Delhi", "Bangalore", "Chennai", "Kolkata", "Hyderabad", "Pune", None)
# Payment methods, one of them lower-case and one missing.
PAYMENT_METHODS = ("Credit Card", "Debit Card", "UPI", "Cash on Delivery", "Net Banking", "wallet", None)

NULL_EVERY = {"order_id": 20, "amount": 25, "email": 20, "phone": 18}

BASE_COLUMNS = ("i", "order_id", "customer_id", "order_day", "product_name", "quantity", "amount", "email", "phone")


def _pick(values: tuple, index: Column) -> Column:
    """Entry ``index`` (0-based) of a literal list."""
    return F.element_at(F.array(*[F.lit(v).cast("string") for v in values]), (index + 1).cast("int"))


def _fmt(pattern: str, value: Column) -> Column:
    """``format_string`` that keeps NULL as NULL instead of the text 'null'."""
    return F.when(value.isNotNull(), F.format_string(pattern, value))


def _every(n: int) -> Column:
    return F.col("i") % F.lit(n) == 0


def synthesize_orders(orders: DataFrame, seed: int, as_of: _dt.date, key: str = "o_orderkey") -> DataFrame:
    """Clean base rows, one per row of ``orders``."""
    numbered = global_row_number(orders.select(key), [F.col(key).asc()], "i")

    def d(field: str, m: int) -> Column:
        return draw(seed, field, "i", m)

    return numbered.select(
        "i",
        F.format_string("ORD%05d", F.col("i")).alias("order_id"),
        F.format_string("CUST%04d", d("customer", 500) + 1).alias("customer_id"),
        F.date_sub(F.lit(as_of), d("order_date", 366).cast("int")).alias("order_day"),
        _pick(PRODUCTS, d("product", 8)).alias("product_name"),
        (d("quantity", 5) + 1).cast("int").alias("quantity"),
        (d("amount", 49501) + 500).cast("int").alias("amount"),
        F.concat(F.lit("customer"), (d("email", 500) + 1).cast("string"), F.lit("@email.com")).alias("email"),
        F.concat(F.lit("+91"), (d("phone", 3000000000) + 7000000000).cast("string")).alias("phone"),
    )


def inject_nulls(df: DataFrame, every: dict[str, int] | None = None) -> DataFrame:
    """Blank each listed column on rows where ``i`` is divisible by its number."""
    every = NULL_EVERY if every is None else every
    return df.withColumns({c: F.when(~_every(n), F.col(c)) for c, n in every.items()})


def mix_date_formats(df: DataFrame, day: str = "order_day", column: str = "order_date") -> DataFrame:
    """Render the day as text: i % 3 = 0 ISO, 1 day-first, 2 year-first with slashes."""
    r = F.col("i") % 3
    text = (
        F.when(r == 0, F.date_format(day, "yyyy-MM-dd"))
        .when(r == 1, F.date_format(day, "dd/MM/yyyy"))
        .otherwise(F.date_format(day, "yyyy/MM/dd"))
    )
    return df.withColumn(column, text)


def inject_bad_quantities(df: DataFrame, seed: int, every: int = 30) -> DataFrame:
    """Redraw the quantity from -1 to 5 on every ``every``-th row."""
    bad = (draw(seed, "bad_quantity", "i", 7) - 1).cast("int")
    return df.withColumn("quantity", F.when(_every(every), bad).otherwise(F.col("quantity")))


def inject_refunds(df: DataFrame, seed: int, every: int = 40) -> DataFrame:
    """Turn present amounts into refunds of -5000 to -100 on every ``every``-th row."""
    refund = (-(draw(seed, "refund", "i", 4901) + 100)).cast("int")
    hit = _every(every) & F.col("amount").isNotNull()
    return df.withColumn("amount", F.when(hit, refund).otherwise(F.col("amount")))


def assign_labels(df: DataFrame, seed: int) -> DataFrame:
    """Status, city and payment method drawn from lists with NULL and case variants."""
    return df.withColumns(
        {
            "status": _pick(STATUSES, draw(seed, "status", "i", len(STATUSES))),
            "city": _pick(CITIES, draw(seed, "city", "i", len(CITIES))),
            "payment_method": _pick(PAYMENT_METHODS, draw(seed, "payment_method", "i", len(PAYMENT_METHODS))),
        }
    )


def inject_padding(df: DataFrame, every: int = 10, column: str = "city") -> DataFrame:
    """Lower-case present values and pad them with two spaces on each side."""
    c = F.col(column)
    padded = F.concat(F.lit("  "), F.lower(c), F.lit("  "))
    return df.withColumn(column, F.when(_every(every) & c.isNotNull(), padded).otherwise(c))


def inject_bad_contacts(df: DataFrame, seed: int, email_every: int = 15, phone_every: int = 12) -> DataFrame:
    """Cut the domain off present emails and replace present phones by seven digits."""
    email, phone = F.col("email"), F.col("phone")
    short_phone = (draw(seed, "bad_phone", "i", 9000000) + 1000000).cast("string")
    return df.withColumns(
        {
            "email": F.when(_every(email_every) & email.isNotNull(), F.substring_index(email, "@", 1)).otherwise(email),
            "phone": F.when(_every(phone_every) & phone.isNotNull(), short_phone).otherwise(phone),
        }
    )


def assign_delivery_dates(df: DataFrame, seed: int, day: str = "order_day") -> DataFrame:
    """Rows whose lower-cased status contains 'deliver' get the day plus -5..20
    days as ISO text; other rows (NULL status too) get NULL."""
    lag = (draw(seed, "delivery", "i", 26) - 5).cast("int")
    looks_delivered = F.coalesce(F.lower("status").contains("deliver"), F.lit(False))
    return df.withColumn(
        "delivery_date",
        F.when(looks_delivered, F.date_format(F.date_add(F.col(day), lag), "yyyy-MM-dd")),
    )


def inject_duplicates(df: DataFrame, every: int = 50) -> DataFrame:
    """Emit every ``every``-th row twice (a narrow explode, no extra scan)."""
    copies = F.when(_every(every), F.lit(2)).otherwise(F.lit(1))
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy")


def generate_dirty_orders(orders: DataFrame, seed: int, as_of: _dt.date) -> DataFrame:
    """All defect rules in order, as twelve raw columns; N + floor(N / 50) rows."""
    base = synthesize_orders(orders, seed, as_of)
    dirty = (
        base.transform(inject_nulls)
        .transform(mix_date_formats)
        .transform(inject_bad_quantities, seed)
        .transform(inject_refunds, seed)
        .transform(assign_labels, seed)
        .transform(inject_padding)
        .transform(inject_bad_contacts, seed)
        .transform(assign_delivery_dates, seed)
        .transform(inject_duplicates)
    )
    return dirty.select(*[f.name for f in RAW_ORDER_FIELDS.fields])


def build_raw(spark, n: int, seed: int, as_of: _dt.date) -> DataFrame:
    """``n`` generated orders plus their copies, without an input table: the
    order keys 1..n come from ``spark.range``, which Spark splits across
    tasks, so any ``n`` is generated in parallel."""
    keys = spark.range(1, n + 1).select(F.col("id").alias("o_orderkey"))
    return generate_dirty_orders(keys, seed, as_of)


# --- dirty orders by fixed integer rules over the shared tables -------------------------

# Status labels indexed by o_orderkey % 10.
SHARED_STATUSES = STATUSES
# Payment methods indexed by o_orderkey % 7.
SHARED_PAYMENT_METHODS = PAYMENT_METHODS
NATION_COUNT = 25


def dirty_orders_from_shared(orders: DataFrame, part: DataFrame, nation: DataFrame) -> DataFrame:
    """Dirty raw orders from the shared ``orders``, ``part`` and ``nation``
    tables by integer rules only, so any engine can build the same rows.

    Order k takes the product of part k modulo the number of parts, so every
    part is used, and the join is left to Spark's size checks. Cities come from
    the 25 nations, which are broadcast whatever the data size.
    """
    k, c = F.col("o_orderkey"), F.col("o_custkey")
    d = F.to_date(F.col("o_orderdate"))

    def hit(n: int) -> Column:
        return k % n == 0

    products = part.select(
        F.col("p_partkey").alias("_pk"), F.col("p_name").alias("product_name")
    )
    cities = nation.select(F.col("n_nationkey").cast("bigint").alias("_nk"), F.col("n_name").alias("_city"))
    base = orders.select(
        k.alias("o_orderkey"), c.alias("o_custkey"), d.alias("_d"), F.col("o_totalprice"),
        (k % part.select(F.count(F.lit(1))).scalar()).alias("_pk"), ((k + c) % NATION_COUNT).alias("_nk"),
    )
    joined = base.join(products, "_pk", "left").join(F.broadcast(cities), "_nk", "left")
    k, c, d = F.col("o_orderkey"), F.col("o_custkey"), F.col("_d")
    r3 = k % 3
    order_date = (
        F.when(hit(101), F.lit("n/a"))
        .when(hit(97), F.date_format(d, "MM/dd/yyyy"))
        .when(r3 == 0, F.date_format(d, "yyyy-MM-dd"))
        .when(r3 == 1, F.date_format(d, "dd/MM/yyyy"))
        .otherwise(F.date_format(d, "yyyy/MM/dd"))
    )
    price = F.floor(F.col("o_totalprice") / 10).cast("int")
    normal_email = F.concat(F.lit("user"), c.cast("string"), F.lit("@example.com"))
    out = joined.select(
        F.when(~hit(19), F.format_string("ORD%09d", k)).alias("order_id"),
        _fmt("CUST%07d", c).alias("customer_id"),
        order_date.alias("order_date"),
        F.col("product_name"),
        F.when(hit(29), -(k % 2)).otherwise(1 + F.floor(k / 10) % 5).cast("int").alias("quantity"),
        F.when(hit(23), F.lit(None).cast("int")).when(hit(37), -price).otherwise(price).alias("amount"),
        _pick(SHARED_STATUSES, k % 10).alias("status"),
        F.when(hit(11), F.lit(None).cast("string"))
        .when(hit(13), F.concat(F.lit("  "), F.lower("_city"), F.lit("  ")))
        .otherwise(F.col("_city"))
        .alias("city"),
        _pick(SHARED_PAYMENT_METHODS, k % 7).alias("payment_method"),
        F.when(hit(31), F.lit(None).cast("string"))
        .when(hit(17), F.concat(F.lit("user"), c.cast("string")))
        .when(hit(41), F.concat(F.lit(" "), F.upper(normal_email), F.lit(" ")))
        .otherwise(normal_email)
        .alias("email"),
        F.when(hit(43), F.lit(None).cast("string"))
        .when(hit(47), _fmt("%07d", c))
        .when(hit(53), _fmt("+91-%010d", c))
        .otherwise(_fmt("+91%010d", c))
        .alias("phone"),
        F.when(
            (k % 10 < 3) & ~hit(59),
            F.date_format(F.date_add(d, ((k + c) % 26 - 5).cast("int")), "yyyy-MM-dd"),
        ).alias("delivery_date"),
        k.alias("_k"),
    )
    copies = F.when(F.col("_k") % 61 == 0, F.lit(2)).otherwise(F.lit(1))
    return out.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy", "_k")
