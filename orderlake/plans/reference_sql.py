"""DuckDB SQL stating what the named queries return, used to test them.

Each constant is one self-contained statement over views named after the
input tables (``raw_orders``, ``order_feed``, ``status_updates``, ``orders``,
``part``, ``nation``). Queries whose output includes the run's processing
time have no statement here. Ratios use ``round(x::VARCHAR::DECIMAL, 2)`` so
that DuckDB rounds half-up from the shortest decimal text of the double, as
Spark does.
"""

from __future__ import annotations


def _title(x: str) -> str:
    # Lower-case, then upper-case the first character of each space-separated word.
    return (
        f"array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def _r2(x: str) -> str:
    return f"round(({x})::VARCHAR::DECIMAL(38,18), 2)::DOUBLE"


def _safe_div(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END)"


_YEAR = r"([0-9]{4}|-[0-9]{4,6}|\+[0-9]{5,6})"


def _date_of(s: str, shape: str, year: int, month: int, day: int) -> str:
    """The date whose parts are the numbered groups of ``shape``; a missing part is 1."""
    parts = (f"coalesce(nullif(regexp_extract({s}, '{shape}', {i}), '')::INTEGER, 1)" for i in (year, month, day))
    return f"(CASE WHEN regexp_full_match({s}, '{shape}') THEN try(make_date({', '.join(parts)})) END)"


def _lenient(s: str) -> str:
    return _date_of(s, r"(?s)\s*([+-]?[0-9]{4,7})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?\s*", 1, 2, 3)


def _delivery_date(s: str) -> str:
    return _date_of(s, "([0-9]{4})-([0-9]{2})-([0-9]{2})", 1, 2, 3)


def _iso(s: str) -> str:
    return _date_of(s, f"{_YEAR}-([0-9]{{2}})-([0-9]{{2}})", 1, 2, 3)


def _dmy(s: str) -> str:
    return _date_of(s, f"([0-9]{{2}})/([0-9]{{2}})/{_YEAR}", 3, 2, 1)


def _mdy(s: str) -> str:
    return _date_of(s, f"([0-9]{{2}})/([0-9]{{2}})/{_YEAR}", 3, 1, 2)


def _ymd(s: str) -> str:
    return _date_of(s, f"{_YEAR}/([0-9]{{2}})/([0-9]{{2}})", 1, 2, 3)


def _order_date(s: str) -> str:
    return f"coalesce({_iso(s)}, {_dmy(s)}, {_mdy(s)}, {_ymd(s)}, {_lenient(s)})"


def _digits(s: str) -> str:
    return f"length(regexp_replace({s}, '[^0-9]', '', 'g'))"


_SURVIVOR_ORDER = (
    "ingested_at DESC, product_name DESC NULLS LAST, quantity DESC NULLS LAST, "
    "amount DESC NULLS LAST, status DESC NULLS LAST, city DESC NULLS LAST, "
    "payment_method DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, "
    "delivery_date DESC NULLS LAST"
)

def _deduplicated(source: str = "raw_orders") -> str:
    # One raw row per raw key: the latest-ingested copy, ties to the greatest other columns.
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, order_date
                               ORDER BY {_SURVIVOR_ORDER}) AS rn
  FROM {source}) WHERE rn = 1
"""


DEDUPLICATED_ORDERS_SQL = _deduplicated()

# The cleaned table without its processing time.
_CLEAN_TEMPLATE = """
SELECT order_id, customer_id, od AS order_date, product_name,
       CASE WHEN quantity > 0 THEN quantity ELSE 1 END AS quantity,
       coalesce(abs(amount), 0)::INTEGER AS amount,
       coalesce({status}, 'Unknown') AS status,
       coalesce({city}, 'Unknown') AS city,
       coalesce({payment}, 'Unknown') AS payment_method,
       coalesce(amount < 0, false) AS is_refund,
       {phone} IS NOT NULL AS is_valid_phone,
       trim(lower(email), ' ') AS email,
       {phone} AS phone,
       coalesce(dd, od) AS delivery_date,
       coalesce(dd < od, false) AS delivery_before_order,
       'ecommerce_orders' AS data_source{extra}
FROM (SELECT *, {od} AS od, {dd} AS dd
      FROM ({dedup}) d) p
WHERE order_id IS NOT NULL AND od IS NOT NULL AND contains(email, '@')
  {phone_filter}
"""


def _clean_body(keep_invalid_phones: bool = False, source: str = "raw_orders", extra: str = "") -> str:
    valid = f"{_digits('phone')} = 12"
    return _CLEAN_TEMPLATE.format(
        phone=f"(CASE WHEN {valid} THEN phone END)" if keep_invalid_phones else "phone",
        od=_order_date("order_date"),
        dd=_delivery_date("delivery_date"),
        dedup=_deduplicated(source),
        status=_title("status"),
        city=_title("trim(city, ' ')"),
        payment=_title("trim(payment_method, ' ')"),
        phone_filter="" if keep_invalid_phones else f"AND {valid}",
        extra=extra,
    )


_CLEAN_BODY = _clean_body()


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({_CLEAN_BODY})\n{body}"


_TRIMMED_CITY = "trim(city, ' ')"
_TRIMMED_PAYMENT = "trim(payment_method, ' ')"
_COMPLETED = "status = 'Delivered' AND NOT is_refund"

DEDUPLICATE_ORDERS_SQL = DEDUPLICATED_ORDERS_SQL

REQUIRE_ORDER_ID_SQL = "SELECT * FROM raw_orders WHERE order_id IS NOT NULL"

PARSE_ORDER_DATES_SQL = f"SELECT * REPLACE ({_order_date('order_date')} AS order_date) FROM raw_orders"

PARSE_DELIVERY_DATES_SQL = f"SELECT * REPLACE ({_delivery_date('delivery_date')} AS delivery_date) FROM raw_orders"

REPAIR_QUANTITY_SQL = (
    "SELECT * REPLACE (CASE WHEN quantity > 0 THEN quantity ELSE 1 END AS quantity) FROM raw_orders"
)

NORMALIZE_AMOUNT_SQL = (
    "SELECT * REPLACE (coalesce(abs(amount), 0)::INTEGER AS amount), "
    "coalesce(amount < 0, false) AS is_refund FROM raw_orders"
)

NORMALIZE_STATUS_SQL = f"SELECT * REPLACE (coalesce({_title('status')}, 'Unknown') AS status) FROM raw_orders"

NORMALIZE_CITY_SQL = (
    f"SELECT * REPLACE (coalesce({_title(_TRIMMED_CITY)}, 'Unknown') AS city) "
    "FROM raw_orders"
)

NORMALIZE_PAYMENT_METHOD_SQL = (
    f"SELECT * REPLACE (coalesce({_title(_TRIMMED_PAYMENT)}, 'Unknown') "
    "AS payment_method) FROM raw_orders"
)

VALIDATE_EMAIL_SQL = (
    "SELECT * REPLACE (trim(lower(email), ' ') AS email) FROM raw_orders WHERE contains(email, '@')"
)

VALIDATE_PHONE_SQL = f"SELECT *, true AS is_valid_phone FROM raw_orders WHERE {_digits('phone')} = 12"

CHECK_DELIVERY_DATES_SQL = f"""
SELECT * EXCLUDE (od, dd) REPLACE (coalesce(dd, od) AS delivery_date, od AS order_date),
       coalesce(dd < od, false) AS delivery_before_order
FROM (SELECT *, {_order_date('order_date')} AS od, {_delivery_date('delivery_date')} AS dd FROM raw_orders)
"""

REJECTED_ORDERS_SQL = f"""
SELECT * EXCLUDE (od) FROM (
  SELECT *, {_order_date('order_date')} AS od,
         CASE WHEN order_id IS NULL THEN 'missing_order_id'
              WHEN {_order_date('order_date')} IS NULL THEN 'unparsed_order_date'
              WHEN NOT coalesce(contains(email, '@'), false) THEN 'invalid_email'
              WHEN NOT coalesce({_digits('phone')} = 12, false) THEN 'invalid_phone'
         END AS reject_reason
  FROM ({DEDUPLICATED_ORDERS_SQL}) d)
WHERE reject_reason IS NOT NULL
"""

DAILY_SALES_SQL = _with_clean(f"""
SELECT order_date, count(order_id)::BIGINT AS total_orders, sum(amount)::BIGINT AS total_revenue,
       avg(amount)::DOUBLE AS avg_amount, count(DISTINCT customer_id)::BIGINT AS unique_customers,
       sum(quantity)::BIGINT AS total_quantity,
       {_r2(_safe_div('sum(amount)', 'count(DISTINCT customer_id)'))} AS revenue_per_customer
FROM clean WHERE {_COMPLETED} GROUP BY order_date ORDER BY order_date
""")

_CLV_BODY = f"""
SELECT *, {_r2(_safe_div('total_orders', 'customer_tenure_dayes + 1'))} AS order_frequency FROM (
  SELECT *, CASE WHEN lifetime_value > 100000 THEN 'VIP' WHEN lifetime_value > 50000 THEN 'Premium'
                 WHEN lifetime_value > 20000 THEN 'Regular' ELSE 'New' END AS customer_segment
  FROM (
    SELECT customer_id, count(order_id)::BIGINT AS total_orders, sum(amount)::BIGINT AS lifetime_value,
           avg(amount)::DOUBLE AS average_order_value, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date,
           count(DISTINCT product_name)::BIGINT AS unique_product_purchased,
           count(DISTINCT city)::BIGINT AS cities_ordered_from,
           date_diff('day', min(order_date), max(order_date))::INTEGER AS customer_tenure_dayes
    FROM clean WHERE {_COMPLETED} GROUP BY customer_id))
"""

CUSTOMER_CLV_SQL = _with_clean(_CLV_BODY)

CUSTOMER_SEGMENT_COUNTS_SQL = _with_clean(f"""
SELECT customer_segment, count(*)::BIGINT AS customers, sum(lifetime_value)::BIGINT AS lifetime_value
FROM ({_CLV_BODY}) GROUP BY customer_segment
""")

_PRODUCT_TOTALS = f"""
SELECT product_name, count(order_id)::BIGINT AS total_orders, sum(amount)::BIGINT AS total_revenue,
       sum(quantity)::BIGINT AS total_unit_sold, avg(amount)::DOUBLE AS average_selling_price,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       {_r2(_safe_div('sum(amount)', 'sum(quantity)'))} AS revenue_per_unit
FROM clean WHERE {_COMPLETED} GROUP BY product_name
"""

PRODUCT_PERFORMANCE_SQL = _with_clean(f"""
SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY total_revenue DESC)::INTEGER AS revenue_rank
FROM ({_PRODUCT_TOTALS}) ORDER BY total_revenue DESC
""")

PRODUCT_PERFORMANCE_GLOBAL_RANK_SQL = _with_clean(f"""
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, product_name ASC NULLS LAST)::INTEGER AS revenue_rank
FROM ({_PRODUCT_TOTALS}) ORDER BY revenue_rank
""")

CITY_PERFORMANCE_SQL = _with_clean(f"""
SELECT city, count(order_id)::BIGINT AS total_orders, sum(amount)::BIGINT AS total_revenue,
       avg(amount)::DOUBLE AS average_order_value, count(DISTINCT customer_id)::BIGINT AS unique_customer,
       count(DISTINCT product_name)::BIGINT AS product_sold,
       {_r2(_safe_div('sum(amount)', 'count(DISTINCT customer_id)'))} AS order_per_customer
FROM clean WHERE {_COMPLETED} GROUP BY city ORDER BY total_revenue DESC
""")


def _payment(where: str) -> str:
    return _with_clean(f"""
SELECT *, {_r2(_safe_div('refund_count', 'total_transactions') + ' * 100')} AS refund_rate FROM (
  SELECT payment_method, count(order_id)::BIGINT AS total_transactions, sum(amount)::BIGINT AS total_amount,
         avg(amount)::DOUBLE AS average_transaction_value,
         sum(CASE WHEN is_refund THEN 1 ELSE 0 END)::BIGINT AS refund_count,
         sum(CASE WHEN is_refund THEN amount ELSE 0 END)::BIGINT AS refund_amount
  FROM clean WHERE {where} GROUP BY payment_method)
ORDER BY total_amount DESC
""")


PAYMENT_ANALYSIS_SQL = _payment(_COMPLETED)
PAYMENT_ANALYSIS_WITH_REFUNDS_SQL = _payment("status = 'Delivered'")

MONTHLY_TREND_SQL = _with_clean(f"""
SELECT *, CASE WHEN prev_month_revenue IS NOT NULL AND prev_month_revenue <> 0
               THEN {_r2('(total_revenue - prev_month_revenue) / prev_month_revenue * 100')} END AS mom_growth_pct
FROM (
  SELECT *, lag(total_revenue) OVER (ORDER BY year_month) AS prev_month_revenue FROM (
    SELECT strftime(order_date, '%Y-%m') AS year_month, count(order_id)::BIGINT AS total_orders,
           sum(amount)::BIGINT AS total_revenue, avg(amount)::DOUBLE AS avg_order_value,
           count(DISTINCT customer_id)::BIGINT AS unique_customers
    FROM clean WHERE {_COMPLETED} GROUP BY 1))
ORDER BY year_month
""")

STATUS_SUMMARY_SQL = _with_clean(f"""
SELECT *, {_r2(_safe_div('order_count', 'sum(order_count) OVER ()') + ' * 100')} AS percentage FROM (
  SELECT status, count(order_id)::BIGINT AS order_count, sum(amount)::BIGINT AS total_amount,
         avg(amount)::DOUBLE AS average_amount
  FROM clean GROUP BY status)
""")

# The approximate median equals the exact lower median on groups under 10,000 rows.
DELIVERY_PERFORMANCE_SQL = _with_clean("""
SELECT city, count(order_id)::BIGINT AS order_count, avg(days)::DOUBLE AS avg_delivery_days,
       min(days)::INTEGER AS minimum_delivery_days, max(days)::INTEGER AS maximum_delivery_days,
       quantile_disc(days, 0.5)::INTEGER AS median_delivery_days
FROM (SELECT *, date_diff('day', order_date, delivery_date) AS days FROM clean
      WHERE status = 'Delivered' AND NOT delivery_before_order AND delivery_date IS NOT NULL)
GROUP BY city ORDER BY avg_delivery_days
""")

DELIVERY_PERFORMANCE_EXACT_MEDIAN_SQL = DELIVERY_PERFORMANCE_SQL

CUSTOMER_COHORTS_SQL = _with_clean("""
SELECT customer_id, min(order_date) AS first_order_date, strftime(min(order_date), '%Y-%m') AS cohort_month
FROM clean WHERE status = 'Delivered' GROUP BY customer_id
""")

COHORT_ANALYSIS_SQL = _with_clean("""
SELECT c.cohort_month, strftime(o.order_date, '%Y-%m') AS order_month,
       count(DISTINCT o.customer_id)::BIGINT AS active_customers, sum(o.amount)::BIGINT AS cohort_revenue
FROM clean o JOIN (SELECT customer_id, strftime(min(order_date), '%Y-%m') AS cohort_month
                   FROM clean WHERE status = 'Delivered' GROUP BY customer_id) c
  ON o.customer_id = c.customer_id
WHERE o.status = 'Delivered'
GROUP BY 1, 2 ORDER BY 1, 2
""")



def _month_index(ym: str) -> str:
    return f"(substr({ym}, 1, 4)::INTEGER * 12 + substr({ym}, 6, 2)::INTEGER)"


# Each cohort's customers active per later month, against the cohort's size.
COHORT_RETENTION_SQL = f"""
SELECT *, {_r2(_safe_div('active_customers', 'cohort_customers') + ' * 100')} AS retention_pct FROM (
  SELECT cohort_month, order_month,
         ({_month_index('order_month')} - {_month_index('cohort_month')})::INTEGER AS months_since_first,
         active_customers,
         max(CASE WHEN order_month = cohort_month THEN active_customers END)
           OVER (PARTITION BY cohort_month) AS cohort_customers
  FROM ({COHORT_ANALYSIS_SQL}) cells)
ORDER BY cohort_month, order_month
"""

# Active customers and revenue per order month, new (first month) against returning.
NEW_AND_RETURNING_CUSTOMERS_SQL = f"""
SELECT *, {_r2(_safe_div('returning_customers', 'active_customers') + ' * 100')} AS returning_pct FROM (
  SELECT order_month, sum(active_customers)::BIGINT AS active_customers,
         sum(CASE WHEN cohort_month = order_month THEN active_customers ELSE 0 END)::BIGINT AS new_customers,
         sum(CASE WHEN cohort_month <> order_month THEN active_customers ELSE 0 END)::BIGINT AS returning_customers,
         sum(CASE WHEN cohort_month = order_month THEN cohort_revenue ELSE 0 END)::BIGINT AS new_revenue,
         sum(CASE WHEN cohort_month <> order_month THEN cohort_revenue ELSE 0 END)::BIGINT AS returning_revenue
  FROM ({COHORT_ANALYSIS_SQL}) cells GROUP BY order_month)
ORDER BY order_month
"""

# Refunds per product over delivered rows, refunds included.
PRODUCT_REFUND_RATES_SQL = _with_clean(f"""
SELECT *, {_r2(_safe_div('refund_orders', 'delivered_orders') + ' * 100')} AS refund_rate_pct FROM (
  SELECT product_name, count(order_id)::BIGINT AS delivered_orders,
         sum(CASE WHEN is_refund THEN 1 ELSE 0 END)::BIGINT AS refund_orders,
         sum(CASE WHEN is_refund THEN amount ELSE 0 END)::BIGINT AS refund_amount,
         sum(CASE WHEN NOT is_refund THEN amount ELSE 0 END)::BIGINT AS sold_amount
  FROM clean WHERE status = 'Delivered' GROUP BY product_name)
ORDER BY refund_amount DESC, product_name NULLS LAST
""")

QUALITY_DASHBOARD_SQL = _with_clean(f"""
SELECT *, {_r2(_safe_div('refund_records', 'total_records') + ' * 100')} AS refund_rate_pct FROM (
  SELECT count(*)::BIGINT AS total_records,
         sum(CASE WHEN is_valid_phone THEN 1 ELSE 0 END)::BIGINT AS valid_phones,
         sum(CASE WHEN is_refund THEN 1 ELSE 0 END)::BIGINT AS refund_records,
         sum(CASE WHEN delivery_before_order THEN 1 ELSE 0 END)::BIGINT AS delivery_date_errors,
         count(DISTINCT customer_id)::BIGINT AS unique_customers,
         count(DISTINCT order_id)::BIGINT AS unique_orders
  FROM clean)
""")

# Query name -> statement, for every query with a stateable result.
REFERENCE_SQL = {
    "deduplicate_orders": DEDUPLICATE_ORDERS_SQL,
    "require_order_id": REQUIRE_ORDER_ID_SQL,
    "parse_order_dates": PARSE_ORDER_DATES_SQL,
    "parse_delivery_dates": PARSE_DELIVERY_DATES_SQL,
    "repair_quantity": REPAIR_QUANTITY_SQL,
    "normalize_amount": NORMALIZE_AMOUNT_SQL,
    "normalize_status": NORMALIZE_STATUS_SQL,
    "normalize_city": NORMALIZE_CITY_SQL,
    "normalize_payment_method": NORMALIZE_PAYMENT_METHOD_SQL,
    "validate_email": VALIDATE_EMAIL_SQL,
    "validate_phone": VALIDATE_PHONE_SQL,
    "check_delivery_dates": CHECK_DELIVERY_DATES_SQL,
    "rejected_orders": REJECTED_ORDERS_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "customer_clv": CUSTOMER_CLV_SQL,
    "customer_segment_counts": CUSTOMER_SEGMENT_COUNTS_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "product_performance_global_rank": PRODUCT_PERFORMANCE_GLOBAL_RANK_SQL,
    "city_performance": CITY_PERFORMANCE_SQL,
    "payment_analysis": PAYMENT_ANALYSIS_SQL,
    "payment_analysis_with_refunds": PAYMENT_ANALYSIS_WITH_REFUNDS_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "status_summary": STATUS_SUMMARY_SQL,
    "delivery_performance": DELIVERY_PERFORMANCE_SQL,
    "delivery_performance_exact_median": DELIVERY_PERFORMANCE_EXACT_MEDIAN_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
    "cohort_analysis": COHORT_ANALYSIS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "new_and_returning_customers": NEW_AND_RETURNING_CUSTOMERS_SQL,
    "product_refund_rates": PRODUCT_REFUND_RATES_SQL,
    "quality_dashboard": QUALITY_DASHBOARD_SQL,
}


# --- landing, feed, updates, profiles and audits ------------------------------------

INGEST_RAW_ORDERS_SQL = "SELECT * FROM raw_orders"

ORPHAN_STATUS_UPDATES_SQL = """
SELECT update_id, order_id, status, delivery_date, updated_at, 'missing_order_id' AS reason
FROM status_updates WHERE order_id IS NULL
UNION ALL
SELECT update_id, order_id, status, delivery_date, updated_at, 'unknown_order' AS reason
FROM status_updates u WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_orders r WHERE r.order_id = u.order_id)
"""

CLEANSING_FUNNEL_SQL = f"""
WITH d AS (
  SELECT *, {_order_date('order_date')} AS od,
         contains(email, '@') AS email_ok, {_digits('phone')} = 12 AS phone_ok
  FROM ({DEDUPLICATED_ORDERS_SQL}) x)
SELECT (SELECT count(*) FROM raw_orders)::BIGINT AS raw_rows,
       count(*)::BIGINT AS after_dedup,
       count(*) FILTER (WHERE order_id IS NOT NULL)::BIGINT AS after_order_id,
       count(*) FILTER (WHERE order_id IS NOT NULL AND od IS NOT NULL)::BIGINT AS after_order_date,
       count(*) FILTER (WHERE order_id IS NOT NULL AND od IS NOT NULL)::BIGINT AS after_quantity_repair,
       count(*) FILTER (WHERE order_id IS NOT NULL AND od IS NOT NULL AND email_ok)::BIGINT AS after_email,
       count(*) FILTER (WHERE order_id IS NOT NULL AND od IS NOT NULL AND email_ok AND phone_ok)::BIGINT
         AS after_phone
FROM d
"""

QUANTITY_VIOLATIONS_SQL = f"""
SELECT order_id, customer_id, od AS order_date, product_name, quantity
FROM (SELECT *, {_order_date('order_date')} AS od FROM ({DEDUPLICATED_ORDERS_SQL}) x)
WHERE order_id IS NOT NULL AND od IS NOT NULL AND quantity <= 0
"""

DISTINCT_PAYMENT_METHODS_SQL = f"""
SELECT DISTINCT payment_method
FROM (SELECT *, {_order_date('order_date')} AS od FROM ({DEDUPLICATED_ORDERS_SQL}) x)
WHERE order_id IS NOT NULL AND od IS NOT NULL AND contains(email, '@') AND {_digits('phone')} = 12
"""

_RAW_COLUMNS = (
    ("order_id", True), ("customer_id", True), ("order_date", True), ("product_name", True),
    ("quantity", False), ("amount", False), ("status", True), ("city", True),
    ("payment_method", True), ("email", True), ("phone", True), ("delivery_date", True),
    ("ingested_at", False),
)

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    + (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_full_match({c}, '[ \\t\\r\\n]*'))::BIGINT"
        if text
        else "0::BIGINT"
    )
    + " AS blank_count FROM raw_orders"
    for c, text in _RAW_COLUMNS
)

RAW_LABEL_PROFILE_SQL = f"""
SELECT 'status' AS column_name, status AS raw_value, count(*)::BIGINT AS row_count,
       coalesce({_title('status')}, 'Unknown') AS normalized_value FROM raw_orders GROUP BY status
UNION ALL
SELECT 'city', city, count(*)::BIGINT, coalesce({_title(_TRIMMED_CITY)}, 'Unknown')
FROM raw_orders GROUP BY city
UNION ALL
SELECT 'payment_method', payment_method, count(*)::BIGINT, coalesce({_title(_TRIMMED_PAYMENT)}, 'Unknown')
FROM raw_orders GROUP BY payment_method
"""

ORDER_DATE_FORMAT_PROFILE_SQL = f"""
SELECT CASE WHEN order_date IS NULL THEN 'null'
            WHEN {_iso('order_date')} IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN {_dmy('order_date')} IS NOT NULL THEN 'dd/MM/yyyy'
            WHEN {_mdy('order_date')} IS NOT NULL THEN 'MM/dd/yyyy'
            WHEN {_ymd('order_date')} IS NOT NULL THEN 'yyyy/MM/dd'
            WHEN {_lenient('order_date')} IS NOT NULL THEN 'lenient'
            ELSE 'unparsed' END AS date_format,
       count(*)::BIGINT AS row_count
FROM raw_orders GROUP BY 1
"""

DUPLICATE_ORDER_KEYS_SQL = """
SELECT order_id, customer_id, order_date, count(*)::BIGINT AS copies,
       count(DISTINCT (product_name, quantity, amount, status, city, payment_method, email, phone,
                       delivery_date))::BIGINT AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_orders GROUP BY order_id, customer_id, order_date HAVING count(*) > 1
"""

LATEST_ORDER_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, customer_id DESC NULLS LAST,
                               order_date DESC NULLS LAST, {_SURVIVOR_ORDER.replace('ingested_at DESC, ', '')}) AS rn,
         count(*) OVER (PARTITION BY order_id)::BIGINT AS versions
  FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT order_id, customer_id, od AS order_date, ingested_at,
       date_diff('day', od, (ingested_at AT TIME ZONE 'UTC')::DATE)::INTEGER AS days_late
FROM (SELECT *, {_order_date('order_date')} AS od FROM raw_orders)
WHERE od IS NOT NULL AND date_diff('day', od, (ingested_at AT TIME ZONE 'UTC')::DATE) > 2
"""

# Rejected rows per UTC arrival day and reason, with all deduplicated rows of that day.
REJECTED_ORDERS_TREND_SQL = f"""
WITH c AS (
  SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
         CASE WHEN order_id IS NULL THEN 'missing_order_id'
              WHEN {_order_date('order_date')} IS NULL THEN 'unparsed_order_date'
              WHEN NOT coalesce(contains(email, '@'), false) THEN 'invalid_email'
              WHEN NOT coalesce({_digits('phone')} = 12, false) THEN 'invalid_phone'
         END AS reject_reason
  FROM ({DEDUPLICATED_ORDERS_SQL}) d),
days AS (SELECT arrival_date, count(*)::BIGINT AS arrived_rows FROM c GROUP BY arrival_date)
SELECT arrival_date, reject_reason, count(*)::BIGINT AS rejected_rows, arrived_rows,
       {_r2('count(*) / arrived_rows * 100')} AS reject_rate_pct
FROM c JOIN days USING (arrival_date)
WHERE reject_reason IS NOT NULL
GROUP BY arrival_date, reject_reason, arrived_rows
"""

REFERENCE_SQL.update(
    {
        "rejected_orders_trend": REJECTED_ORDERS_TREND_SQL,
        "ingest_raw_orders": INGEST_RAW_ORDERS_SQL,
        "orphan_status_updates": ORPHAN_STATUS_UPDATES_SQL,
        "cleansing_funnel": CLEANSING_FUNNEL_SQL,
        "quantity_violations": QUANTITY_VIOLATIONS_SQL,
        "distinct_payment_methods": DISTINCT_PAYMENT_METHODS_SQL,
        "raw_null_profile": RAW_NULL_PROFILE_SQL,
        "raw_label_profile": RAW_LABEL_PROFILE_SQL,
        "order_date_format_profile": ORDER_DATE_FORMAT_PROFILE_SQL,
        "duplicate_order_keys": DUPLICATE_ORDER_KEYS_SQL,
        "latest_order_versions": LATEST_ORDER_VERSIONS_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
    }
)


def _feed_field_ok(name: str, integer: bool) -> str:
    t = f"json_type(payload, '$.{name}')"
    if integer:
        ok = (
            f"({t} IN ('BIGINT', 'UBIGINT') AND "
            f"TRY_CAST(json_extract_string(payload, '$.{name}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"
        )
    else:
        ok = f"{t} = 'VARCHAR'"
    return f"({t} IS NULL OR {t} = 'NULL' OR {ok})"


_FEED_TEXT_FIELDS = (
    "order_id", "customer_id", "order_date", "product_name", "status", "city",
    "payment_method", "email", "phone", "delivery_date",
)
_FEED_FIELDS = (
    "order_id", "customer_id", "order_date", "product_name", "quantity", "amount", "status",
    "city", "payment_method", "email", "phone", "delivery_date",
)

_FEED_CLASSIFIED = f"""
SELECT *, CASE WHEN payload IS NULL OR regexp_full_match(payload, '\\s*') THEN 'empty'
               WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
               WHEN NOT ({' AND '.join(_feed_field_ok(f, f not in _FEED_TEXT_FIELDS) for f in _FEED_FIELDS)})
                 THEN 'wrong_type'
          END AS reason
FROM order_feed
"""

INGEST_ORDER_FEED_SQL = (
    "SELECT feed_offset, received_at, channel, "
    + ", ".join(
        f"json_extract_string(payload, '$.{f}') AS {f}"
        if f in _FEED_TEXT_FIELDS
        else f"json_extract_string(payload, '$.{f}')::INTEGER AS {f}"
        for f in _FEED_FIELDS
    )
    + f" FROM ({_FEED_CLASSIFIED}) WHERE reason IS NULL"
)

FEED_QUARANTINE_SQL = (
    f"SELECT feed_offset, received_at, payload, reason FROM ({_FEED_CLASSIFIED}) WHERE reason IS NOT NULL"
)

# Feed messages per channel: parsed, failed by reason, and the failed share.
FEED_CHANNEL_QUALITY_SQL = f"""
SELECT channel, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid_messages,
       count(*) FILTER (WHERE reason = 'empty')::BIGINT AS empty_messages,
       count(*) FILTER (WHERE reason = 'malformed')::BIGINT AS malformed_messages,
       count(*) FILTER (WHERE reason = 'wrong_type')::BIGINT AS wrong_type_messages,
       {_r2(_safe_div('count(*) FILTER (WHERE reason IS NOT NULL)', 'count(*)') + ' * 100')} AS invalid_rate_pct
FROM ({_FEED_CLASSIFIED}) GROUP BY channel ORDER BY channel NULLS LAST
"""

REFERENCE_SQL.update(
    {
        "ingest_order_feed": INGEST_ORDER_FEED_SQL,
        "feed_quarantine": FEED_QUARANTINE_SQL,
        "feed_channel_quality": FEED_CHANNEL_QUALITY_SQL,
    }
)

# Completed sales per order day with the part that arrived more than two days late.
SALES_ARRIVAL_LAG_SQL = f"""
WITH clean AS ({_clean_body(extra=", ingested_at")})
SELECT order_date, count(order_id)::BIGINT AS total_orders, sum(amount)::BIGINT AS total_revenue,
       sum(CASE WHEN days_late > 2 THEN 1 ELSE 0 END)::BIGINT AS late_orders,
       sum(CASE WHEN days_late > 2 THEN amount ELSE 0 END)::BIGINT AS late_revenue,
       max(days_late)::INTEGER AS max_days_late,
       {_r2(_safe_div('sum(CASE WHEN days_late > 2 THEN amount ELSE 0 END)', 'sum(amount)') + ' * 100')}
         AS late_revenue_pct
FROM (SELECT *, date_diff('day', order_date, (ingested_at AT TIME ZONE 'UTC')::DATE) AS days_late
      FROM clean WHERE {_COMPLETED})
GROUP BY order_date ORDER BY order_date
"""

REFERENCE_SQL["sales_arrival_lag"] = SALES_ARRIVAL_LAG_SQL


# --- queries whose rows include the run's processing time ------------------------------
# These statements give every column except processed_timestamp; tests compare
# the query with that column left out.

CLEAN_ORDERS_SQL = _CLEAN_BODY
CLEAN_ORDERS_KEEP_INVALID_PHONES_SQL = _clean_body(keep_invalid_phones=True)

# Raw orders from the landing files and the valid feed messages, arrival time as ingested_at.
_LANDED_AND_FEED_ORDERS = (
    f"(SELECT * FROM raw_orders UNION ALL SELECT {', '.join(_FEED_FIELDS)}, received_at AS ingested_at "
    f"FROM ({INGEST_ORDER_FEED_SQL}))"
)
CLEAN_ALL_ORDERS_SQL = _clean_body(source=_LANDED_AND_FEED_ORDERS)
COMPLETED_SALES_SQL = _with_clean(f"SELECT * FROM clean WHERE {_COMPLETED}")
VALID_DELIVERIES_SQL = _with_clean(
    "SELECT * FROM clean WHERE status = 'Delivered' AND NOT delivery_before_order AND delivery_date IS NOT NULL"
)
DELIVERED_ORDERS_SQL = _with_clean("SELECT * FROM clean WHERE status = 'Delivered'")

APPLY_STATUS_UPDATES_SQL = _with_clean(f"""
, latest AS (
  SELECT order_id AS u_order_id, coalesce({_title('status')}, 'Unknown') AS u_status,
         {_delivery_date('delivery_date')} AS u_delivery
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM status_updates WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT order_id, customer_id, order_date, product_name, quantity, amount,
       CASE WHEN u_order_id IS NULL THEN status ELSE u_status END AS status,
       city, payment_method, is_refund, is_valid_phone, email, phone,
       CASE WHEN u_order_id IS NULL THEN delivery_date ELSE coalesce(u_delivery, delivery_date) END
         AS delivery_date,
       CASE WHEN u_order_id IS NULL THEN delivery_before_order
            ELSE coalesce(coalesce(u_delivery, delivery_date) < order_date, false) END AS delivery_before_order,
       data_source
FROM clean LEFT JOIN latest ON clean.order_id = latest.u_order_id
""")

WITHOUT_RUN_TIME_SQL = {
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_orders_latest_survivor": CLEAN_ORDERS_SQL,
    "clean_orders_keep_invalid_phones": CLEAN_ORDERS_KEEP_INVALID_PHONES_SQL,
    "clean_all_orders": CLEAN_ALL_ORDERS_SQL,
    "completed_sales": COMPLETED_SALES_SQL,
    "valid_deliveries": VALID_DELIVERIES_SQL,
    "delivered_orders": DELIVERED_ORDERS_SQL,
    "apply_status_updates": APPLY_STATUS_UPDATES_SQL,
}


# --- generated dirty orders (seed 42, as of 2026-12-31) --------------------------------

_SEED = 42
_AS_OF = "DATE '2026-12-31'"


def _draw(field: str, m: int) -> str:
    return f"((('0x' || substr(md5('{_SEED}:{field}:' || i::VARCHAR), 1, 8))::BIGINT) % {m})"


_SYNTH_BASE = f"""
SELECT i, printf('ORD%05d', i) AS order_id, printf('CUST%04d', {_draw('customer', 500)} + 1) AS customer_id,
       ({_AS_OF} - {_draw('order_date', 366)}::INTEGER) AS order_day,
       ['Laptop', 'Mobile Phone', 'Tablet', 'Headphones', 'Smart Watch', 'Camera', 'Keyboard', 'Mouse'][{_draw('product', 8)} + 1]
         AS product_name,
       ({_draw('quantity', 5)} + 1)::INTEGER AS quantity, ({_draw('amount', 49501)} + 500)::INTEGER AS amount,
       'customer' || ({_draw('email', 500)} + 1)::VARCHAR || '@email.com' AS email,
       '+91' || ({_draw('phone', 3000000000)} + 7000000000)::VARCHAR AS phone
FROM (SELECT row_number() OVER (ORDER BY o_orderkey)::BIGINT AS i FROM orders)
"""

_NULLS = """SELECT * REPLACE (CASE WHEN i % 20 <> 0 THEN order_id END AS order_id,
                          CASE WHEN i % 25 <> 0 THEN amount END AS amount,
                          CASE WHEN i % 20 <> 0 THEN email END AS email,
                          CASE WHEN i % 18 <> 0 THEN phone END AS phone)"""
_DATES = """SELECT *, CASE i % 3 WHEN 0 THEN strftime(order_day, '%Y-%m-%d') WHEN 1 THEN strftime(order_day, '%d/%m/%Y')
                      ELSE strftime(order_day, '%Y/%m/%d') END AS order_date"""
_BAD_QTY = f"SELECT * REPLACE (CASE WHEN i % 30 = 0 THEN ({_draw('bad_quantity', 7)} - 1)::INTEGER ELSE quantity END AS quantity)"
_REFUNDS = (
    f"SELECT * REPLACE (CASE WHEN i % 40 = 0 AND amount IS NOT NULL "
    f"THEN (-({_draw('refund', 4901)} + 100))::INTEGER ELSE amount END AS amount)"
)
_LABELS = f"""SELECT *,
  ['Delivered', 'delivered', 'DELIVERED', 'Pending', 'pending', 'Cancelled', 'CANCELLED', 'Returned', NULL, 'Unknown'][{_draw('status', 10)} + 1] AS status,
  ['Mumbai', 'Delhi', 'Bangalore', 'Chennai', 'Kolkata', 'Hyderabad', 'Pune', NULL][{_draw('city', 8)} + 1] AS city,
  ['Credit Card', 'Debit Card', 'UPI', 'Cash on Delivery', 'Net Banking', 'wallet', NULL][{_draw('payment_method', 7)} + 1] AS payment_method"""
_PADDING = "SELECT * REPLACE (CASE WHEN i % 10 = 0 AND city IS NOT NULL THEN '  ' || lower(city) || '  ' ELSE city END AS city)"
_CONTACTS = f"""SELECT * REPLACE (
  CASE WHEN i % 15 = 0 AND email IS NOT NULL THEN split_part(email, '@', 1) ELSE email END AS email,
  CASE WHEN i % 12 = 0 AND phone IS NOT NULL THEN ({_draw('bad_phone', 9000000)} + 1000000)::VARCHAR ELSE phone END AS phone)"""
_DELIVERY = f"""SELECT *, CASE WHEN coalesce(contains(lower(status), 'deliver'), false)
  THEN strftime(order_day + ({_draw('delivery', 26)} - 5)::INTEGER, '%Y-%m-%d') END AS delivery_date"""
_DUPLICATES = "SELECT t.* FROM ({src}) t, range(CASE WHEN t.i % 50 = 0 THEN 2 ELSE 1 END) r"


def _chain(*steps: str) -> str:
    sql = _SYNTH_BASE
    for step in steps:
        sql = f"{step} FROM ({sql})"
    return sql


SYNTHESIZE_ORDERS_SQL = _SYNTH_BASE
INJECT_NULLS_SQL = _chain(_NULLS)
MIX_DATE_FORMATS_SQL = _chain(_DATES)
INJECT_BAD_QUANTITIES_SQL = _chain(_BAD_QTY)
INJECT_REFUNDS_SQL = _chain(_REFUNDS)
ASSIGN_LABELS_SQL = _chain(_LABELS)
INJECT_PADDING_SQL = _chain(_LABELS, _PADDING)
INJECT_BAD_CONTACTS_SQL = _chain(_CONTACTS)
ASSIGN_DELIVERY_DATES_SQL = _chain(_LABELS, _DELIVERY)
INJECT_DUPLICATES_SQL = _DUPLICATES.format(src=_SYNTH_BASE)
GENERATE_DIRTY_ORDERS_SQL = (
    "SELECT order_id, customer_id, order_date, product_name, quantity, amount, status, city, payment_method, "
    "email, phone, delivery_date FROM ("
    + _DUPLICATES.format(
        src=_chain(_NULLS, _DATES, _BAD_QTY, _REFUNDS, _LABELS, _PADDING, _CONTACTS, _DELIVERY)
    )
    + ")"
)

DIRTY_ORDERS_FROM_SHARED_TABLES_SQL = """
WITH b AS (
  SELECT o.o_orderkey AS k, o.o_custkey AS c, o.o_orderdate::DATE AS d, o.o_totalprice, p.p_name, n.n_name
  FROM orders o
  CROSS JOIN (SELECT count(*) AS parts FROM part) c
  LEFT JOIN part p ON p.p_partkey = o.o_orderkey % c.parts
  LEFT JOIN nation n ON n.n_nationkey = (o.o_orderkey + o.o_custkey) % 25)
SELECT CASE WHEN k % 19 = 0 THEN NULL ELSE printf('ORD%09d', k) END AS order_id,
       printf('CUST%07d', c) AS customer_id,
       CASE WHEN k % 101 = 0 THEN 'n/a' WHEN k % 97 = 0 THEN strftime(d, '%m/%d/%Y')
            WHEN k % 3 = 0 THEN strftime(d, '%Y-%m-%d') WHEN k % 3 = 1 THEN strftime(d, '%d/%m/%Y')
            ELSE strftime(d, '%Y/%m/%d') END AS order_date,
       p_name AS product_name,
       (CASE WHEN k % 29 = 0 THEN -(k % 2) ELSE 1 + (k // 10) % 5 END)::INTEGER AS quantity,
       CASE WHEN k % 23 = 0 THEN NULL WHEN k % 37 = 0 THEN -floor(o_totalprice / 10)::INTEGER
            ELSE floor(o_totalprice / 10)::INTEGER END AS amount,
       ['Delivered', 'delivered', 'DELIVERED', 'Pending', 'pending', 'Cancelled', 'CANCELLED', 'Returned', NULL, 'Unknown'][k % 10 + 1] AS status,
       CASE WHEN k % 11 = 0 THEN NULL WHEN k % 13 = 0 THEN '  ' || lower(n_name) || '  ' ELSE n_name END AS city,
       ['Credit Card', 'Debit Card', 'UPI', 'Cash on Delivery', 'Net Banking', 'wallet', NULL][k % 7 + 1] AS payment_method,
       CASE WHEN k % 31 = 0 THEN NULL WHEN k % 17 = 0 THEN 'user' || c::VARCHAR
            WHEN k % 41 = 0 THEN ' ' || upper('user' || c::VARCHAR || '@example.com') || ' '
            ELSE 'user' || c::VARCHAR || '@example.com' END AS email,
       CASE WHEN k % 43 = 0 THEN NULL WHEN k % 47 = 0 THEN printf('%07d', c)
            WHEN k % 53 = 0 THEN printf('+91-%010d', c) ELSE printf('+91%010d', c) END AS phone,
       CASE WHEN k % 10 < 3 AND k % 59 <> 0 THEN strftime(d + ((k + c) % 26 - 5)::INTEGER, '%Y-%m-%d') END
         AS delivery_date
FROM b, range(CASE WHEN k % 61 = 0 THEN 2 ELSE 1 END) r
"""

REFERENCE_SQL.update(
    {
        "synthesize_orders": SYNTHESIZE_ORDERS_SQL,
        "inject_nulls": INJECT_NULLS_SQL,
        "mix_date_formats": MIX_DATE_FORMATS_SQL,
        "inject_bad_quantities": INJECT_BAD_QUANTITIES_SQL,
        "inject_refunds": INJECT_REFUNDS_SQL,
        "assign_labels": ASSIGN_LABELS_SQL,
        "inject_padding": INJECT_PADDING_SQL,
        "inject_bad_contacts": INJECT_BAD_CONTACTS_SQL,
        "assign_delivery_dates": ASSIGN_DELIVERY_DATES_SQL,
        "inject_duplicates": INJECT_DUPLICATES_SQL,
        "generate_dirty_orders": GENERATE_DIRTY_ORDERS_SQL,
        "dirty_orders_from_shared_tables": DIRTY_ORDERS_FROM_SHARED_TABLES_SQL,
    }
)


_SALES = f"SELECT * FROM clean WHERE {_COMPLETED} AND customer_id IS NOT NULL"

CUSTOMER_RFM_SCORES_SQL = _with_clean(f""", c AS (
  SELECT customer_id, max(order_date) AS latest, count(*) AS frequency, sum(amount)::BIGINT AS monetary FROM ({_SALES}) GROUP BY 1),
d AS (SELECT *, ((SELECT max(latest) FROM c) - latest)::INTEGER AS recency_days, count(*) OVER () AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INTEGER AS m_score
FROM d""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with_clean(f""", b AS (
  SELECT DISTINCT customer_id, trim(lower(product_name), ' ') AS product FROM ({_SALES}) WHERE product_name IS NOT NULL),
p AS (SELECT product, count(*) AS n FROM b GROUP BY 1),
x AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers_both
      FROM b a JOIN b ON a.customer_id = b.customer_id AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, a.n AS customers_a, b.n AS customers_b, customers_both, customers_both * t.n / (a.n * b.n) AS lift
FROM x JOIN p a ON a.product = product_a JOIN p b ON b.product = product_b, (SELECT count(DISTINCT customer_id) AS n FROM b) t
WHERE customers_both * 1000 >= t.n""")

ORDER_STATUS_HISTORY_SQL = f"""
WITH u AS (SELECT order_id, updated_at AS t, arg_max({_title("coalesce(status, 'Unknown')")}, update_id) AS status
           FROM status_updates GROUP BY 1, 2),
r AS (SELECT order_id, ingested_at AS t, max({_title("coalesce(status, 'Unknown')")}) AS status
      FROM raw_orders WHERE regexp_matches(order_id, '[^ \t\n\x0B\f\r]') GROUP BY 1, 2),
s AS (SELECT * FROM r WHERE t < coalesce((SELECT min(t) FROM u WHERE u.order_id = r.order_id), 'infinity'::TIMESTAMPTZ)
      UNION ALL SELECT * FROM u WHERE order_id IN (SELECT order_id FROM r)),
b AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY t) AS earlier FROM s),
p AS (SELECT order_id, status, t AS valid_from, lead(t) OVER (PARTITION BY order_id ORDER BY t) AS valid_to
      FROM b WHERE earlier IS NULL OR earlier <> status)
SELECT *, valid_to IS NULL AS is_current FROM p"""

MISREAD_ORDER_DATES_SQL = f"""
SELECT order_id, customer_id, order_date, ingested_at, d AS read_date, m AS likely_date, (m - d)::INTEGER AS days_off
FROM (SELECT *, {_dmy('order_date')} AS d, {_mdy('order_date')} AS m, (ingested_at AT TIME ZONE 'UTC')::DATE AS came
      FROM raw_orders WHERE length(order_date) = 10)
WHERE m <= came AND (d > came OR d < m)"""

DOUBLE_COUNTED_ORDERS_SQL = _with_clean(f"""
SELECT order_id, customer_id, count(*) AS cleaned_rows, count(DISTINCT order_date) AS order_dates,
       coalesce(sum(amount) FILTER ({_COMPLETED}), 0)::BIGINT AS counted_revenue,
       coalesce(sum(amount) FILTER ({_COMPLETED}) - max(amount) FILTER ({_COMPLETED}), 0)::BIGINT AS surplus_revenue
FROM clean WHERE regexp_matches(order_id, '[^ \t\n\x0B\f\r]') GROUP BY 1, 2 HAVING count(*) > 1""")

REFERENCE_SQL.update(
    {
        "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
        "order_status_history": ORDER_STATUS_HISTORY_SQL,
        "misread_order_dates": MISREAD_ORDER_DATES_SQL,
        "double_counted_orders": DOUBLE_COUNTED_ORDERS_SQL,
    }
)
