"""Cleansing and every mart on hand-written rows with values worked by hand."""

import datetime as dt

import pytest

from orderlake.operators import audit, cleanse, marts, profile

from .rows import GOLDEN_RAW, raw_frame

D = dt.date


@pytest.fixture(scope="module")
def clean(spark):
    return cleanse.clean_orders(raw_frame(spark, GOLDEN_RAW)).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cleaned_rows(clean):
    got = rows(
        clean.select(
            "order_id", "order_date", "quantity", "amount", "status", "city", "payment_method",
            "is_refund", "delivery_date", "delivery_before_order", "email", "phone", "is_valid_phone",
        )
    )
    expected = [
        ("o1", D(2024, 1, 10), 2, 60000, "Delivered", "Oslo", "Card", False, D(2024, 1, 12), False, "a@x.io", "+910000000001", True),
        ("o2", D(2024, 3, 5), 1, 40000, "Delivered", "Oslo", "Upi", False, D(2024, 3, 10), False, "a@x.io", "+910000000001", True),
        ("o3", D(2024, 1, 10), 1, 0, "Delivered", "Unknown", "Unknown", False, D(2024, 1, 10), False, "a@x.io", "+910000000001", True),
        ("o4", D(2024, 3, 25), 1, 500, "Delivered", "Oslo", "Card", True, D(2024, 3, 20), True, "a@x.io", "+910000000001", True),
        ("o5", D(2024, 3, 5), 1, 700, "Unknown", "Oslo", "Card", False, D(2024, 3, 5), False, "b@x.io", "+91 00000-00002", True),
        ("o6", D(2024, 3, 6), 1, 300, " Delivered", "Oslo", "Card", False, D(2024, 3, 6), False, "a@x.io", "+910000000001", True),
    ]
    assert got == sorted(expected, key=repr)
    assert clean.select("data_source").distinct().collect()[0][0] == "ecommerce_orders"
    assert clean.select("processed_timestamp").distinct().count() == 1


def test_funnel(spark):
    got = profile.cleansing_funnel(raw_frame(spark, GOLDEN_RAW)).collect()[0]
    assert tuple(got) == (11, 10, 9, 8, 8, 7, 6)


def test_rejected_reasons(spark):
    got = rows(cleanse.rejected_orders(raw_frame(spark, GOLDEN_RAW)).select("order_id", "reject_reason"))
    assert got == sorted(
        [(None, "missing_order_id"), ("o7", "unparsed_order_date"), ("o8", "invalid_email"), ("o9", "invalid_phone")],
        key=repr,
    )


EXPECTED_MARTS = {
    "daily_sales": [(D(2024, 1, 10), 2, 60000, 30000.0, 2, 3, 30000.0), (D(2024, 3, 5), 1, 40000, 40000.0, 1, 1, 40000.0)],
    "customer_clv": [
        ("u1", 2, 100000, 50000.0, D(2024, 1, 10), D(2024, 3, 5), 2, 1, 55, "Premium", 0.04),
        ("u2", 1, 0, 0.0, D(2024, 1, 10), D(2024, 1, 10), 1, 1, 0, "New", 1.0),
    ],
    "product_performance": [("Pen", 2, 60000, 3, 30000.0, 2, 20000.0, 1), ("Ink", 1, 40000, 1, 40000.0, 1, 40000.0, 1)],
    "city_performance": [("Oslo", 2, 100000, 50000.0, 1, 2, 100000.0), ("Unknown", 1, 0, 0.0, 1, 1, 0.0)],
    "payment_analysis": [
        ("Card", 1, 60000, 60000.0, 0, 0, 0.0), ("Upi", 1, 40000, 40000.0, 0, 0, 0.0), ("Unknown", 1, 0, 0.0, 0, 0, 0.0)
    ],
    "monthly_trend": [("2024-01", 2, 60000, 30000.0, 2, None, None), ("2024-03", 1, 40000, 40000.0, 1, 60000, -33.33)],
    "status_summary": [
        ("Delivered", 4, 100500, 25125.0, 66.67), ("Unknown", 1, 700, 700.0, 16.67), (" Delivered", 1, 300, 300.0, 16.67)
    ],
    "delivery_performance": [("Unknown", 1, 0.0, 0, 0, 0), ("Oslo", 2, 3.5, 2, 5, 2)],
    "cohort_analysis": [("2024-01", "2024-01", 2, 60000), ("2024-01", "2024-03", 2, 40500)],
    "quality_dashboard": [(6, 6, 1, 1, 3, 6, 16.67)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED_MARTS))
def test_mart_values(clean, name):
    assert rows(marts.build_marts(clean)[name]) == sorted(EXPECTED_MARTS[name], key=repr)


def test_mart_column_types(clean):
    built = marts.build_marts(clean)
    assert built["customer_clv"].schema["customer_tenure_dayes"].dataType.simpleString() == "int"
    assert built["product_performance"].schema["revenue_rank"].dataType.simpleString() == "int"
    assert built["daily_sales"].schema["total_revenue"].dataType.simpleString() == "bigint"
    assert built["payment_analysis"].schema["refund_amount"].dataType.simpleString() == "bigint"
    assert built["delivery_performance"].schema["median_delivery_days"].dataType.simpleString() == "int"


def test_variants(clean, spark):
    with_refunds = rows(marts.payment_analysis(clean, include_refunds=True))
    assert ("Card", 2, 60500, 30250.0, 1, 500, 50.0) in with_refunds
    ranked = rows(marts.product_performance(clean, rank_scope="global").select("product_name", "revenue_rank"))
    assert ranked == [("Ink", 2), ("Pen", 1)]
    exact = rows(marts.delivery_performance(clean, exact=True))
    assert exact == sorted(EXPECTED_MARTS["delivery_performance"], key=repr)


def test_empty_input(spark):
    empty = cleanse.clean_orders(raw_frame(spark, []))
    dash = marts.quality_dashboard(empty).collect()
    assert [tuple(r) for r in dash] == [(0, None, None, None, 0, 0, None)]
    assert marts.daily_sales(empty).count() == 0


def test_null_only_customers_give_null_ratio(spark):
    raw = raw_frame(spark, [dict(order_id="x1", customer_id=None, order_date="2024-05-01", amount=900)])
    got = marts.daily_sales(cleanse.clean_orders(raw)).collect()[0]
    assert got["unique_customers"] == 0 and got["revenue_per_customer"] is None


def test_segment_bounds_are_strict(spark):
    raw = raw_frame(
        spark,
        [
            dict(order_id="a", customer_id="c1", order_date="2024-01-01", amount=20000),
            dict(order_id="b", customer_id="c2", order_date="2024-01-01", amount=50000),
            dict(order_id="c", customer_id="c3", order_date="2024-01-01", amount=50001),
            dict(order_id="d", customer_id="c4", order_date="2024-01-01", amount=100001),
        ],
    )
    got = dict((r[0], r[1]) for r in marts.customer_clv(cleanse.clean_orders(raw)).select("customer_id", "customer_segment").collect())
    assert got == {"c1": "New", "c2": "Regular", "c3": "Premium", "c4": "VIP"}


def test_growth_skips_months_and_zero_previous(spark):
    raw = raw_frame(
        spark,
        [
            dict(order_id="a", customer_id="c", order_date="2024-01-05", amount=None),
            dict(order_id="b", customer_id="c", order_date="2024-04-05", amount=300),
            dict(order_id="c", customer_id="c", order_date="2024-05-05", amount=600),
        ],
    )
    got = [tuple(r) for r in marts.monthly_trend(cleanse.clean_orders(raw)).select("year_month", "prev_month_revenue", "mom_growth_pct").collect()]
    assert got == [("2024-01", None, None), ("2024-04", 0, None), ("2024-05", 300, 100.0)]


def test_disagreeing_copies_keep_latest(spark):
    later = dt.datetime(2024, 6, 1)
    raw = raw_frame(
        spark,
        [
            dict(order_id="k", customer_id="c", order_date="2024-01-05", status="Pending"),
            dict(order_id="k", customer_id="c", order_date="2024-01-05", status="Delivered", ingested_at=later),
            dict(order_id="k", customer_id="c", order_date="05/01/2024", status="Cancelled"),
        ],
    )
    got = rows(cleanse.clean_orders(raw).select("order_date", "status"))
    assert got == [(D(2024, 1, 5), "Cancelled"), (D(2024, 1, 5), "Delivered")]


def test_rejection_trend_by_arrival_day(spark):
    late = dt.datetime(2024, 4, 2, 23, 59, 59)
    raw = raw_frame(spark, GOLDEN_RAW + [dict(order_id="o10", customer_id="u5", order_date="2024-01-10", email=None, ingested_at=late)])
    got = rows(audit.rejection_trend(raw))
    day = D(2024, 4, 1)
    assert got == sorted(
        [
            (day, "invalid_email", 1, 10, 10.0),
            (day, "invalid_phone", 1, 10, 10.0),
            (day, "missing_order_id", 1, 10, 10.0),
            (day, "unparsed_order_date", 1, 10, 10.0),
            (D(2024, 4, 2), "invalid_email", 1, 1, 100.0),
        ],
        key=repr,
    )


def test_sales_arrival_lag_splits_late_revenue(spark):
    order_day = "2024-03-01"
    raw = raw_frame(
        spark,
        [
            # Arrives two days after the order date: on time.
            dict(order_id="a", customer_id="c", order_date=order_day, amount=100,
                 ingested_at=dt.datetime(2024, 3, 3, 23, 59, 59)),
            # Three days after: late.
            dict(order_id="b", customer_id="c", order_date=order_day, amount=300,
                 ingested_at=dt.datetime(2024, 3, 4, 0, 0, 0)),
            # A refund is not a completed sale.
            dict(order_id="r", customer_id="c", order_date=order_day, amount=-50,
                 ingested_at=dt.datetime(2024, 4, 1)),
            # The later copy of a raw key survives, so its arrival counts.
            dict(order_id="d", customer_id="c", order_date="2024-03-02", amount=200,
                 ingested_at=dt.datetime(2024, 3, 2)),
            dict(order_id="d", customer_id="c", order_date="2024-03-02", amount=200,
                 ingested_at=dt.datetime(2024, 3, 12)),
        ],
    )
    kept = cleanse.cleanse_deduplicated(cleanse.dedupe_raw(raw), keep=("ingested_at",))
    got = rows(audit.sales_arrival_lag(kept))
    assert got == [
        (D(2024, 3, 1), 2, 400, 1, 300, 3, 75.0),
        (D(2024, 3, 2), 1, 200, 1, 200, 10, 100.0),
    ]


def _cohort_orders(spark):
    def order(i, customer, day, **kw):
        return dict(order_id=f"c{i}", customer_id=customer, order_date=day, **kw)

    return raw_frame(
        spark,
        [
            order(1, "u1", "2024-01-05"),
            order(2, "u1", "2024-02-05"),
            order(3, "u1", "2024-04-05"),
            order(4, "u2", "2024-01-20"),
            order(5, "u3", "2024-02-01"),
            order(6, "u3", "2024-03-01", amount=-10),
            # Not delivered: neither a cohort nor an active month.
            order(7, "u2", "2024-03-01", status="Pending"),
            # Without a customer: left out of the cells.
            order(8, None, "2024-01-01"),
        ],
    )


def test_cohort_retention_against_cohort_sizes(spark):
    cells = marts.cohort_analysis(cleanse.clean_orders(_cohort_orders(spark)))
    got = rows(marts.cohort_retention(cells))
    assert got == [
        ("2024-01", "2024-01", 0, 2, 2, 100.0),
        ("2024-01", "2024-02", 1, 1, 2, 50.0),
        ("2024-01", "2024-04", 3, 1, 2, 50.0),
        ("2024-02", "2024-02", 0, 1, 1, 100.0),
        ("2024-02", "2024-03", 1, 1, 1, 100.0),
    ]


def test_new_and_returning_customers_per_month(spark):
    cells = marts.cohort_analysis(cleanse.clean_orders(_cohort_orders(spark)))
    got = rows(marts.new_and_returning_customers(cells))
    assert got == [
        ("2024-01", 2, 2, 0, 200, 0, 0.0),
        ("2024-02", 2, 1, 1, 100, 100, 50.0),
        ("2024-03", 1, 0, 1, 0, 10, 100.0),
        ("2024-04", 1, 0, 1, 0, 100, 100.0),
    ]


def test_product_refund_rates_include_refunds(spark):
    raw = raw_frame(
        spark,
        [
            dict(order_id="p1", customer_id="c", order_date="2024-01-05", product_name="Pen", amount=100),
            dict(order_id="p2", customer_id="c", order_date="2024-01-06", product_name="Pen", amount=-50),
            dict(order_id="p3", customer_id="c", order_date="2024-01-07", product_name="Ink", amount=200),
            dict(order_id="p4", customer_id="c", order_date="2024-01-08", product_name="Ink", amount=-70,
                 status="Pending"),
        ],
    )
    got = [tuple(r) for r in marts.product_refund_rates(cleanse.clean_orders(raw)).collect()]
    assert got == [("Pen", 2, 1, 50, 100, 50.0), ("Ink", 1, 0, 0, 200, 0.0)]
