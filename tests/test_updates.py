"""Status updates applied to cleaned orders, and orphaned updates."""

import datetime as dt

from orderlake.operators import cleanse, updates
from orderlake.schemas import STATUS_UPDATES

from .rows import raw_frame

T0 = dt.datetime(2024, 2, 1)


def test_latest_update_wins_and_rows_stay(spark):
    clean = cleanse.clean_orders(
        raw_frame(
            spark,
            [
                dict(order_id="o1", customer_id="c", order_date="2024-01-10", status="Pending"),
                dict(order_id="o1", customer_id="d", order_date="2024-01-11", status="Pending"),
                dict(order_id="o2", customer_id="c", order_date="2024-01-10", status="Pending", delivery_date="2024-01-12"),
                dict(order_id="o3", customer_id="c", order_date="2024-01-10", status="Pending"),
            ],
        )
    )
    ups = spark.createDataFrame(
        [
            (1, "o1", "in transit", None, T0),
            (2, "o1", "delivered", "2024-01-15", T0 + dt.timedelta(days=1)),
            (3, "o2", "returned", "2024-01-01", T0),
            (4, "o2", "cancelled", "bad", T0),
            (5, None, "delivered", None, T0),
            (6, "zz", "delivered", None, T0),
        ],
        STATUS_UPDATES,
    )
    out = {
        (r["order_id"], r["customer_id"]): (r["status"], r["delivery_date"], r["delivery_before_order"])
        for r in updates.apply_status_updates(clean, ups).collect()
    }
    assert out == {
        ("o1", "c"): ("Delivered", dt.date(2024, 1, 15), False),
        ("o1", "d"): ("Delivered", dt.date(2024, 1, 15), False),
        ("o2", "c"): ("Cancelled", dt.date(2024, 1, 12), False),
        ("o3", "c"): ("Pending", dt.date(2024, 1, 10), False),
    }


def test_orphans(spark):
    raw = raw_frame(spark, [dict(order_id="o1", customer_id="c", order_date="2024-01-10")])
    ups = spark.createDataFrame(
        [(1, "o1", "x", None, T0), (2, "o1 ", "x", None, T0), (3, None, "x", None, T0), (4, "O1", "x", None, T0)],
        STATUS_UPDATES,
    )
    got = sorted((r["update_id"], r["reason"]) for r in updates.orphan_status_updates(ups, raw).collect())
    assert got == [(2, "unknown_order"), (3, "missing_order_id"), (4, "unknown_order")]
