"""Small raw tables built by the tests. All values are made up."""

from __future__ import annotations

import datetime as dt

from orderlake.sources.tables import raw_orders_from_records

ARRIVAL = dt.datetime(2024, 4, 1, 12, 0, 0)


def raw_frame(spark, rows):
    """Raw orders from dicts; unspecified fields take clean defaults."""
    defaults = {
        "order_id": None, "customer_id": None, "order_date": None, "product_name": "Pen",
        "quantity": 1, "amount": 100, "status": "Delivered", "city": "Oslo",
        "payment_method": "Card", "email": "a@x.io", "phone": "+910000000001",
        "delivery_date": None, "ingested_at": ARRIVAL,
    }
    return raw_orders_from_records(spark, [{**defaults, **r} for r in rows])


# Hand-written raw rows covering each cleansing rule once.
GOLDEN_RAW = [
    dict(order_id="o1", customer_id="u1", order_date="2024-01-10", quantity=2, amount=60000, delivery_date="2024-01-12"),
    dict(order_id="o1", customer_id="u1", order_date="2024-01-10", quantity=2, amount=60000, delivery_date="2024-01-12"),
    dict(order_id="o2", customer_id="u1", order_date="05/03/2024", product_name="Ink", quantity=0, amount=40000,
         status="DELIVERED", city="  oslo  ", payment_method="UPI", delivery_date="2024-03-10"),
    dict(order_id="o3", customer_id="u2", order_date="2024/01/10", quantity=None, amount=None, status="delivered",
         city=None, payment_method=None),
    dict(order_id="o4", customer_id="u2", order_date="03/25/2024", amount=-500, delivery_date="2024-03-20"),
    dict(order_id="o5", customer_id="u3", order_date="2024-03-05", amount=700, status=None,
         email=" B@X.IO ", phone="+91 00000-00002"),
    dict(order_id="o6", customer_id="u3", order_date="2024-03-06", amount=300, status=" delivered"),
    dict(order_id=None, customer_id="u4", order_date="2024-01-10"),
    dict(order_id="o7", customer_id="u4", order_date="soon"),
    dict(order_id="o8", customer_id="u4", order_date="2024-01-10", email="nobody"),
    dict(order_id="o9", customer_id="u4", order_date="2024-01-10", phone="0000000001"),
]
