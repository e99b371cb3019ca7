"""JSON feed classification against a brute-force Python classifier."""

import datetime as dt
import json
import os

import pytest

from orderlake.operators import feed
from orderlake.schemas import ORDER_FEED, RAW_ORDER_FIELDS
from orderlake.sources.tables import read_order_feed

TEXT = {f.name for f in RAW_ORDER_FIELDS.fields if f.dataType.typeName() == "string"}
INTS = {f.name for f in RAW_ORDER_FIELDS.fields if f.dataType.typeName() == "integer"}


def brute_force_reason(payload):
    if payload is None or payload.strip() == "":
        return "empty"
    try:
        value = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(value, dict):
        return "malformed"
    for name in TEXT:
        v = value.get(name)
        if v is not None and not isinstance(v, str):
            return "wrong_type"
    for name in INTS:
        v = value.get(name)
        if v is not None and not (type(v) is int and -(2**31) <= v < 2**31):
            return "wrong_type"
    return None


# Made-up feed messages for the test, one per edge case.
FULL = {
    "order_id": "ORD1", "customer_id": "CUST1", "order_date": "2025-01-02", "product_name": "Lamp",
    "quantity": 2, "amount": 1500, "status": "Delivered", "city": "Oslo", "payment_method": "Card",
    "email": "a@x.io", "phone": "+910000000001", "delivery_date": "2025-01-05",
}
PAYLOADS = [
    json.dumps(FULL),
    json.dumps({k: v for k, v in FULL.items() if k not in ("city", "phone")}),
    json.dumps({**FULL, "coupon": "X1", "extra": {"nested": [1, 2]}}),
    json.dumps({**FULL, "quantity": "3"}),
    '{"amount": 12.50}',
    '{"amount": 3000000000}',
    '{"amount": -2147483648}',
    '{"quantity": true}',
    '{"city": 5}',
    '{"city": null, "amount": null}',
    '{"status": {"a": 1}}',
    '{"order_id": "ORD2"} trailing',
    '{"order_id": "ORD3"}]',
    '{"order_id": "ORD4"}, {"order_id": "ORD5"}',
    json.dumps(FULL)[:40],
    "{}",
    "null",
    "[]",
    "plain text",
    "   ",
    "",
    None,
    '  {"order_id": "ORD6", "email": "caf\\u00e9@x.io"}  ',
]


def test_constructed_payloads(spark):
    now = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(i, now, "web", p) for i, p in enumerate(PAYLOADS)], ORDER_FEED)
    got = {r["feed_offset"]: r["reason"] for r in feed.classify_feed(df).select("feed_offset", "reason").collect()}
    expected = {i: brute_force_reason(p) for i, p in enumerate(PAYLOADS)}
    assert got == expected
    valid = {r["feed_offset"]: r for r in feed.parse_order_feed(df).collect()}
    assert valid[0]["quantity"] == 2 and valid[0]["city"] == "Oslo"
    assert valid[1]["city"] is None and valid[1]["phone"] is None
    assert valid[22]["email"] == "café@x.io"
    quarantined = {r["feed_offset"] for r in feed.feed_quarantine(df).collect()}
    assert quarantined.isdisjoint(valid) and quarantined | set(valid) == set(range(len(PAYLOADS)))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_feed_tables(spark, data_root, dataset):
    df = read_order_feed(spark, os.path.join(data_root, dataset))
    rows = df.select("feed_offset", "payload").collect()
    expected = {r["feed_offset"]: brute_force_reason(r["payload"]) for r in rows}
    got = {r["feed_offset"]: r["reason"] for r in feed.classify_feed(df).select("feed_offset", "reason").collect()}
    assert got == expected


def test_channel_quality_counts_each_reason(spark):
    now = dt.datetime(2025, 1, 1)
    # Made-up messages: two channels and a NULL channel, each failure reason once.
    messages = [
        (1, now, "web", json.dumps(FULL)),
        (2, now, "web", json.dumps(FULL)),
        (3, now, "web", "not json"),
        (4, now, "app", '{"quantity": "two"}'),
        (5, now, "app", None),
        (6, now, None, json.dumps(FULL)),
    ]
    df = spark.createDataFrame(messages, ORDER_FEED)
    got = [tuple(r) for r in feed.feed_channel_quality(df).collect()]
    assert got == [
        ("app", 2, 0, 1, 0, 1, 100.0),
        ("web", 3, 2, 0, 1, 0, 33.33),
        (None, 1, 1, 0, 0, 0, 0.0),
    ]
