"""Linked customer ids against a plain union of sets, the forecast against what was
sold, and the table catalogue. Hand-made rows are invented."""

import os

import pytest

from orderlake.operators import customers
from orderlake.plans import queries

from .helpers import duckdb_over
from .rows import raw_frame

CONTACTS = """
SELECT DISTINCT customer_id, contact FROM (
  SELECT customer_id, 'e' || trim(lower(email), ' ') AS contact FROM raw_orders WHERE contains(email, '@')
  UNION ALL
  SELECT customer_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM raw_orders
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) = 12)
WHERE customer_id IS NOT NULL"""


def people(ids, pairs):
    """Smallest id and number of ids of each id's person."""
    root = {x: x for x in ids}

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    first = {}
    for customer, contact in pairs:
        a, b = sorted((find(first.setdefault(contact, customer)), find(customer)))
        root[b] = a
    found = [find(x) for x in ids]
    return {(x, p, found.count(p)) for x, p in zip(ids, found)}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_linked_ids_equal_a_plain_union(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    con = duckdb_over(folder)
    ids = [r[0] for r in con.sql("SELECT DISTINCT customer_id FROM raw_orders WHERE customer_id IS NOT NULL").fetchall()]
    got = [tuple(r) for r in queries.link_customer_ids(spark, folder).collect()]
    assert len(got) == len(ids) and set(got) == people(ids, con.sql(CONTACTS).fetchall())


def test_long_chains_and_shared_contacts_are_one_person(spark):
    """Forty ids, each sharing a phone with the one before, and thirty that share an email."""
    chain = [dict(customer_id=f"c{i:02}", email=None, phone=f"{1_000_000 + (i + j) // 2:012}") for i in range(40) for j in (0, 1)]
    hub = [dict(customer_id=f"h{i}", email=" ONE@example.com" if i % 2 else "one@example.com", phone="12") for i in range(30)]
    alone = [dict(customer_id="x", email="none", phone=None), dict(customer_id=None, email="one@example.com", phone=None)]
    got = {r.customer_id: (r.person_id, r.id_count) for r in customers.link_customer_ids(raw_frame(spark, chain + hub + alone)).collect()}
    assert {got[f"c{i:02}"] for i in range(40)} == {("c00", 40)}
    assert {got[f"h{i}"] for i in range(30)} == {("h0", 30)}
    assert got["x"] == ("x", 1) and len(got) == 71


def test_forecast_beats_repeating_the_mean(spark, data_root):
    rows = sorted(queries.sales_forecast(spark, os.path.join(data_root, "sf0.1")).collect())
    known = [r for r in rows if r.actual_orders is not None]
    assert len(rows) == 56 and known == rows[:28] and all(r.forecast_orders >= 0 for r in rows)
    daily = {r.order_date: r.total_orders for r in queries.daily_sales(spark, os.path.join(data_root, "sf0.1")).collect()}
    mean = sum(n for day, n in daily.items() if 0 < (rows[0].order_date - day).days <= 28) / 28
    error = sum(abs(r.actual_orders - r.forecast_orders) for r in known)
    assert error < 0.8 * sum(abs(r.actual_orders - mean) for r in known)


def test_catalogue_counts_each_row_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = queries.table_catalogue(spark, folder).collect()
    raw = spark.read.parquet(os.path.join(folder, "raw_orders.parquet"))
    landed = {r.column_name: r for r in rows if r.table_name == "raw_orders"}
    assert list(landed) == raw.columns and {r.row_count for r in landed.values()} == {raw.count()}
    assert landed["city"].null_count == raw.where("city is null").count()
    assert len({r.table_name for r in rows}) == 12
    assert [r.data_type for r in rows if r.table_name == "monthly_trend"][:2] == ["string", "bigint"]
