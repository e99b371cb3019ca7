"""Distributed numbering and share-of-total helpers against brute force."""

import random

from pyspark.sql import functions as F

from orderlake.operators.cleanse import is_negative, magnitude_or
from orderlake.operators.windows import global_row_number, share_of_total


def test_global_row_number_matches_sorted_positions(spark):
    rng = random.Random(7)
    data = [(rng.randint(0, 50), f"p{i:04d}" if i % 13 else None) for i in range(3000)]
    data = [(v, n if n else f"z{i}") for i, (v, n) in enumerate(data)]
    df = spark.createDataFrame(data, "revenue int, name string").repartition(6)
    got = global_row_number(df, [F.col("revenue").desc(), F.col("name").asc_nulls_last()], "rank")
    ranks = {(r["revenue"], r["name"]): r["rank"] for r in got.collect()}
    expected = sorted(data, key=lambda t: (-t[0], t[1]))
    assert [ranks[t] for t in expected] == list(range(1, len(data) + 1))


def test_global_row_number_over_an_aggregate(spark):
    # An aggregate's rows arrive from a shuffle, in an order that can change
    # between evaluations; the numbering must still be gap-free and sorted.
    rng = random.Random(11)
    data = [(f"k{rng.randint(0, 1999):04d}", rng.randint(1, 100)) for _ in range(20000)]
    totals = (
        spark.createDataFrame(data, "key string, amount int")
        .repartition(8)
        .groupBy("key")
        .agg(F.sum("amount").alias("total"))
    )
    got = global_row_number(totals, [F.col("total").desc(), F.col("key").asc()], "pos")
    positions = {r["key"]: r["pos"] for r in got.collect()}
    sums = {}
    for key, amount in data:
        sums[key] = sums.get(key, 0) + amount
    expected = sorted(sums, key=lambda k: (-sums[k], k))
    assert [positions[k] for k in expected] == list(range(1, len(expected) + 1))


def test_share_of_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, n long")
    got = {r["k"]: r["pct"] for r in share_of_total(df, "n", "pct").collect()}
    assert got == {"a": 16.67, "b": 33.33, "c": 50.0}


def test_numbering_has_no_gaps_without_exchange_reuse(spark, data_root):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        orders = spark.read.parquet(f"{data_root}/sf0.1/orders.parquet").select("o_orderkey")
        row = global_row_number(orders, [F.col("o_orderkey").asc()], "i").agg(F.count("i"), F.countDistinct("i"), F.min("i"), F.max("i")).first()
        assert row[0] == row[1] == row[3] and row[2] == 1
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_smallest_amount_is_a_refund_without_amount(spark):
    df = spark.createDataFrame([(-(2**31),), (-5,), (7,), (None,)], "amount int")
    rows = df.select(is_negative("amount"), magnitude_or("amount", 0)).collect()
    assert [tuple(r) for r in rows] == [(True, 0), (True, 5), (False, 7), (False, 0)]
