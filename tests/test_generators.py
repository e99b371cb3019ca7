"""Dirty-order generators: row counts, repeatability and the cleansing law."""

import datetime as dt
import os

from pyspark.sql import functions as F

from orderlake.operators import cleanse, marts, predicates, synth
from orderlake.plans import queries

AS_OF = dt.date(2025, 6, 30)


def orders(spark, n, partitions):
    # Keys in scrambled order so that row numbering must sort them.
    return spark.range(n, numPartitions=partitions).select(((F.col("id") * 7919) % n + 100).alias("o_orderkey"))


def test_five_thousand_orders_clean_to_4056(spark):
    raw = synth.generate_dirty_orders(orders(spark, 5000, 4), seed=3, as_of=AS_OF)
    assert raw.count() == 5100
    assert cleanse.clean_orders(raw).count() == 4056


def test_same_rows_on_any_partitioning(spark):
    a = synth.generate_dirty_orders(orders(spark, 1234, 1), seed=11, as_of=AS_OF)
    b = synth.generate_dirty_orders(orders(spark, 1234, 9).repartition(5), seed=11, as_of=AS_OF)
    key = lambda r: repr(tuple(r))
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)
    assert a.count() == 1234 + 1234 // 50


def test_seed_changes_rows(spark):
    a = synth.synthesize_orders(orders(spark, 200, 2), seed=1, as_of=AS_OF).select("customer_id").collect()
    b = synth.synthesize_orders(orders(spark, 200, 2), seed=2, as_of=AS_OF).select("customer_id").collect()
    assert a != b


def test_defect_placement(spark):
    base = synth.synthesize_orders(orders(spark, 600, 3), seed=5, as_of=AS_OF)
    nulls = synth.inject_nulls(base)
    assert nulls.filter(F.col("order_id").isNull()).count() == 30
    assert nulls.filter(F.col("phone").isNull()).count() == 33
    refunds = synth.inject_refunds(base, seed=5)
    neg = refunds.filter(F.col("amount") < 0).agg(F.count(F.lit(1)), F.min("amount"), F.max("amount")).first()
    assert neg[0] == 15 and neg[1] >= -5000 and neg[2] <= -100
    days = base.agg(F.min("order_day"), F.max("order_day")).first()
    assert days[0] >= AS_OF - dt.timedelta(days=365) and days[1] <= AS_OF


def test_shared_table_orders_counts(spark, data_root):
    raw = queries.dirty_orders_from_shared_tables(spark, os.path.join(data_root, "sf0.001"))
    assert raw.count() == 1525
    clean = cleanse.clean_orders(raw).cache()
    assert clean.count() == 1221
    assert clean.filter("is_refund").count() == 34
    assert predicates.completed_sales(clean).count() == 355
    seg = {r[0]: r[1] for r in marts.customer_segment_counts(marts.customer_clv(clean)).collect()}
    assert seg == {"VIP": 25, "Premium": 42, "Regular": 44, "New": 23}


def test_build_raw_without_input_table(spark):
    built = synth.build_raw(spark, 5000, seed=3, as_of=AS_OF)
    assert built.count() == 5100
    assert cleanse.clean_orders(built).count() == 4056
    from_table = synth.generate_dirty_orders(orders(spark, 5000, 3), seed=3, as_of=AS_OF)
    assert built.exceptAll(from_table).count() == 0 and from_table.exceptAll(built).count() == 0


def test_generate_command_refuses_an_existing_output(spark, tmp_path):
    from orderlake.__main__ import main

    out = tmp_path / "dirty"
    main(["generate", "--rows", "50", "--output", str(out), "--seed", "3", "--as-of", "2025-06-30"])
    first = sorted(map(tuple, spark.read.parquet(str(out)).collect()), key=repr)
    assert len(first) == 51
    try:
        main(["generate", "--rows", "10", "--output", str(out), "--seed", "3", "--as-of", "2025-06-30"])
    except Exception as err:
        assert "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err)
    else:
        raise AssertionError("an existing output folder was replaced")
    assert sorted(map(tuple, spark.read.parquet(str(out)).collect()), key=repr) == first
