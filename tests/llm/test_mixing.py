"""Mixing of sources: targets, whole shares and the shards. All rows are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"


def water_level(sizes, weights, share, most):
    """Targets found by handing out the rest again until no source is above its limit."""
    budget, full = share * sum(sizes), set()
    while True:
        rest = budget - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [most * s if i in full else rest * weights[i] / weight for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(targets) if t > most * sizes[i]} - full
        if not over:
            return targets
        full |= over


def made_up(seed, sources=7, documents=400):
    draw = random.Random(seed)
    names = [None, "", *(f"s{i}" for i in range(sources - 2))]
    rows = [(i, names[min(int(draw.expovariate(0.7)), sources - 1)], " ".join("w%d" % j for j in range(int(draw.paretovariate(1) * 3))), "x") for i in range(documents)]
    return rows + [(1000, "s1", None, None), (1001, "s0", "", ""), (1002, "s2", " \t\n ", ""), (1003, "only", "a b c", "")]


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_meet_their_targets(spark, monkeypatch, seed):
    monkeypatch.setattr(mixing, "BUCKET", 30)
    rows = made_up(seed)
    source = {r[0]: r[1] for r in rows}
    got = mixing.taken_words(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(r.doc_id for r in got) == sorted(source)
    assert all(r["size"] == len((t or "").split()) for r in got for t in [next(x[2] for x in rows if x[0] == r.doc_id)])
    names = sorted(set(source.values()), key=lambda n: (n is None, n or ""))
    sizes = [sum(r["size"] for r in got if source[r.doc_id] == n) for n in names]
    for name, size, target in zip(names, sizes, water_level(sizes, [(3, 1, 2)[i % 3] for i in range(len(names))], 1.5, 2)):
        own = [r for r in got if source[r.doc_id] == name]
        assert all(r.source_size == size and math.isclose(r.target, target) for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 0.5
    assert all(r.taken <= 2 * r["size"] for r in got)
    again = mixing.taken_words(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_shards_hold_what_the_mix_takes(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 16)
    monkeypatch.setattr(mixing, "SHARD", 8)
    docs = spark.createDataFrame(made_up(3), SCHEMA)
    taken = {r.doc_id: r.taken for r in mixing.taken_words(docs).collect() if r.taken}
    mixed = mixing.mixed_texts(docs).collect()
    found, shards = {}, {}
    for r in mixed:
        words = len(r.text.split(" "))
        found[r.doc_id] = found.get(r.doc_id, 0) + words
        shards[r.shard] = shards.get(r.shard, 0) + words
    assert found == taken
    assert len(shards) > 10 and max(shards.values()) <= 16 * 8


def test_draws_follow_the_distribution(spark):
    """The value drawn for each chance is where the exact cumulated share passes it."""
    total, wanted, draws = 60, 25, 30
    shares = [math.comb(wanted, k) * math.comb(total - wanted, draws - k) / math.comb(total, draws) for k in range(wanted + 1)]
    chances = [i / 200 + 0.001 for i in range(200)]
    frame = spark.createDataFrame([(c, total, wanted, draws) for c in chances], "c double, t long, w long, d long")
    got = frame.select("c", mixing.drawn(*map(F.col, "ctwd")).alias("k")).collect()
    for r in got:
        assert sum(shares[: r.k]) <= r.c + 1e-9 and sum(shares[: r.k + 1]) >= r.c - 1e-9


def test_an_empty_table_gives_an_empty_mix(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.taken_words(empty).count() == 0
    assert mixing.taken_words(spark.createDataFrame([(1, "a", None, "")], SCHEMA)).collect()[0].taken == 0
