"""Groups of 64-bit fingerprints that can differ in few bits.

Fingerprints that differ in at most ``bits`` places agree on all but ``bits``
of any set of blocks, so they share the key that blanks those blocks. A key
with very many fingerprints is divided again by smaller blocks, whose keys
leave so few bits open that a group cannot grow past a fixed size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fingerprints in a group before it is divided by FINE blocks. With 3 bits, a
#: fine group leaves 12 bits open and so has at most 4,096 members.
MOST = 4096
COARSE, FINE = 5, 16


def masks(blocks: int, bits: int) -> list[int]:
    """Signed 64-bit masks, each blanking another ``bits`` of ``blocks`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    whole = (1 << 64) - 1
    found = [whole ^ sum(blank) for blank in combinations(parts, bits)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def _keyed(fingerprints: DataFrame, blocks: int, bits: int) -> DataFrame:
    keys = [F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(masks(blocks, bits))]
    return fingerprints.select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.mask", "key.rest")


def candidate_groups(fingerprints: DataFrame, bits: int = 3, most: int = MOST) -> DataFrame:
    """``members`` (array of distinct fingerprints, two at least): every two
    values of column ``fp`` that differ in ``bits`` places or fewer meet in
    at least one group. ``fingerprints`` holds each value once."""
    keyed = _keyed(fingerprints, COARSE, bits)
    sizes = keyed.groupBy("mask", "rest").agg(F.count(F.lit(1)).alias("n"))
    crowded = sizes.where(F.col("n") > most).select("mask", "rest")
    usual = keyed.join(crowded, ["mask", "rest"], "left_anti")
    again = _keyed(keyed.join(crowded, ["mask", "rest"], "left_semi").select("fp").distinct(), FINE, bits)
    gathered = [k.groupBy("mask", "rest").agg(F.collect_list("fp").alias("members")) for k in (usual, again)]
    return gathered[0].unionByName(gathered[1]).select("members").where(F.size("members") > 1)


def pivots(count: int = 16) -> np.ndarray:
    """Reference fingerprints, spread by a fixed seed."""
    return np.random.default_rng(64).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.arange(count, dtype=np.uint64) % np.uint64(2)


def close_pairs(members: np.ndarray, group: np.ndarray, bits: int, references: np.ndarray, most: int = 1 << 21) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``members`` (unsigned) of one group that differ in
    ``bits`` places or fewer.

    A table holds every member's distance to each reference. Two members can
    only be that close if no distance differs by more, so pairs are dropped by
    coordinate and only the survivors are compared. About ``most`` pairs are
    held at a time."""
    table = np.bitwise_count(members[:, None] ^ references).astype(np.int16)
    key = group * 128 + table[:, 0]
    order = np.argsort(key, kind="stable")
    key, table, members = key[order], table[order], members[order]
    partners = np.searchsorted(key, key + bits, "right") - np.arange(1, len(key) + 1)
    total = np.cumsum(partners)
    found, start = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
    while start < len(key):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + most, "right")))
        many = partners[start:stop]
        a = np.repeat(np.arange(start, stop), many)
        b = a + 1 + np.arange(len(a)) - np.repeat(total[start:stop] - many - before, many)
        for coordinate in table.T[1:]:
            near = np.abs(coordinate[a] - coordinate[b]) <= bits
            a, b = a[near], b[near]
        near = np.bitwise_count(members[a] ^ members[b]) <= bits
        found.append((order[a[near]], order[b[near]]))
        start = stop
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def flattened(groups) -> tuple[np.ndarray, np.ndarray]:
    """Members of an Arrow array of lists, and the number of each one's list."""
    values = groups.flatten().to_numpy(zero_copy_only=False)
    return values, np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy(zero_copy_only=False))


def joined(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items linked by index pairs, the smallest index it reaches."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new
