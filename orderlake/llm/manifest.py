"""Manifest of a dataset as a tree of digests, and proof of every row against it.

Each row is a leaf. The leaves of a group (a language, say) form a tree, and the
roots of the groups form one more, so a single digest stands for all rows. The
trees are built in aligned blocks of a fixed number of nodes, tier by tier, so
that no task sees more than a block of any tree.

The tree is persistent. A row that differs from what was recorded starts a new
version: only the nodes between its leaf and the root are copied, and everything
else is shared with the recorded tree. A version is first carried to the root of
its own block, where the leaves are, and goes on from there over the nodes that
the upper tiers hand down to the block.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from orderlake.llm.frames import saved
from orderlake.operators.windows import global_row_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a block, unless told otherwise; it has two to this power nodes at its bottom.
LEVELS = 10


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(values: list[Column]) -> Column:
    """Digest of a row: each value as text behind its length in bytes, or a dash for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Block:
    """An aligned part of a recorded tree, from its bottom nodes up to one root.
    ``climb`` is how many levels lie between them."""

    def __init__(self, bottom: list[str], climb: int):
        self.levels = [bottom]
        for _ in range(climb):
            below = self.levels[-1]
            self.levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
        self.root = self.levels[-1][0]

    def siblings(self, place: int) -> list[str]:
        """The other node of each pair on the way up, or an empty text where there is none."""
        found = []
        for nodes in self.levels[:-1]:
            other = place ^ 1
            found.append(nodes[other] if other < len(nodes) else "")
            place >>= 1
        return found


def version(changed: str, place: int, siblings: list[str]) -> str:
    """Root of the version in which the node at ``place`` is ``changed``: its
    ancestors are made anew, and the siblings are those of the recorded tree."""
    for other in siblings:
        changed = digest(other + changed if place & 1 else changed + other)
        place >>= 1
    return changed


def _climb(count: int, levels: int) -> int:
    """Levels between a block's bottom and its root, in a tree of ``count`` nodes."""
    return min(levels, (count - 1).bit_length())


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, place, node, count, and more) gathered into aligned blocks
    (tree, block, count, nodes) of a fixed size."""
    others = [c for c in nodes.columns if c not in ("tree", "place", "count")]
    keyed = nodes.withColumn("block", F.shiftright("place", levels))
    gathered = keyed.groupBy("tree", "block", "count").agg(F.array_sort(F.collect_list(F.struct("place", *others))).alias("nodes"))
    return saved(gathered, "manifest-blocks")


def _block_roots(blocks: DataFrame, levels: int) -> DataFrame:
    """The roots of blocks as the nodes of the tier above."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [Block(b["nodes"], _climb(b["count"], levels)).root for b in _one_by_one(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(roots, pa.string())], names=["tree", "place", "count", "node"])

    found = blocks.select("tree", "block", "count", F.col("nodes.node").alias("nodes")).mapInArrow(run, "tree long, place long, count long, node string")
    above = F.shiftright(F.col("count") + ((1 << levels) - 1), levels)
    return saved(found.withColumn("count", above), "manifest-nodes")


def _one_by_one(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch as Python objects, one block at a time."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def _ways_up(nodes: DataFrame, levels: int) -> DataFrame:
    """For every node (tree, place): ``way``, the siblings from there to the root
    of its tree, and that ``root``."""
    blocks = _blocks(nodes, levels)
    upper = _upper(blocks, levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in _one_by_one(batch)):
            places = [n["place"] for n in row["nodes"]]
            block = Block([n["node"] for n in row["nodes"]], _climb(row["count"], levels))
            ways = [block.siblings(p % (1 << levels)) + row["way"] for p in places]
            columns = [[row["tree"]] * len(ways), places, ways, [row["root"]] * len(ways)]
            types = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["tree", "place", "way", "root"])

    return upper.select("tree", "count", "nodes", "way", "root").mapInArrow(run, "tree long, place long, way array<string>, root string")


def _upper(blocks: DataFrame, levels: int) -> DataFrame:
    """Blocks with ``way`` and ``root``: the siblings above the block's own root
    and the root of its tree, from as many further tiers as the largest tree needs."""
    roots = _block_roots(blocks, levels)
    if (roots.agg(F.max("count")).first()[0] or 0) > 1:
        ways = saved(_ways_up(roots, levels), "manifest-ways")
    else:
        ways = roots.select("tree", "place", F.array().cast("array<string>").alias("way"), F.col("node").alias("root"))
    return blocks.join(ways.withColumnRenamed("place", "block"), ["tree", "block"])


def checked_rows(
    df: DataFrame, now: Mapping[str, str] | None = None, fields: tuple[str, ...] = FIELDS,
    id_col: str = "doc_id", group_col: str = "lang", levels: int = LEVELS,
) -> DataFrame:
    """Every row's place in the manifest of ``df``, and whether the row as it is
    now still belongs to it.

    ``now`` names the columns that hold a field's present value, for fields that
    may have changed since they were recorded; the others are taken as recorded.
    Returns ``id_col``, ``leaf``, ``subroot`` (root of the row's group), ``root``,
    ``proof_sha256`` (digest of all siblings from the leaf to the root),
    ``folded_root`` (root of the version that holds the present row) and
    ``verified``, whether the two roots are equal.

    Leaves are ordered by ``id_col`` within a group, and groups by name, nulls
    first. A node without a partner is digested alone. A null field counts as
    such, unlike an empty text. Repeated rows are leaves of their own; where only
    the id repeats, their digests order them. An empty table gives no rows; other
    columns are ignored.
    """
    now = now or {}
    node, present = (leaf([F.col(names.get(f, f)) for f in fields]) for names in ({}, now))
    rows = df.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"), node.alias("node"), present.alias("present"))
    rows = rows.withColumn("present", F.nullif("present", "node"))
    order = [F.col(c).asc_nulls_first() for c in ("grp", "id", "node", "present")]
    numbered = global_row_number(saved(rows, "manifest-leaves"), order, "number")
    groups = numbered.groupBy("grp").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("count"))
    groups = saved(groups, "manifest-groups")
    leaves = numbered.join(groups, numbered["grp"].eqNullSafe(groups["grp"])).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "count", "node", "present", "id"
    )
    blocks = saved(_upper(_blocks(leaves, levels), levels).withColumnRenamed("root", "subroot"), "manifest-subtrees")

    subroots = saved(blocks.select("tree", "subroot").distinct(), "manifest-subroots")
    ordered = global_row_number(subroots, [F.col("tree")], "number")
    tops = ordered.select(F.lit(0).cast("bigint").alias("tree"), (F.col("number") - 1).alias("place"), F.col("subroot").alias("node"), F.col("tree").alias("of"))
    tops = saved(tops, "manifest-tops")
    ways = _ways_up(tops.drop("of").withColumn("count", F.lit(tops.count()).cast("bigint")), levels)
    above = tops.select("place", F.col("of").alias("tree")).join(ways.drop("tree"), "place").withColumnRenamed("way", "top_way").withColumnRenamed("place", "top_place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _one_by_one(batch):
                yield _proofs(row, ids, levels)

    ids = to_arrow_type(df.schema[id_col].dataType)
    kind = df.schema[id_col].dataType.simpleString()
    proved = blocks.join(above, "tree").select("count", "nodes", "way", "subroot", "top_place", "top_way", "root")
    found = proved.mapInArrow(run, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return found.withColumnRenamed("id", id_col).withColumn("verified", F.col("folded_root") == F.col("root"))


def _proofs(row: dict, ids: pa.DataType, levels: int) -> pa.RecordBatch:
    """A block's leaves with their proofs, and the root of each leaf's present version."""
    nodes, way, top_way = row["nodes"], row["way"], row["top_way"]
    block = Block([n["node"] for n in nodes], _climb(row["count"], levels))
    shared = "".join(way) + "".join(top_way)
    proofs, roots = [], []
    for n in nodes:
        own = block.siblings(n["place"] % (1 << levels))
        proofs.append(digest("".join(own) + shared))
        subroot = version(n["present"] or n["node"], n["place"], own + way)
        roots.append(version(subroot, row["top_place"], top_way))
    many = len(nodes)
    columns = [[n["node"] for n in nodes], [row["subroot"]] * many, [row["root"]] * many, proofs, roots]
    arrays = [pa.array([n["id"] for n in nodes], ids), *(pa.array(c, pa.string()) for c in columns)]
    return pa.RecordBatch.from_arrays(arrays, names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])
