"""Removal of lines that occur more than once, also with small changes.

Lines are normalised to their lower-cased words, and each gets a set of MinHash
keys, which two lines share with a likelihood that grows with their common
words. Long words weigh more than short ones, as they do in the edit distance.
Of the lines that share a key, those with near SimHashes are compared by edit
similarity, and similar lines form classes. The first line of each class stays where it is and all others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.decontaminate import BETWEEN
from orderlake.llm.edit_distance import similar_pairs
from orderlake.llm.frames import components, saved, slices, whole_groups
from orderlake.llm.words import BASE, find_words, mixed

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


#: Smallest hashes of a line, in 4 rows of 11. A key is made of one from each
#: row: those of a column, or of a diagonal, so two keys share one at most.
#: Where a fifth of a line's letters is in other words, two thirds of the hashes
#: agree, and with them one of the 22 keys in 98 of 100 cases or more.
ROWS, COLUMNS = 4, 11
_SEEDS = np.random.default_rng(11).integers(0, 1 << 63, ROWS * COLUMNS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEYS = np.array([[r * COLUMNS + (c + r * shift) % COLUMNS for r in range(ROWS)] for shift in (0, 1) for c in range(COLUMNS)])
#: Twice the lines of one part of a key. The lines of a larger key are cut into
#: parts, and every two parts are compared.
MOST = 4096
#: Keys are dealt into buckets by this many of their bits, and gathered from this many lines at a time.
BUCKET_BITS, HELD = 12, 50_000


#: Bits of 128 in which the SimHashes of similar lines may differ. Half of the
#: similar lines differ in 14 or fewer, and 999 of 1,000 in 40 or fewer.
FAR = 44


#: The bits of the float 1.
ONE = np.float64(1).view(np.uint64)


class Lines:
    """The lines of some texts that have a word: ``owner`` (text), ``number``
    and ``hashes`` of their words in order."""

    def __init__(self, texts: list[bytes]):
        words = find_words(texts, BETWEEN)
        self.value, self.length = words.hashes(_LOWER[words.data]), words.ends - words.starts
        owner = words.owner()
        breaks = np.flatnonzero(words.data == 10)
        begins = np.cumsum([1, *(len(t) + 1 for t in texts)])[:-1]
        number = np.searchsorted(breaks, words.starts) - np.searchsorted(breaks, begins)[owner]
        self.first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (number[1:] != number[:-1])][: len(owner)])
        self.owner, self.number = owner[self.first], number[self.first]
        size = np.diff(np.r_[self.first, len(owner)])
        powers = np.full(int(size.max(initial=1)), BASE)
        powers[0] = 1
        place = np.arange(len(owner)) - np.repeat(self.first, size)
        self.hashes = mixed(self._each(np.add, self.value * np.cumprod(powers, dtype=np.uint64)[place])).view(np.int64)

    def _each(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        return how.reduceat(values, self.first) if len(self.first) else values

    def keys(self) -> np.ndarray:
        """MinHash keys, a row for each line."""
        share = 1 / self.length
        least = np.empty((len(_SEEDS), len(self.first)), dtype=np.uint64)
        hashed, weighed = np.empty_like(self.value), np.empty(len(self.value))
        for seed, found in zip(_SEEDS, least):
            np.multiply(self.value, seed, out=hashed)
            hashed >>= np.uint64(12)
            hashed |= ONE  # as a float, from 1 to 2
            np.subtract(hashed.view(np.float64), 1, out=weighed)
            weighed *= share
            found[:] = self._each(np.minimum, weighed).view(np.uint64)
        least = mixed(least)
        total = np.zeros((len(_KEYS), len(self.first)), dtype=np.uint64)
        for row in _KEYS.T:
            total = total * BASE + least[row]
        return mixed(total).view(np.int64).T

    def simhashes(self) -> list[np.ndarray]:
        """128 bits in two numbers, each set if it is set in the hashes of most of the line's letters."""
        length = self.length.astype(np.uint64)
        total = self._each(np.add, length)
        # Several bits are counted at once, in parts of one number that hold a line's letters.
        width = 16 if total.max(initial=0) < 1 << 16 else 32
        places = np.arange(0, 64, width, dtype=np.uint64)
        ones, part = np.bitwise_or.reduce(np.uint64(1) << places), np.uint64((1 << width) - 1)
        both = []
        for value in (self.value, mixed(self.value ^ BASE)):
            found = np.zeros(len(self.first), dtype=np.uint64)
            for bit in np.arange(width, dtype=np.uint64):
                votes = self._each(np.add, (value >> bit & ones) * length)
                for place in places:
                    found |= ((votes >> place & part) * np.uint64(2) > total).astype(np.uint64) << (bit + place)
            both.append(found)
        return both


def _line_table(texts: DataFrame) -> DataFrame:
    """``id``, ``no`` and ``line`` (hash of its words) of every line with a word,
    and whether the text has it ``again``, after an earlier line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, 1)):
            found = Lines(part.column(1).cast(pa.binary()).fill_null(b"").to_pylist())
            order = np.lexsort((found.hashes, found.owner))
            line, owner, again = found.hashes[order], found.owner[order], np.zeros(len(order), dtype=bool)
            again[order[1:]] = (line[1:] == line[:-1]) & (owner[1:] == owner[:-1])
            arrays = [part.column(0).take(pa.array(found.owner)), pa.array(found.number), pa.array(found.hashes), pa.array(again)]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "no", "line", "again"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, no long, line long, again boolean")


def _packed(key: np.ndarray, line: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket of keys, which holds the bytes of its keys and their lines."""
    order = np.argsort(key)
    key, line = key[order], line[order]
    bucket = (key >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    ends = pa.py_buffer((np.r_[starts, len(key)] * 8).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(x)]) for x in (key, line)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), *packed], names=["bucket", "key", "line"])


def _keyed(texts: DataFrame) -> DataFrame:
    """The keys of all lines with their lines, packed by ``bucket``. A line that
    occurs often in neighbouring texts is sent once."""

    def packed(keys: list[np.ndarray], lines: list[np.ndarray]) -> pa.RecordBatch:
        line, at = np.unique(np.concatenate(lines), return_index=True)
        return _packed(np.concatenate(keys)[at].ravel().view(np.uint64), np.repeat(line, len(_KEYS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lines = [], []
        for part in (p for b in batches for p in slices(b, 1)):
            found = Lines(part.column(1).cast(pa.binary()).fill_null(b"").to_pylist())
            if len(found.hashes):
                keys.append(found.keys())
                lines.append(found.hashes)
            if sum(map(len, lines)) >= HELD:
                yield packed(keys, lines)
                keys, lines = [], []
        if lines:
            yield packed(keys, lines)

    return texts.mapInArrow(run, "bucket int, key binary, line binary")


def _shared(keyed: DataFrame, size: int) -> DataFrame:
    """Different lines of each key that two lines have at least, with the
    smallest of them (``head``), their number ``n``, and the ``part`` (from 0)
    of ``size`` lines to which each belongs."""

    def rows(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        key, line = (np.frombuffer(b"".join(x for b in held for x in b.column(i).to_pylist()), dtype=np.int64) for i in (1, 2))
        order = np.argsort(key)
        key, line = key[order], line[order]
        same = key[1:] == key[:-1]
        several = np.r_[False, same] | np.r_[same, False]
        key, line = key[several], line[several]
        order = np.lexsort((line, key))
        key, line = key[order], line[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (line[1:] != line[:-1])][: len(key)]
        key, line = key[new], line[new]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
        counts = np.diff(np.r_[starts, len(key)])
        place, n = np.arange(len(key)) - np.repeat(starts, counts), np.repeat(counts, counts)
        columns = key, line, np.repeat(line[starts], counts), n, place // size
        return pa.RecordBatch.from_arrays([pa.array(c[n > 1]) for c in columns], names=["key", "line", "head", "n", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in whole_groups(batches):
            yield rows(held)

    ordered = keyed.repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(run, "key long, line long, head long, n long, part long")


def _spelled(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line``, normalised ``text`` and SimHash ``bits`` of the wanted lines (id, no, line)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, 0)):
            text = []
            for whole, numbers in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                split = whole.split("\n")
                text += [" ".join(split[i].lower().split()) for i in numbers]
            spelled, bits = Lines([t.encode() for t in text]), np.zeros((2, len(text)), dtype=np.uint64)
            bits[:, spelled.owner] = spelled.simhashes()
            packed = pa.StructArray.from_arrays([pa.array(b) for b in bits.view(np.int64)], names=["one", "two"])
            yield pa.RecordBatch.from_arrays([part.column(2).flatten(), pa.array(text), packed], names=["line", "text", "bits"])

    by_text = wanted.groupBy("id").agg(F.collect_list(F.struct("no", "line")).alias("wanted"))
    return texts.join(by_text, "id").select("text", "wanted.no", "wanted.line").mapInArrow(run, "line long, text string, bits struct<one: long, two: long>")


def _near(pairs: DataFrame, spelled: DataFrame, least: float) -> DataFrame:
    """Classes (a, b) of those pairs of lines (x, y) that are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in slices(b, 2)):
            kept = similar_pairs(batch.column(2).to_pylist(), batch.column(3).to_pylist(), least)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    first = spelled.select(F.col("line").alias("x"), F.col("text").alias("s"), F.col("bits").alias("p"))
    other = spelled.select(F.col("line").alias("y"), F.col("text").alias("t"), F.col("bits").alias("q"))
    met = pairs.join(first, "x").join(other, "y").where(_alike("p", "q", F.length("s"), F.length("t"), least))
    return met.select("a", "b", "s", "t").mapInArrow(run, "a long, b long")


def _alike(p: str, q: str, s: Column, t: Column, least: float) -> Column:
    """Whether SimHashes and lengths leave two lines a chance to be similar."""
    differ = [F.bit_count(F.col(p)[half].bitwiseXOR(F.col(q)[half])) for half in ("one", "two")]
    return (F.abs(s - t) <= F.greatest(s, t) * (1 - least) + 1e-9) & (differ[0] + differ[1] <= FAR)


def _classes(shared: DataFrame, spelled: DataFrame, least: float) -> DataFrame:
    """``line`` and ``component`` of the lines that are similar to another one
    with a common key, directly or in steps.

    First each line is compared with the smallest one of each of its keys. That
    joins most lines. Then lines of one key are compared if they are still in
    different classes. So each pair is compared once, however many keys it shares."""
    pairs = shared.where("line != head").select(F.col("head").alias("x"), F.col("line").alias("y")).distinct()
    joined = components(_near(pairs.select("x", "y", F.col("x").alias("a"), F.col("y").alias("b")), spelled, least))
    joined = saved(joined.select(F.col("node").alias("line"), "component"), "line-classes")

    facts = spelled.select("line", "bits", F.length("text").alias("size")).join(joined, "line", "left")
    facts = facts.withColumn("component", F.coalesce("component", "line"))
    rest = shared.where("n > 2 and line != head").join(facts, "line")
    mixed_keys = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rest = saved(rest.join(mixed_keys, "key", "left_semi"), "keys-of-several-classes")
    one = rest.select("key", "part", F.col("line").alias("x"), F.col("bits").alias("p"), F.col("size").alias("s"), F.col("component").alias("c"))
    last = rest.groupBy("key").agg(F.max("part").alias("last"))
    two = rest.join(last, "key").select(
        "key", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part"),
        F.col("line").alias("y"), F.col("bits").alias("q"), F.col("size").alias("t"), F.col("component").alias("d"),
    )
    met = one.join(two, ["key", "part"]).where((F.col("x") < F.col("y")) & (F.col("c") != F.col("d")))
    met = met.where(_alike("p", "q", F.col("s"), F.col("t"), least))
    met = met.select("x", "y", F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct()
    again = components(_near(met, spelled, least)).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    known = facts.select("line", "component").join(again, "component", "left")
    return known.select("line", F.coalesce("whole", "component").alias("component"))


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, gone: pd.Series) -> pd.Series:
    def kept(t: str | None, g: np.ndarray | None) -> str | None:
        if t is None:
            return None
        drop = set(g.tolist())
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in drop)

    return pd.Series([kept(t, g) for t, g in zip(text, gone)], dtype=object)


def repeated_lines(df: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``gone``, the numbers of the lines (from 0) that repeat
    an earlier line of this or another document."""

    texts = df.select(F.col("doc_id").alias("id"), "text")
    lines = saved(_line_table(texts), "lines")
    first = lines.groupBy("line").agg(F.min("id").alias("id"), F.min_by("no", F.when(~F.col("again"), F.col("id"))).alias("no"), F.count(F.lit(1)).alias("n"))
    first = saved(first.select("line", F.struct("id", "no").alias("first"), "n"), "distinct-lines")

    shared = saved(_shared(_keyed(texts), MOST // 2), "shared-keys")
    wanted = first.join(shared.select("line").distinct(), "line", "left_semi").select("first.id", "first.no", "line")
    classes = _classes(shared, saved(_spelled(texts, wanted), "close-lines"), least)

    known = first.join(classes, "line", "left").where("n > 1 or component is not null")
    known = known.withColumn("component", F.coalesce("component", "line"))
    heads = known.groupBy("component").agg(F.min("first").alias("head"), F.sum("n").alias("all")).where(F.col("all") > 1)
    heads = known.select("line", "component").join(heads, "component").select("line", "head")
    extra = lines.join(heads, "line").where(~F.struct("id", "no").eqNullSafe(F.col("head")))
    return extra.groupBy("id").agg(F.collect_set("no").alias("gone")).withColumnRenamed("id", "doc_id")


def without_repeated_lines(df: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents with every repeated line removed but its first occurrence
    (smallest ``doc_id``, then line). All columns stay as they are but
    ``text`` and, where there is one, ``n_chars``, the text's length.

    Lines are compared by their words, without case and punctuation; lines
    without a word are never repeats. Two lines belong to one class if they
    share a MinHash key, their SimHashes are near and their edit similarity is ``least`` or more,
    directly or in steps. A document all of whose lines
    repeat earlier ones has nothing of its own left and goes. Null and empty
    texts, and rows with a null ``doc_id``, stay as they are; rows that repeat
    a ``doc_id`` count as one document.
    """
    gone = repeated_lines(df.where("doc_id is not null"), least)
    joined_rows = df.join(gone.withColumnRenamed("gone", "_gone"), "doc_id", "left")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(_without(F.when(F.col("_gone").isNotNull(), F.col("text")), "_gone"))
    changed = joined_rows.withColumn("text", text).where(F.col("_gone").isNull() | F.col("text").rlike("\\S"))
    if "n_chars" in df.columns:
        size = F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        changed = changed.withColumn("n_chars", size.cast(df.schema["n_chars"].dataType))
    return changed.select(df.columns)
