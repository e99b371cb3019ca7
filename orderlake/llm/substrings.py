"""Removal of passages that occur more than once, by super-k-mers.

A window is a run of consecutive words. Its minimiser is the shorter word run
inside it with the smallest hash, so equal windows have equal minimisers.
Neighbouring windows with one minimiser travel together as a packed string to
the minimiser's bucket, where sorting counts the windows exactly. Minimisers
that occur once are dropped before any text moves. Equal strings are combined
before they meet, so a passage that very many texts share is sorted once; buckets
of very many different strings are counted window by window, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import saved, slices
from orderlake.llm.words import find_words, windows

GRAM = 8
#: Super-k-mers that may share a minimiser before its windows are counted one by one.
CROWDED = 500
#: Strings that a task remembers to have sent.
REMEMBERED = 500_000


def _super_kmers(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows and minimiser of each super-k-mer."""
    words = find_words(texts)
    if len(words.starts) < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    gram = min(GRAM, length)
    grams = windows(words.hashes(), gram)
    reach = length - gram + 1
    low = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    have = 1
    while have < reach:
        step = min(have, reach - have)
        low = np.minimum(low[: len(low) - step], low[step:])
        have += step
    starts = words.first[:-1]
    many = np.maximum(words.counts() - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), many)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    place = (low[starts[owner] + at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cut = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else np.empty(0, np.int64)
    return owner[cut], at[cut], np.diff(np.r_[cut, len(place)]), grams[place[cut]].view(np.int64)


def _spread(text_keys: pa.Array, owner: np.ndarray) -> pa.Array:
    return text_keys.take(pa.array(owner))


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``key`` and ``at`` (first word) of every window whose words also start
    elsewhere. ``texts`` has a binary ``key`` that equal texts share, and ``text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                owner, at, many, minimiser = _super_kmers(part.column(1).cast(pa.binary()).to_pylist(), length)
                columns = [_spread(part.column(0), owner), pa.array(at.astype(np.int32)), pa.array(many.astype(np.int32)), pa.array(minimiser)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "at", "many", "minimiser"])

    found = texts.mapInArrow(cut, "key binary, at int, many int, minimiser long")
    found = found.groupBy("key", "at", "many", "minimiser").agg(F.count(F.lit(1)).alias("copies"))
    found = saved(found, "super-k-mers", "zstd")
    shared = found.groupBy("minimiser").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("texts")).where("n > 1")
    shared = saved(shared, "shared-minimisers")  # Spark divides a hot key only where both sides of a join come from plain shuffles
    part = F.struct("at", "many", "minimiser", (F.col("texts") > CROWDED).alias("crowded"))
    wanted = found.join(shared, "minimiser").groupBy("key").agg(F.collect_list(part).alias("parts"), F.max("copies").alias("copies"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, spelled = set(), set()
        for batch in batches:
            for part in slices(batch, 1, 1_000_000):
                rows = []
                for key, text, parts, copies in zip(*(c.to_pylist() for c in part.columns)):
                    if copies > 1 and key in done:
                        continue
                    if copies > 1:
                        done.add(key)
                    words = text.encode().split()
                    for p in parts:
                        packed = b" ".join(words[p["at"] : p["at"] + p["many"] + length - 1])
                        name = xxhash.xxh3_128_digest(packed)
                        rows.append((key, p["at"], name, p["minimiser"], p["crowded"], None if name in spelled else packed, copies))
                        spelled.add(name)
                    if len(spelled) > REMEMBERED:
                        spelled.clear()
                columns = list(zip(*rows)) or [()] * 7
                types = (pa.binary(), pa.int32(), pa.binary(), pa.int64(), pa.bool_(), pa.binary(), pa.int64())
                names = ["key", "at", "name", "bucket", "crowded", "packed", "copies"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    packed = texts.join(wanted, "key").select("key", "text", "parts", "copies")
    packed = packed.mapInArrow(pack, "key binary, at int, name binary, bucket long, crowded boolean, packed binary, copies long")
    packed = saved(packed, "packed-windows", "zstd")
    strings = packed.groupBy("name").agg(*[F.max(c).alias(c) for c in ("bucket", "crowded", "packed")], F.sum("copies").alias("copies"))
    strings = saved(strings, "packed-strings", "zstd")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, string, copies in zip(*(c.to_pylist() for c in batch.columns)):
                for i, window in enumerate(_windows_of(string, length)):
                    rows.append((name, i, *np.frombuffer(xxhash.xxh3_128_digest(window), dtype=np.int64).tolist(), copies))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["name", "at", "first", "rest", "copies"])

    single = strings.where("crowded").select("name", "packed", "copies").mapInArrow(split, "name binary, at int, first long, rest long, copies long")
    single = saved(single, "single-windows", "zstd")
    often = single.groupBy("first", "rest").agg(F.sum("copies").alias("n")).where("n > 1").select("first", "rest")
    crowded = single.join(saved(often, "repeated-windows"), ["first", "rest"], "left_semi").select("name", "at")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            found: list[tuple[bytes, int]] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != current:
                    found += _counted(held, length)
                    current, held = row[0], []
                held.append(row[1:])
            yield _places(found)
        yield _places(_counted(held, length))

    buckets = strings.where("not crowded").select("bucket", "name", "packed", "copies")
    buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    repeated = buckets.mapInArrow(count, "name binary, at int").unionByName(crowded)
    repeated = saved(repeated.groupBy("name").agg(F.collect_set("at").alias("windows")), "repeated-places")
    places = packed.select("key", "at", "name").join(repeated, "name")
    return places.select("key", F.explode(F.transform("windows", lambda i: F.col("at") + i)).alias("at"))


def _windows_of(packed: bytes, length: int) -> list[bytes]:
    ends = [-1, *(i for i, c in enumerate(packed) if c == 32), len(packed)]
    return [packed[ends[i] + 1 : ends[i + length]] for i in range(len(ends) - length)]


def _counted(rows: list[tuple[bytes, bytes, int]], length: int) -> list[tuple[bytes, int]]:
    """Windows of one bucket (name, packed, copies) that occur more than once."""
    if len(rows) == 1 and rows[0][2] == 1:
        return []
    spelled, place = [], []
    for name, packed, copies in rows:
        windows_here = _windows_of(packed, length)
        spelled += windows_here
        place += [(name, i, copies) for i in range(len(windows_here))]
    order = sorted(range(len(spelled)), key=spelled.__getitem__)
    found = []
    for i, x in enumerate(order):
        same = place[x][2] > 1 or (i and spelled[order[i - 1]] == spelled[x]) or (i + 1 < len(order) and spelled[order[i + 1]] == spelled[x])
        if same:
            found.append(place[x][:2])
    return found


def _places(found: list[tuple[bytes, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.binary()), pa.array([a for _, a in found], pa.int32())], names=["name", "at"])


def remove_repeats(df: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text without the words of windows that occur more than once.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one space. A window is ``length`` consecutive words of one
    text (words are split at ASCII white space and compared as they are). All
    its occurrences are removed, in the same text too, judged on the input.
    Null and short texts keep all their words; repeated rows are copies of
    each other, whatever their ids; other columns are ignored.
    """
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", F.unhex(F.md5("text")).alias("key"), "text")
    places = repeated_windows(rows.select("key", "text"), length)
    places = places.groupBy("key").agg(F.collect_set("at").alias("places"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                total, gone, kept = [], [], []
                for text, places in zip(part.column(1).to_pylist(), part.column(2)):
                    words = text.encode().split()
                    total.append(len(words))
                    if places.is_valid:
                        edge = np.zeros(len(words) + 1, dtype=np.int32)
                        at = places.values.to_numpy()
                        edge[at] += 1
                        np.subtract.at(edge, at + length, 1)
                        stay = np.cumsum(edge[:-1]) == 0
                        words = [w for w, s in zip(words, stay.tolist()) if s]
                    gone.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept"])

    joined = rows.join(places, "key", "left").select("id", "text", "places")
    kind = df.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(keep, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
