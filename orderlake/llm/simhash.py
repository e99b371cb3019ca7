"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles. Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.
Distances to fixed reference fingerprints (pivots) rule out most pairs before
any two fingerprints are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.frames import components, map_texts, saved
from orderlake.llm.near_bits import candidate_groups, close_pairs, flattened, joined, pivots


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set
    where over half the shingles' XXH64 values have it. A text with fewer
    words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [hashed(line, seed)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle].tolist()]
        hashes = [hashed(line[a:b], seed) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())]
    totals = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        block = np.array(hashes[at : at + 65_536], dtype="<u8")
        totals += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fp`` (bigint) of every row's whole text."""
    added = T.StructType([T.StructField("fp", T.LongType())])
    return map_texts(df, id_col, text_col, added, lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def close_links(groups: DataFrame, bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the members of each group which lie
    within ``bits`` of each other, directly or in steps; a group of any shape
    gives fewer links than it has members."""

    def run(batches):
        references = pivots()
        for batch in batches:
            values, group = flattened(batch.column(0))
            root = joined(len(values), *close_pairs(values.view(np.uint64), group, bits, references))
            linked = np.flatnonzero(root != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])], names=["a", "b"])

    return groups.mapInArrow(run, "a long, b long")


def near_duplicates(df: DataFrame, shingle: int = 3, bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group of every document: ``id_col``, ``fp`` and ``component_id``, the
    smallest id among the documents reachable over fingerprints that differ in
    ``bits`` places or fewer.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Equal fingerprints are combined first, so a text copied a million times is
    compared once. Repeated rows give a row each; a null id belongs to its
    group but never names it; other columns are ignored.
    """
    prints = saved(fingerprints(df, shingle, id_col, text_col).withColumnRenamed(id_col, "id"), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    links = close_links(candidate_groups(distinct.select("fp"), bits), bits)
    linked = components(links).select(F.col("node").alias("fp"), "component")
    grouped = distinct.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.select("fp", "component").join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def keep_one_of_each_group(df: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the one with the
    smallest ``doc_id`` stays, with all its columns. Rows with a null id stay."""
    groups = near_duplicates(df, shingle, bits)
    extra = groups.where("doc_id != component_id").select("doc_id").distinct()
    return df.join(extra, "doc_id", "left_anti").select(df.columns)


def simhash_report(df: DataFrame) -> DataFrame:
    """Per document its fingerprint in hexadecimal and its group."""
    groups = near_duplicates(df)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
