"""Exact search for the vectors with the highest inner product.

Vectors become whole-number weights, and each dimension is a term. For a block
of queries and a block of candidates, every term in turn scatters its weighted
postings into dense arrays of scores. The best few of each array are selected
and merged over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import saved

BLOCK = 2048
QUERY_BLOCK = 512


def weights(vectors: list[list[float] | None]) -> list[np.ndarray | None]:
    """floor(256 x) of every component, or None for a vector that is null or
    holds a null or a number that is not finite."""
    made = []
    for v in vectors:
        x = None if v is None or None in v else np.asarray(v, dtype=np.float64)
        made.append(np.floor(256 * x).astype(np.int64) if x is not None and np.isfinite(x).all() else None)
    return made


def packed(df: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors of ``df`` (id, vector): ``ids`` and
    ``data``, a matrix padded with zeros to the longest vector."""

    def block(ids: list[int], rows: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.zeros((len(ids), max((len(r) for r in rows), default=0)), dtype=np.int64)
        for i, r in enumerate(rows):
            matrix[i, : len(r)] = r
        columns = [pa.array([x.tobytes()], pa.binary()) for x in (np.array(ids, dtype=np.int64), matrix)]
        return pa.RecordBatch.from_arrays(columns, names=["ids", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []
        for batch in batches:
            for i, w in zip(batch.column(0).to_pylist(), weights(batch.column(1).to_pylist())):
                if w is not None:
                    ids.append(i)
                    rows.append(w)
                if len(ids) == size:
                    yield block(ids, rows)
                    ids, rows = [], []
        if ids:
            yield block(ids, rows)

    return df.mapInArrow(run, "ids binary, data binary")


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, term by term over the postings of each term."""
    total = np.zeros((len(queries), len(candidates)), dtype=np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        rows, postings = np.flatnonzero(queries[:, term]), np.flatnonzero(candidates[:, term])
        weight = candidates[postings, term]
        if len(postings) == len(candidates):
            for row in rows:
                total[row] += queries[row, term] * weight
        else:
            for row in rows:
                total[row, postings] += queries[row, term] * weight
    return total


def best(total: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """The ``k`` highest scores of each row, ties to the smaller id."""
    for query, row in zip(query_ids, total):
        other = np.flatnonzero(ids != query)
        score = row[other]
        if len(score) > k:
            enough = score >= np.partition(score, len(score) - k)[len(score) - k]
            other, score = other[enough], score[enough]
        for i in np.lexsort((ids[other], -score))[:k]:
            yield int(query), int(ids[other[i]]), int(score[i])


def nearest(df: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows of the
    highest inner product: ``query_id``, ``rank`` from 1, ``id_col``, ``score``.

    A component x counts as floor(256 x). Ties go to the smaller id; with fewer
    than ``k`` others, all are returned. Vectors that are null or hold a null
    or a number that is not finite take no part, nor do null ids; a shorter
    vector has zeros at its end; of rows that repeat an id, the one with the
    greatest vector counts. Every query block meets every candidate block, so
    the work is the number of queries times the number of rows.
    """
    rows = df.where(F.col(id_col).isNotNull()).withColumn("_query", is_query).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), "_query")
    rows = rows.groupBy("id").agg(F.max("vector").alias("vector"), F.max("_query").alias("asks"))
    asked = rows.where("asks").select("id", "vector")
    parts = max(1, -(-df.where(is_query).count() // QUERY_BLOCK))
    queries = saved(packed(asked.repartition(parts), QUERY_BLOCK), "query-blocks")
    candidates = saved(packed(rows.select("id", "vector"), BLOCK), "candidate-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ask, asks, ids, data = (np.frombuffer(batch.column(c)[i].as_buffer(), dtype=np.int64) for c in range(4))
                total = scores(asks.reshape(len(ask), -1), data.reshape(len(ids), -1))
                found = list(zip(*best(total, ask, ids, k))) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["query_id", "id", "score"])

    pairs = candidates.crossJoin(queries.select(F.col("ids").alias("ask"), F.col("data").alias("asks")))
    found = pairs.select("ask", "asks", "ids", "data").mapInArrow(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
