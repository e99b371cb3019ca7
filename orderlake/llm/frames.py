"""Helpers that the text operators share: batches of bounded size, saved
intermediate tables, and connected components of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.graph import components
from orderlake.sources.layers import saved

__all__ = ["components", "map_texts", "saved", "slices", "split_runs", "whole_groups"]

SLICE_BYTES = 500_000
#: Unicode white space, which separates words for the tokenizers library.
#: Python's ``str.split`` also splits at the four characters of NOT_WHITE.
RUN = regex.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
NOT_WHITE = "\x1c\x1d\x1e\x1f"


def split_runs(text: str) -> list[str]:
    """Maximal runs of characters that are not Unicode white space."""
    return RUN.findall(text) if any(c in text for c in NOT_WHITE) else text.split()


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the texts of ``column`` reach ``most_bytes``, so that
    the Python objects made from one slice stay small. A longer text is a
    slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Batches sorted by their first column, cut and gathered so that all rows
    with the same value come together."""
    held = []
    for batch in batches:
        names = batch.column(0).to_numpy()
        if not len(names):
            continue
        if held and held[-1].column(0)[0].as_py() != names[0]:
            yield held
            held = []
        last = int(np.searchsorted(names, names[-1]))
        if last:  # all groups but the last are complete
            yield [*held, batch.slice(0, last)]
            held = []
        held.append(batch.slice(last))
    if held:
        yield held


def map_texts(
    df: DataFrame, id_col: str, text_col: str, added: T.StructType, start: Callable[[], Callable[[list[str]], list]]
) -> DataFrame:
    """``id_col`` and the columns ``added``, computed from each whole text.

    ``start`` runs once per task and returns a function from a list of texts
    (null texts arrive as empty ones) to one list per added column.
    """
    schema = T.StructType([T.StructField("id", df.schema[id_col].dataType), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, 1):
                columns = work([text or "" for text in part.column(1).to_pylist()])
                arrays = [pa.array(c, type=_arrow_type(f)) for c, f in zip(columns, added.fields)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=schema.names)

    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _arrow_type(field: T.StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)
