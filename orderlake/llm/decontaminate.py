"""Documents that hold benchmark questions, also with their values changed.

Texts are read as templates: numbers, names and units become placeholders of
their type, other words are lower-cased, punctuation goes. Windows of template
words are hash-joined with those of the benchmark. A match counts only if its
slots are consistent: where the question repeats a value, the document repeats
one too, and where its values differ, the document's differ. Windows that are
mostly slots say little as templates and are matched by their own values. So
are questions of a few words, which count only where they stand as a line or
sentence of their own, as their words may occur in any text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import saved, slices
from orderlake.llm.words import WHITE, Words, find_words, windows

#: Everything in ASCII but letters and digits separates template words.
BETWEEN = bytes(b for b in range(128) if not chr(b).isalnum())
#: Separators inside a number: of thousands, and of decimals.
THOUSANDS, POINT = r"(?<![0-9]{4})(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", r"(?<=[0-9])\.(?=[0-9])"
#: Units that become placeholders behind a number.
UNITS = "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s min h hr hrs kmh mph kph pa bar w kw v a hz c f usd eur gbp percent"
NUMBER, NAME, UNIT = 1, 2, 3
#: Benchmark windows searched for in one pass over the documents.
PASS = 1_000_000
#: A question with fewer words must be a line or sentence of its own.
LEAST_WORDS = 5
#: Characters between two words that end a line or sentence.
STOPS = b".!?:\n"

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_THOUSANDS, _POINT = re.compile(THOUSANDS.encode()), re.compile(POINT.encode())
#: Tells hashes of values from those of templates.
_LITERAL = np.uint64(0x5851F42D4C957F2D)
_PLACEHOLDER = np.array([0, 11, 13, 17], dtype=np.uint64)


def templates(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, the hash of each word's value, its slot type (0:
    none) and its hash as a template word."""
    # the byte 255 is in no text, so it keeps 3.5 one word that differs from 35
    words = find_words([_POINT.sub(b"\xff", _THOUSANDS.sub(b"", t)) for t in texts], BETWEEN)
    value = words.hashes(_LOWER[words.data])
    start = words.data[words.starts]
    number = (start >= 48) & (start <= 57)
    # a capital inside a sentence begins a name; words in capitals don't
    upper = (words.data >= 65) & (words.data <= 90)
    before = words.data[np.r_[0, words.ends[:-1]]] if len(value) else start
    opening = np.isin(before, list(STOPS)) | (words.data[words.starts - 1] == 10)
    opening[words.first[:-1][words.first[:-1] < len(value)]] = True
    name = upper[words.starts] & ~upper[words.starts + 1] & ~opening
    units = find_words([UNITS.encode()], WHITE).hashes()
    unit = np.r_[False, number[:-1]] & np.isin(value, units) if len(value) else number
    slot = np.select([number, unit, name], [NUMBER, UNIT, NAME], 0)
    return words, value, slot, np.where(slot > 0, _PLACEHOLDER[slot], value)


def pattern(value: np.ndarray, slot: np.ndarray) -> int:
    """Which slots of a window repeat which earlier ones, as a hash."""
    first: dict[int, int] = {}
    order = [first.setdefault(v, len(first)) for v in value[slot > 0].tolist()]
    return int(windows(np.array([len(order), *order], dtype=np.uint64), len(order) + 1).view(np.int64)[0])


def borders(words: Words) -> np.ndarray:
    """Whether a line or sentence begins at each word, and behind the last."""
    stop = np.zeros(256, dtype=bool)
    stop[list(STOPS)] = True
    stops = np.flatnonzero(stop[words.data])
    begins = np.ones(len(words.starts) + 1, dtype=bool)
    begins[1:-1] = np.searchsorted(stops, words.starts[1:]) > np.searchsorted(stops, words.ends[:-1])
    begins[words.first] = True
    return begins


def _windows(texts: list[bytes], length: int, wanted: dict[int, np.ndarray] | None) -> Iterator[tuple[int, int, int, int]]:
    """Text, size, hash and slot pattern of windows of words.

    Without ``wanted``, these are the windows of ``length`` words of each
    text, or the whole of a shorter one. Those more than half of which are
    slots have the hash of their values and the pattern 0. With ``wanted``
    (hashes by size), they are all windows with such a hash, by their template
    or by their values, as a name at the start of a sentence is no slot there."""
    words, value, slot, template = templates(texts)
    owner, filled = words.owner(), np.cumsum(np.r_[0, slot > 0])
    usual = np.minimum(words.counts(), length)[owner]
    for size in np.unique(usual).tolist() if wanted is None else wanted:
        whole = owner[: max(0, len(value) - size + 1)] == owner[size - 1 :]
        worded = 2 * (filled[size:] - filled[:-size]) <= size
        if size < LEAST_WORDS:
            begins = borders(words)
            whole &= begins[: len(whole)] & begins[size:]
            worded[:] = False
        if wanted is None:
            whole &= usual[: len(whole)] == size
        literal = whole & ~worded if wanted is None else whole
        for hashes, good, slots in ((windows(template, size), whole & worded, True), (windows(value, size) ^ _LITERAL, literal, False)):
            if wanted is not None:
                good = good & np.isin(hashes >> np.uint64(42), wanted[size] >> np.uint64(42), kind="table")
            at = np.flatnonzero(good)
            if wanted is not None:
                at = at[np.isin(hashes[at], wanted[size])]
            for i in at.tolist():
                yield int(owner[i]), size, int(hashes[i].view(np.int64)), pattern(value[i : i + size], slot[i : i + size]) if slots else 0


def _search(texts: DataFrame, length: int, wanted: dict[int, np.ndarray] | None = None) -> DataFrame:
    """``id``, ``size``, ``template`` and ``pattern`` of the windows of ``texts`` (id, text)."""
    names = ["id", "size", "template", "pattern"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = list(_windows(part.column(1).cast(pa.binary()).fill_null(b"").to_pylist(), length, wanted))
                owner, *rest = zip(*found) if found else [()] * 4
                columns = [part.column(0).take(pa.array(owner, pa.int64())), *(pa.array(column, pa.int64()) for column in rest)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, size long, template long, pattern long").distinct()


def contaminated(
    df: DataFrame, benchmark: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Pairs of a document and a benchmark item that share a template window of
    ``length`` words: ``id_col``, ``item_col``, ``n_windows`` (different
    windows shared) and ``share`` (of the item's windows).

    An item with fewer words is searched for as a whole; one with fewer than
    five is found, with its own values, where it is a line or sentence of its
    own. An item without a word has nothing to find. Documents without a match,
    null and empty texts have no row, and repeated rows count once. All sizes
    are searched for in one read of the documents. The benchmark's window hashes
    go to every task, a million at a time, so a larger benchmark takes more
    passes and no more memory.
    """
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = saved(_search(benchmark.select(F.col(item_col).alias("id"), F.col(text_col).alias("text")), length), "benchmark-windows")
    named = items.join(items.groupBy("id").agg(F.count(F.lit(1)).alias("total")), "id").withColumnRenamed("id", "item")
    passes, found = max(1, -(-items.count() // PASS)), None
    for i in range(passes):
        hashes = items.where(F.pmod("template", F.lit(passes)) == i).select("size", "template").distinct().toArrow()
        size, template = (column.to_numpy() for column in hashes.columns)
        hits = _search(texts, length, {s: np.sort(template[size == s]).view(np.uint64) for s in np.unique(size).tolist()})
        found = hits if found is None else found.unionByName(hits)
    pairs = found.join(named, ["size", "template", "pattern"])
    matched = pairs.groupBy("id", "item").agg(F.count(F.lit(1)).alias("n_windows"), F.max("total").alias("total"))
    return matched.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_windows", (F.col("n_windows") / F.col("total")).alias("share"))


def without_benchmark(df: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The documents that share no template window with the benchmark, with
    all their columns. Rows with a null ``doc_id`` stay."""
    found = contaminated(df, benchmark, length).select("doc_id").distinct()
    return df.join(found, "doc_id", "left_anti").select(df.columns)
