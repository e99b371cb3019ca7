"""Token counts of whole texts by a tokenizer of the tokenizers library.

The library works slowly through huge texts and often meets the same words.
So each batch is laid out as one long text of the runs (text between white
space) that are new to the worker, and that text is encoded in overlapping
chunks with offsets. Two neighbouring chunks are spliced at a boundary that is
proven stable: white space lies before it, which no token spans, and both
encodings start a token there. Where an overlap holds no such boundary it is
widened until it does, or until the chunk holds the rest of the text.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderlake.llm.frames import map_texts, split_runs

CHUNK, OVERLAP = 20_000, 100
#: Runs of text whose token counts a worker remembers.
REMEMBERED = 600_000


def token_starts(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """Offset at which each token of ``text`` starts, encoded chunk by chunk."""

    def encoded(a: int, b: int) -> np.ndarray:
        offsets = tokenizer.encode(text[a:b], add_special_tokens=False).offsets
        return np.fromiter((x for x, _ in offsets), np.int64, len(offsets)) + a

    done, start, stop = [], 0, min(chunk, len(text))
    left = encoded(start, stop)
    while stop < len(text):
        width = overlap
        while True:
            at = max(start, stop - width)
            white = np.array([c.isspace() for c in text[at:stop]], dtype=bool)
            stable = at + 1 + np.flatnonzero(white[:-1] & ~white[1:])
            stable = np.intersect1d(stable, left[np.searchsorted(left, at) :])
            if stable.size or at == start:
                break
            width *= 2
        if stable.size:
            ahead = min(len(text), stop + chunk)
            right = encoded(at, ahead)
            stable = np.intersect1d(stable, right[: np.searchsorted(right, stop)])
        if not stable.size:
            stop = min(len(text), stop + max(chunk, stop - start))
            left = encoded(start, stop)
            continue
        cut = int(stable[-1])
        done.append(left[: np.searchsorted(left, cut)])
        start, stop, left = cut, ahead, right[np.searchsorted(right, cut) :]
    return np.concatenate([*done, left])


class Counter:
    """Counts tokens, remembering the counts of runs seen before."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        apart = [len(self.tokenizer.encode(t, add_special_tokens=False).ids) for t in ("low, lower", "low,", "lower")]
        if apart[0] != apart[1] + apart[2] or self.tokenizer.encode(" ", add_special_tokens=False).ids:
            raise ValueError("this tokenizer makes tokens of white space, so white space is no stable boundary")
        self.runs: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        split = [split_runs(text) for text in texts]
        present = set().union(*split)
        fresh = [run for run in present if run not in self.runs]
        if len(self.runs) + len(fresh) > REMEMBERED:
            self.runs = {run: self.runs[run] for run in present if run in self.runs}
        if fresh:
            begins = np.cumsum([0, *(len(run) + 1 for run in fresh)])
            starts = token_starts(self.tokenizer, " ".join(fresh))
            self.runs.update(zip(fresh, np.diff(np.searchsorted(starts, begins)).tolist()))
        return [sum(map(self.runs.__getitem__, runs)) for runs in split]


_loaded: dict[int, Counter] = {}


def count_tokens(df: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``n_tokens`` (bigint) of every row's whole text.

    ``vocabulary`` is the path of a tokenizer file whose tokens never hold
    white space, by default ``word_bpe_49k.json`` in the folder named by
    TOKENIZER_DIR. Begin and end tokens are not added; special tokens inside a
    text count as the library treats them. Null and empty texts have 0 tokens;
    repeated rows and null ids give a row each; other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        spec = f.read()
    shared, key = df.sparkSession.sparkContext.broadcast(spec), hash(spec)

    def start():
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = Counter(shared.value)
        return lambda texts: [_loaded[key].count(texts)]

    return map_texts(df, id_col, text_col, T.StructType([T.StructField("n_tokens", T.LongType())]), start)


def token_report(df: DataFrame, limit: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Per document its size in bytes, its tokens, and whether they exceed ``limit``."""
    sized = df.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")).alias("doc"), "text")
    counted = count_tokens(sized, vocabulary, "doc")
    return counted.select("doc.doc_id", "doc.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
