"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

A word starts as one symbol per byte. The leaves of its tree hold the merge
rank of every adjacent pair, so the root is the leftmost pair of the lowest
rank; merging it changes three leaves, each renewed in logarithmic time, until
no pair can merge. The trees of all new words of a batch are kept side by side
in arrays and merged together, grouped by length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderlake.llm.frames import map_texts, split_runs

NONE = np.iinfo(np.int64).max
#: Runs of text whose tokens a worker remembers.
REMEMBERED = 120_000
#: Below this character every Unicode version agrees on case and letters.
PLAIN = "ɐ"


class WordBpe:
    """A BPE vocabulary with word ends, read from the JSON text of its file.

    The file's own normaliser and split pattern decide what a word is; white
    space only separates words. Special tokens inside a text are recognised as
    the tokenizers library does by default.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.library = Tokenizer.from_str(spec)
        self.tokens = {i: t for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.mark = os.path.commonprefix(list(self.special))
        self.find_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern).findall
        letters = byte_letters()
        self.byte_id = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last_id = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.runs: dict[str, bytes] = {}

    def words(self, run: str) -> list[str]:
        """The words of a run without white space and without special tokens."""
        if run.isascii() or max(run) < PLAIN:
            return self.find_words(run.lower())
        run = self.library.normalizer.normalize_str(run)
        return [run[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(run)]

    def parts(self, run: str) -> list[str | int]:
        """Words, and the ids of special tokens, in order."""
        if self.find_special is None or self.mark not in run:
            return self.words(run)
        found, at = [], 0
        for m in self.find_special.finditer(run):
            found += [*(self.words(run[at : m.start()]) if m.start() > at else ()), self.special[m[0]]]
            at = m.end()
        return found + (self.words(run[at:]) if at < len(run) else [])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, NONE where they do not merge."""
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the words in the rows of ``symbols`` (-1 behind a word's end;
        the width is a power of two plus one spare column) until no pair is
        left. Merged-away symbols become -1."""
        count, width = symbols.shape[0], symbols.shape[1] - 1
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = after - 2
        tree = np.full((count, 2 * width), NONE)

        def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == NONE, NONE, np.where(rank == NONE, 0, rank) * width + at)

        tree[:, width:] = leaf(self.rank(symbols[:, :-1], symbols[:, 1:]), np.arange(width))
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != NONE)
        while rows.size:
            rank, at = np.divmod(tree[rows, 1], width)
            gone, prior = after[rows, at], before[rows, at]
            following = after[rows, gone]
            symbols[rows, at], symbols[rows, gone] = self.merged[rank], -1
            after[rows, at], before[rows, following] = following, at
            now = symbols[rows, at]
            first = leaf(self.rank(np.where(prior < 0, -1, symbols[rows, prior]), now), prior)
            changes = ((gone, NONE), (at, leaf(self.rank(now, symbols[rows, following]), at)), (np.where(prior < 0, gone, prior), first))
            for place, value in changes:
                tree[rows, width + place] = value
            for place, _ in changes:
                node = (width + place) // 2
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node //= 2
            rows = rows[tree[rows, 1] != NONE]
        return symbols

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct word, as little-endian 32-bit integers."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            by_width.setdefault(1 << max(1, (len(raw) - 1).bit_length()), []).append((word, raw))
        done: dict[str, bytes] = {}
        for width, group in by_width.items():
            step = max(1, 400_000 // width)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                length = np.array([len(raw) for _, raw in part])
                inside = np.arange(width + 1) < length[:, None]
                codes = np.frombuffer(b"".join(raw for _, raw in part), dtype=np.uint8)
                symbols = np.full((len(part), width + 1), -1)
                symbols[inside] = self.byte_id[codes]
                ends = np.cumsum(length) - 1
                symbols[np.arange(len(part)), length - 1] = self.last_id[codes[ends]]
                symbols = self.merge(symbols)
                kept = symbols >= 0
                ids = symbols[kept].astype("<u4").tobytes()
                stops = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
                done.update(zip((word for word, _ in part), (ids[a:b] for a, b in zip([0, *stops], stops))))
        return done

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each whole text, as little-endian 32-bit integers."""
        split = [split_runs(text) for text in texts]
        present = set().union(*split)
        fresh = {run: self.parts(run) for run in present if run not in self.runs}
        if len(self.runs) + len(fresh) > REMEMBERED:
            self.runs = {run: self.runs[run] for run in present if run in self.runs}
        words = self.encode_words({p for parts in fresh.values() for p in parts if isinstance(p, str)})
        for run, parts in fresh.items():
            self.runs[run] = b"".join(words[p] if isinstance(p, str) else p.to_bytes(4, "little") for p in parts)
        return [b"".join(map(self.runs.__getitem__, runs)) for runs in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids joined by spaces, which is what the library
        gives for a vocabulary without a decoder; special tokens are kept."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


_loaded: dict[int, WordBpe] = {}


def encode_texts(
    df: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", decoded: bool = True
) -> DataFrame:
    """``id_col``, ``token_ids`` (binary: little-endian unsigned 32-bit) and,
    if asked for, ``decoded`` (the text that the ids decode to) of every row.

    ``vocabulary`` is the path of the vocabulary's JSON file, by default
    ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR. Null and empty
    texts have no tokens and decode to an empty text; texts of any length are
    encoded whole; repeated rows and null ids give a row each; columns other
    than the two named are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        spec = f.read()
    shared, key = df.sparkSession.sparkContext.broadcast(spec), hash(spec)
    added = T.StructType([T.StructField("token_ids", T.BinaryType())])
    if decoded:
        added = added.add("decoded", T.StringType())

    def start():
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = WordBpe(shared.value)
        bpe = _loaded[key]

        def work(texts: list[str]) -> list[list]:
            ids = bpe.encode(texts)
            return [ids, [bpe.decode(i) for i in ids]] if decoded else [ids]

        return work

    return map_texts(df, id_col, text_col, added, start)
