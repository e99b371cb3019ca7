"""Phrases whose words occur together far more often than apart.

Phrases of two and three words are counted level by level. A phrase can only be
frequent if its parts are, so each level's candidates are the frequent phrases of
the level before with one more frequent word behind them, where the texts have
them. The candidates become tries, which are broadcast, and every place of every
text walks through a trie at the same time; the states that accept are counted per
task, and the counts are summed.

A trie holds a limited number of candidates. Where there are more, they are divided
by their first word, and the texts, kept as word codes, are read once per trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import saved, slices
from orderlake.llm.trie import Trie
from orderlake.llm.words import BASE, find_words, mixed

BREAKS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"
#: Candidates in one trie; it takes about 60 bytes for each.
MOST = 500_000
#: Keys that a task holds before it counts them, and rows that it hands over at once.
HELD, ROWS = 750_000, 100_000
SLICE = 4_000_000
COUNTS = "head long, tail long, n long"
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BREAK = np.isin(np.arange(256), list(BREAKS))


def _words(part: pa.RecordBatch):
    """Words of a slice (lang, text), their keys, which tell languages apart, and their languages."""
    langs = part.column(0).to_pylist()
    words = find_words(part.column(1).cast(pa.binary()).to_pylist(), b" \t" + BREAKS)
    words.data = _LOWER[words.data]
    owner = words.owner()
    own = {name: xxhash.xxh3_64_intdigest(name.encode()) for name in set(langs)}
    salt = np.array([own[name] for name in langs], dtype=np.uint64)
    return words, mixed(words.hashes() * BASE + salt[owner]).view(np.int64), langs, owner


def _word_counts(texts: DataFrame) -> DataFrame:
    """``key``, ``lang``, ``word`` and ``n`` of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 1, SLICE)):
            words, keys, langs, owner = _words(part)
            distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
            data = words.data.tobytes()
            spelled = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            named = pa.array(langs, pa.string()).take(pa.array(owner[first]))
            yield pa.RecordBatch.from_arrays([pa.array(distinct), named, pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(n)], names=["key", "lang", "word", "n"])

    found = texts.mapInArrow(run, "key long, lang string, word string, n long")
    return found.groupBy("key").agg(F.min("lang").alias("lang"), F.min("word").alias("word"), F.sum("n").alias("n"))


def _coded(texts: DataFrame, vocabulary) -> DataFrame:
    """The texts as ``codes``: packed places of their words in the vocabulary, from
    1, with 0 for rare words and between pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for part in (p for batch in batches for p in slices(batch, 1, SLICE // 8)):
            words, keys, _, owner = _words(part)
            place = np.searchsorted(known, keys)
            place[place == len(known)] = 0
            codes = np.where(known[place] == keys, place + 1, 0) if len(known) else np.zeros(len(keys), np.int64)
            piece = np.searchsorted(np.flatnonzero(_BREAK[words.data]), words.starts)
            apart = np.r_[False, (np.diff(piece) > 0) | (np.diff(owner) > 0)] if len(keys) else np.empty(0, dtype=bool)
            line = np.zeros(len(keys) + int(apart.sum()), dtype=np.int32)
            line[np.arange(len(keys)) + np.cumsum(apart)] = codes
            yield pa.RecordBatch.from_arrays([pa.array([line.tobytes()], pa.binary())], names=["codes"])

    return texts.mapInArrow(run, "codes binary")


def _sums(head: np.ndarray, tail: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(n), ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(x[i : i + ROWS]) for x in (head, tail, n)], names=["head", "tail", "n"])


class _Tally:
    """Keys counted in rounds of bounded size."""

    def __init__(self):
        self.held, self.size = [np.empty(0, np.int64)], 0

    def add(self, keys: np.ndarray) -> bool:
        """Whether it is time to count."""
        self.held.append(keys)
        self.size += len(keys)
        return self.size > HELD

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(self.held)
        self.__init__()
        return np.unique(keys, return_counts=True)


def _codes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(codes.as_buffer(), dtype=np.int32) for codes in batch.column(0))


def _summed(found: DataFrame) -> DataFrame:
    """The tasks' sums added up. Each task has combined its own, so they move as they are."""
    return found.repartition("head", "tail").groupBy("head", "tail").agg(F.sum("n").alias("n"))


def _pair_counts(coded: DataFrame) -> DataFrame:
    """Every two frequent words that follow each other: ``head`` (their codes in one
    number), ``tail`` (0) and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for codes in (c for batch in batches for c in _codes_of(batch)):
            both = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
            if tally.add(codes[both].astype(np.int64) << 32 | codes[both + 1]):
                keys, n = tally.counted()
                yield from _sums(keys, np.zeros(len(keys), np.int64), n)
        keys, n = tally.counted()
        yield from _sums(keys, np.zeros(len(keys), np.int64), n)

    return _summed(coded.mapInArrow(run, COUNTS))


def _counted_by_trie(coded: DataFrame, trie, longer: bool) -> DataFrame:
    """How often each sequence of a trie occurs, and with ``longer`` also each one
    with a frequent word behind it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = trie.value
        total, behind = np.zeros(len(tree.phrases), np.int64), _Tally()

        def heads(number: np.ndarray) -> np.ndarray:
            return tree.phrases[number, 0].astype(np.int64) << 32 | tree.phrases[number, 1]

        for batch in batches:
            accepted = [np.empty(0, np.int32)]
            for codes in _codes_of(batch):
                at, number = tree.find(codes)
                accepted.append(number)
                after = np.r_[codes, 0][at + 2] if longer else np.zeros(len(at), np.int32)
                if behind.add((number.astype(np.int64) << 32 | after)[after > 0]):
                    keys, n = behind.counted()
                    yield from _sums(heads(keys >> 32), keys & 0xFFFFFFFF, n)
            total += np.bincount(np.concatenate(accepted), minlength=len(total))
        keys, n = behind.counted()
        yield from _sums(heads(keys >> 32), keys & 0xFFFFFFFF, n)
        seen = np.flatnonzero(total)
        yield from _sums(heads(seen), tree.phrases[seen, 2:].sum(axis=1, dtype=np.int64), total[seen])

    return _summed(coded.mapInArrow(run, COUNTS))


def _tries(candidates: DataFrame, words: int, most: int) -> Iterator[Trie]:
    """Tries of all candidates, divided by their first word so that each is small."""
    parts = -(-candidates.count() // most)
    part = F.floor(F.shiftright("head", 32) * parts / (words + 1))
    for i in range(parts):
        own = candidates.where(part == i).select("head", "tail").toArrow()
        head, tail = (own.column(c).to_numpy() for c in ("head", "tail"))
        order = np.lexsort((tail, head))
        codes = [head >> 32, head & 0xFFFFFFFF] + ([tail] if len(tail) and tail.any() else [])
        if len(order):
            yield Trie(np.stack(codes, axis=1)[order].astype(np.int32), words)


def frequent_phrases(coded: DataFrame, words: int, least: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Counts (head, tail, n) of all phrases of two and of three words that occur
    ``least`` times or more."""
    context = coded.sparkSession.sparkContext

    def summed(candidates: DataFrame, longer: bool) -> DataFrame:
        found = coded.sparkSession.createDataFrame([], COUNTS)
        for trie in _tries(candidates, words, most):
            sent = context.broadcast(trie)
            found = found.unionByName(saved(_counted_by_trie(coded, sent, longer).where(F.col("n") >= least), "phrase-counts"))
            sent.unpersist()
        return found

    pairs = saved(_pair_counts(coded).where(F.col("n") >= least), "word-pairs")
    counted = summed(pairs, longer=True)
    return counted.where("tail = 0"), summed(counted.where("tail > 0"), longer=False)


def _cut(k: int, left: str, right: str) -> Column:
    """Score of a phrase cut after its first ``k`` words, with the counts of both parts."""
    a, l, r = (f"cast({x} as decimal(18,0))" for x in ("a", left, right))
    score = F.expr(f"({a} * {a} * 1000000) div ({l} * {r})")
    return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(df: DataFrame, least: int = 10, top: int = 2000, text_col: str = "text", lang_col: str = "lang", most: int = MOST) -> DataFrame:
    """The strongest phrases of two and three words in every language: ``lang``,
    ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the parts
    it falls into), ``n`` (all words of the language) and ``score``.

    A-Z are lower-cased, and phrases never reach over a full stop, comma, colon,
    semicolon, exclamation or question mark or a line's end. A phrase occurs ``least``
    times or more. Its score is a million times a² / (l r), rounded down, for the cut
    where that is lowest. A phrase goes where a longer one holds it half the time or
    more. Ties are ordered by occurrences, then by the phrase's bytes.

    Null texts are empty, a null language is "und", repeated rows count again, and
    other columns are ignored. Texts without a frequent phrase give no rows. Words are
    told apart by 64-bit hashes. The words that occur ``least`` times are broadcast at
    8 bytes each, so ``least`` should grow with a very large corpus.
    """
    texts = df.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = saved(_word_counts(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    usual = words.where(F.col("n") >= least)
    known = np.sort(usual.select("key").toArrow().column("key").to_numpy())
    vocabulary = df.sparkSession.sparkContext.broadcast(known)
    coded = saved(_coded(texts, vocabulary), "coded-texts")
    pairs, triples = frequent_phrases(coded, len(known), least, most)

    named = saved(usual.select("lang", "word", "n", _code("key", vocabulary)), "frequent-words")
    one, two, three = (named.select(F.col("code").alias(f"c{i}"), F.col("word").alias(f"w{i}"), F.col("n").alias(f"n{i}"), *(["lang"] if i == 1 else [])) for i in (1, 2, 3))
    codes = [F.shiftright("head", 32).alias("c1"), F.col("head").bitwiseAND(0xFFFFFFFF).alias("c2")]
    pairs, triples = pairs.select("head", *codes, F.col("n").alias("a")), triples.select("head", *codes, F.col("tail").alias("c3"), F.col("n").alias("a"))
    behind = F.shiftleft("c2", 32).bitwiseOR(F.col("c3"))

    inside = triples.select(F.explode(F.array("head", behind)).alias("head"), "a").groupBy("head").agg(F.max("a").alias("longer"))
    of_two = pairs.join(inside, "head", "left").where("longer is null or 100 * longer < 50 * a").join(one, "c1").join(two, "c2")
    of_two = of_two.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", _cut(1, "n1", "n2").alias("cut"))
    first, last = pairs.select("head", F.col("a").alias("n12")), pairs.select(F.col("head").alias("rest"), F.col("a").alias("n23"))
    of_three = triples.withColumn("rest", behind).join(first, "head").join(last, "rest").join(one, "c1").join(two, "c2").join(three, "c3")
    cuts = F.array_min(F.array(_cut(1, "n1", "n23"), _cut(2, "n12", "n3")))
    of_three = of_three.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", cuts.alias("cut"))

    found = of_two.unionByName(of_three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # Each of many parts of a language finds its own first phrases, so that no task sorts a whole language.
    parts = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    best = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _code(key: str, vocabulary) -> Column:
    """Place of a word's key in the vocabulary, from 1."""

    @F.pandas_udf("long")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(vocabulary.value, keys.to_numpy()) + 1)

    return place(key).alias("code")
