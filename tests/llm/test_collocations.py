"""Phrase mining against plain counting. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlake.llm.collocations import collocations
from orderlake.llm.trie import Trie

SCHEMA = "lang string, text string, n long"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def counted(rows, least, top):
    found = {}
    for lang, text, _ in rows:
        count = found.setdefault(lang or "und", [Counter() for _ in range(4)])
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                count[k].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, count in found.items():
        f = {**count[1], **count[2], **count[3]}
        usual = {p: a for k in (2, 3) for p, a in count[k].items() if a >= least}
        scored = []
        for p, a in usual.items():
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in usual.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top]):
            result.append((lang, i + 1, phrase.decode(), -a, left, right, sum(count[1].values()), -score))
    return sorted(result)


def made_up(seed, texts=300):
    draw = random.Random(seed)
    words = ["the", "The", "new", "york", "times", "of", "São", "Paulo", "x", "É", "in", "über", *(f"w{i}" for i in range(60))]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "?", " ! ", "\x0b", "\xa0", "\x1f"]
    fixed = ["new york times", "São Paulo", "the x of the x of"]

    def text():
        parts = [draw.choice(fixed) if draw.random() < 0.15 else words[min(int(draw.expovariate(0.1)), len(words) - 1)] for _ in range(draw.randrange(80))]
        return "".join(p + draw.choice(marks) for p in parts)

    return [(draw.choice(["en", "en", "de", None, "und"]), text(), 0) for _ in range(texts)] + [("en", None, 0), ("zz", "", 0), ("fr", "a b " * 30_000, 0)]


@pytest.mark.parametrize("seed, most, top", [(1, 1_000_000, 2000), (2, 40, 25)])
def test_phrases_equal_plain_counting(spark, seed, most, top):
    rows = made_up(seed)
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least=10, top=top, most=most)
    assert sorted(map(tuple, got.collect())) == counted(rows, 10, top)


def test_nothing_frequent_and_an_empty_table(spark):
    assert collocations(spark.createDataFrame([("en", "a b c", 1)], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("largest, length, many", [(1, 2, 1), (70, 2, 3000), (5000, 3, 20_000), (300_000, 2, 30_000)])
def test_trie_finds_every_sequence(largest, length, many):
    draw = np.random.default_rng(3)
    phrases = np.unique((1 + largest * draw.random((many, length)) ** 3).astype(np.int32), axis=0)
    codes = np.where(draw.random(50_000) < 0.1, 0, 1 + largest * draw.random(50_000) ** 3).astype(np.int32)
    codes[: phrases.size] = phrases.ravel()[: len(codes)]
    at, number = Trie(phrases, largest).find(codes)
    known = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    listed = codes.tolist()
    expected = [(i, known[w]) for i in range(len(listed) - length + 1) if (w := tuple(listed[i : i + length])) in known]
    assert list(zip(at.tolist(), number.tolist())) == expected
