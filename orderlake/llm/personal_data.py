"""Personal data in texts, plain or disguised, with its place in the source.

Plain identifiers are found by fixed patterns. For disguised ones, small
rewriting steps (transducers) turn look-alike characters, spelled digits and
written-out "at" and "dot" into the characters they stand for. Each step keeps
for every character the source span that it came from, so an identifier found
in the rewritten text is reported at its place in the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.frames import map_texts

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Cyrillic and Greek letters and the Latin ones they look like.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХУІЈЅαοινκρυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTXYIJSaoivkpuxABEZHIKMNOPTYX"))
DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
INVISIBLE = "­​‌‍⁠﻿"

_SPELLED = "|".join(DIGITS)
_TWO_DIGITS = re.compile(rf"\b(?:{_SPELLED})[\s.-]+(?:{_SPELLED}|[0-9])\b", re.I)
_DIGIT_WORD = re.compile(rf"\b(?:{_SPELLED})\b", re.I)
_PLUS = re.compile(r"\bplus\s+(?=[0-9])", re.I)
_AT_IN_BRACKETS = re.compile(r"\s?[(\[{<]\s?(?:at|@)\s?[)\]}>]\s?", re.I)
_DOT_IN_BRACKETS = re.compile(r"\s?[(\[{<]\s?(?:dot|\.)\s?[)\]}>]\s?", re.I)
_AT_WORD = re.compile(r"(?<=[A-Za-z0-9])\sat\s(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\sdot\s[A-Za-z0-9])", re.I)
#: " at " before a plain host, and the same behind a local part that no usual
#: word looks like: with a letter, and a dot, digit or underscore.
_AT_HOST = re.compile(r"\sat\s(?=(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}\b)", re.I)
_AT_AFTER_LOCAL = re.compile(rf"(?<![{LOCAL}])(?=[0-9._%+-]*[A-Za-z])(?=[A-Za-z%+-]*[0-9._])[{LOCAL}]*[A-Za-z0-9]({_AT_HOST.pattern})", re.I)
_DOT_WORD = re.compile(r"(?<=[A-Za-z0-9])\sdot\s(?=[A-Za-z0-9])", re.I)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start, low = at, max(done, at - 64)
        while True:  # the local part may be of any length
            start = low + len(text[low:start].rstrip(LOCAL))
            if start > low or low == done:
                break
            low = max(done, low - 4 * (at - low))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of every plain identifier."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if not re.search("[0-9]", text):
        return found
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


class Traced:
    """A text being rewritten, with the source span of every character."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def characters(self, fold: dict[str, str]) -> None:
        """Replace single characters, or drop those that map to nothing."""
        stay = np.array([fold.get(c, c) != "" for c in self.text], dtype=bool)
        self.text = "".join(fold.get(c, c) for c in self.text)
        self.starts, self.ends = self.starts[stay], self.ends[stay]

    def replace(self, pattern: re.Pattern, by: Callable[[str], str]) -> None:
        """Replace every match, or its group if the pattern has one, by one
        character that stands for all of it."""
        text, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b = m.span(pattern.groups)
            text += [self.text[done:a], by(m[pattern.groups])]
            starts += [self.starts[done:a], self.starts[a : a + 1]]
            ends += [self.ends[done:a], self.ends[b - 1 : b]]
            done = b
        if done:
            self.text = "".join([*text, self.text[done:]])
            self.starts = np.concatenate([*starts, self.starts[done:]])
            self.ends = np.concatenate([*ends, self.ends[done:]])


def folded(characters: set[str]) -> dict[str, str]:
    """What the disguised ones among the characters stand for."""
    fold = {}
    for c in characters:
        if c in INVISIBLE:
            fold[c] = ""
        elif c in LOOK_ALIKES:
            fold[c] = LOOK_ALIKES[c]
        elif "！" <= c <= "～" or "\U0001d400" <= c <= "\U0001d7ff" or c in "﹒﹫․":
            fold[c] = unicodedata.normalize("NFKC", c)
        elif c > "\x7f" and (value := unicodedata.decimal(c, None)) is not None:
            fold[c] = str(value)
    return {c: f for c, f in fold.items() if len(f) < 2 and f.isascii()}


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Like ``plain_spans``, for identifiers that only rewriting brings out."""
    fold = {} if text.isascii() else folded(set(text))
    low = text.lower()
    dots = " dot " in low or any(b + w in low for b in "([{<" for w in ("at", "dot", "@", ".", " at", " dot"))
    dots = dots or _AT_HOST.search(text) is not None
    spelled = any(w in low for w in DIGITS) and _TWO_DIGITS.search(text) is not None
    if not (fold or dots or spelled):
        return []
    traced = Traced(text)
    if fold:
        traced.characters(fold)
    traced.replace(_AT_IN_BRACKETS, lambda _: "@")
    traced.replace(_DOT_IN_BRACKETS, lambda _: ".")
    traced.replace(_AT_WORD, lambda _: "@")
    traced.replace(_DOT_WORD, lambda _: ".")
    traced.replace(_AT_AFTER_LOCAL, lambda _: "@")
    if _TWO_DIGITS.search(traced.text):
        traced.replace(_DIGIT_WORD, lambda word: DIGITS[word.lower()])
        traced.replace(_PLUS, lambda _: "+")
    if traced.text == text:
        return []
    return [(int(traced.starts[a]), kind, int(traced.ends[b - 1])) for a, kind, b in plain_spans(traced.text)]


def spans(text: str) -> list[dict]:
    """All identifiers by start, then kind. A disguised one that overlaps a
    plain one of its kind is left out, unless it holds all of it and more."""
    plain = plain_spans(text)
    found = [(a, kind, b, True) for a, kind, b in plain]
    # those of one kind don't overlap, so both their starts and their ends ascend
    starts, ends = ([[span[i] for span in plain if span[1] == kind] for kind in range(len(KINDS))] for i in (0, 2))
    for a, kind, b in disguised_spans(text):
        touched = slice(bisect_right(ends[kind], a), bisect_left(starts[kind], b))
        if all(a <= x and y <= b and y - x < b - a for x, y in zip(starts[kind][touched], ends[kind][touched])):
            found.append((a, kind, b, False))
    return [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, k, b, p in sorted(found)]


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` of every row's whole text: an array of kind
    (email, ip, card or phone), start, end (characters, end exclusive) and
    whether the identifier stands there plainly.

    Null and empty texts have none; repeated rows and null ids give a row
    each; other columns are ignored.
    """
    span = T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()).add("plain", T.BooleanType())
    added = T.StructType([T.StructField("spans", T.ArrayType(span))])
    return map_texts(df, id_col, text_col, added, lambda: lambda texts: [[spans(t) for t in texts]])


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def personal_data_report(df: DataFrame) -> DataFrame:
    """Per document the number of identifiers of each kind, a digest of the
    plain ones and the list of all."""
    found = find_personal_data(df)
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    plain = F.sha2(listed(F.filter("spans", lambda s: s["plain"])), 256).alias("base_sha256")
    return found.select("doc_id", *counts, plain, listed(F.col("spans")).alias("spans"))
