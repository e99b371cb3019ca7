"""Main text of web pages: the contiguous region of the highest score.

Words score positive and tags negative, and one linear scan finds the best
contiguous region. The weights come from labelled pages, those that mark their
own content with a single ``article`` or ``main`` element: tags that occur
inside content cost little, tags that occur around it cost much. Parts that a
page declares to be something else (menus, forms, adverts, comments and so on)
never belong to the text, unless they are wrapped around the page's content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.frames import map_texts, slices

#: Labelled pages that the weights are learned from, chosen by a hash of their id.
SAMPLE = 1000
CONTENT = {"article", "main"}
#: Elements whose contents are not text at all.
RAW = "script|style|template|noscript|textarea|iframe|svg|title|object"
#: Elements that are never part of the main text.
OTHER = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "canvas", "audio", "video", "math"}
#: Words in class, id or role that mark an element as something else.
HINTS = (
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar sidenav menu nav navbar navigation "
    "breadcrumb breadcrumbs footer comment comments respond disqus discussion notice notices cookie cookies consent alert popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social related recommended recommendations widget pagination pager toolbar "
    "search contentinfo complementary masthead copyright disclaimer"
)
#: Those that say so also as an id within content, where most ids are places to link to.
HINTS_IN_IDS = "ad ads adv advert adverts advertisement banner breadcrumbs comments cookies disqus nav navbar newsletter pager pagination promo respond sidebar sponsored subscribe toolbar"
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Share of a page's words from which an element is a wrapper of the page.
WRAPPER = 2 / 3
#: Elements that run on within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Weight of a word, and the bounds of a tag's.
WORD, LEAST_TAG, MOST_TAG = 1.0, 0.0001, 60.0

_PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>?|[^<]+|<",
    re.S | re.I,
)
_ROLE = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true)|display\s*:\s*none", re.I)
_HINTS, _HINTS_IN_IDS = set(HINTS.split()), set(HINTS_IN_IDS.split())


def pieces(page: str) -> list[tuple[str, str, str]]:
    """Tag name (with / at its end tag; empty for text), attributes, text."""
    found = []
    for m in _PIECE.finditer(page):
        if m[3]:
            found.append((m[2] + m[3].lower(), m[4], ""))
        elif not m[0].startswith("<") or m[0] == "<":
            found.append(("", "", m[0]))
    return found


def _hinted(tag: str, attributes: str, inside: bool) -> bool:
    """Whether the attributes mark an element as something else than text.

    The ids of headings, sections and parts of the content repeat their
    titles, so only plain words count there, and none at a heading. Within a line, every
    word of a name must count: a "menu-item" may be mentioned in a sentence."""
    if not attributes or "=" not in attributes and "hidden" not in attributes:
        return False
    for name, *values in _ROLE.findall(attributes):
        title = name.lower() == "id" and (inside or tag == "section" or tag in HEADINGS)
        hints = (set() if tag in HEADINGS else _HINTS_IN_IDS) if title else _HINTS
        words = re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", "".join(values)).lower())
        if words and (all if tag in INLINE else any)(w in hints for w in words):
            return True
    return bool(_HIDDEN.search(attributes))


def left_out(found: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each piece lies in an element that is not part of the main
    text, and whether it lies in one that marks the content.

    An element around the longest ``article`` or ``main``, or around most of
    the page's words, is a wrapper and stays, whatever its name says."""
    open_at: dict[str, list[int]] = {}
    out, content = np.zeros(len(found) + 1, np.int32), np.zeros(len(found) + 1, np.int32)
    inside = 0
    skip: dict[int, bool] = {}
    skipped, marked = [], []
    for i, (tag, attributes, _) in enumerate(found):
        if not tag or tag in VOID:
            continue
        if tag[0] != "/":
            open_at.setdefault(tag, []).append(i)
            whole = tag in CONTENT or tag in ("body", "html")
            skip[i] = not whole and (tag in OTHER or tag == "header" and not inside or _hinted(tag, attributes, inside > 0))
            inside += tag in CONTENT
        elif open_at.get(tag[1:]):
            start = open_at[tag[1:]].pop()
            inside -= tag[1:] in CONTENT
            if skip[start]:
                skipped.append((start, i))
            elif tag[1:] in CONTENT:
                marked.append((start, i))
    if skipped:
        words = np.cumsum([0, *(len(text.split()) for _, _, text in found)])
        first, last = max(marked, key=lambda span: words[span[1]] - words[span[0]], default=(-1, -1))
        skipped = [(a, b) for a, b in skipped if not (a < first and last < b or words[b] - words[a] > WRAPPER * words[-1])]
    for marks, spans in ((out, skipped), (content, marked)):
        for a, b in spans:
            marks[a] += 1
            marks[b + 1] -= 1
    return np.cumsum(out[:-1]) > 0, np.cumsum(content[:-1]) > 0


def region(found: list[tuple[str, str, str]], weights: dict[str, float]) -> Iterator[tuple[str, str]]:
    """Tag and text of the pieces in the best-scoring region, in page order."""
    out, content = left_out(found)
    marked = content.any()
    total = best = low = 0.0
    low_at, span = 0, (0, 0)
    for i, (tag, _, text) in enumerate(found):
        if not out[i]:
            if tag:
                declared = content[i] and tag.strip("/") not in CONTENT
                total -= LEAST_TAG if declared else weights.get(tag, weights[""])
            elif content[i] or not marked:
                total += WORD * len(text.split())
        if total < low:
            low, low_at = total, i + 1
        if total - low > best:
            best, span = total - low, (low_at, i + 1)
    return ((tag, text) if not skipped else (tag or "br", "") for (tag, _, text), skipped in zip(found[slice(*span)], out[slice(*span)]))


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best region, one to a line."""
    blocks, block = [], []
    for tag, text in [*region(pieces(page), weights), ("p", "")]:
        if not tag:
            block.append(text)
        elif tag.strip("/") == "br":
            block.append(" ")
        elif tag.strip("/") not in INLINE:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
    return "\n".join(b for b in blocks if b)


#: Costs of tags that no labelled page has: little for those that structure
#: text, more for any other (under the empty name).
TEXT_TAGS = "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tr td th caption figure figcaption hr".split()
USUAL = {"": 2.0} | {end + tag: LEAST_TAG for end in ("", "/") for tag in [*TEXT_TAGS, *INLINE]}


def tag_weights(inside: Counter, around: Counter) -> dict[str, float]:
    """Cost of each tag from how often it occurs inside and around content."""
    total_in, total_around = sum(inside.values()) + 1, sum(around.values()) + 1
    weights = dict(USUAL)
    for tag in {*inside, *around}:
        odds = np.log((around[tag] + 0.5) / total_around) - np.log((inside[tag] + 0.5) / total_in)
        weights[tag] = float(np.clip(10 * odds, LEAST_TAG, MOST_TAG))
    return weights


def learn_weights(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Tag weights from at most ``sample`` pages with one content element."""
    labelled = pages.where(F.lower("html").rlike("<(article|main)\\b"))
    chosen = labelled.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch, 0):
                for page in part.column(0).to_pylist():
                    found = pieces(page)
                    if sum(tag in CONTENT for tag, _, _ in found) != 1:
                        continue
                    out, content = left_out(found)
                    # the element's own tags stand around the content
                    counts.update((tag, bool(c) and tag.strip("/") not in CONTENT) for (tag, _, _), o, c in zip(found, out, content) if tag and not o)
        rows = [(t, c, n) for (t, c), n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.string(), pa.bool_(), pa.int64()))], names=["tag", "inside", "n"])

    # the chosen ids are few by the bound above, so every task gets them
    counted = labelled.join(F.broadcast(chosen), "page_id", "left_semi").select("html").mapInArrow(run, "tag string, inside boolean, n long")
    inside, around = Counter(), Counter()
    for tag, within, n in counted.groupBy("tag", "inside").agg(F.sum("n")).collect():
        (inside if within else around)[tag] += n
    return tag_weights(inside, around)


def extract_main_text(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds. Null and empty pages, and
    pages without main text, have an empty text. Repeated rows and null ids
    give a row each; other columns are ignored.
    """
    weights = learn_weights(pages, sample)
    rows = pages.select(F.struct("page_id", "url").alias("page"), "html")
    added = T.StructType([T.StructField("text", T.StringType())])
    texts = map_texts(rows, "page", "html", added, lambda: lambda found: [[main_text(p, weights) for p in found]])
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
