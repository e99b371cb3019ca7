"""Edit similarity of two texts with bit-parallel columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _shared_start(a: Sequence, b: Sequence) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _apart(a: Sequence, b: Sequence) -> tuple[Sequence, Sequence]:
    """Both without their shared start and end, which need no edits."""
    start = _shared_start(a, b)
    a, b = a[start:], b[start:]
    end = _shared_start(a[::-1], b[::-1])
    return a[: len(a) - end], b[: len(b) - end]


def within_edits(a: Sequence, b: Sequence, most: int) -> bool:
    """Whether ``most`` insertions, deletions and replacements turn a into b.

    One integer holds a whole column of the distance table (Myers' method in
    Hyyrö's form), after the shared start and end are cut off."""
    if abs(len(a) - len(b)) > most:
        return False
    a, b = _apart(a, b)
    if not a or not b:
        return max(len(a), len(b)) <= most
    where: dict = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    more, less, score = full, 0, len(a)
    for left, x in zip(range(len(b) - 1, -1, -1), b):
        same = where.get(x, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | full & ~(across | more), more & across
        score += bool(up & top) - bool(down & top)
        if score - left > most:
            return False
        up, down = (up << 1 | 1) & full, down << 1 & full
        more, less = down | full & ~(same | less | up), (same | less) & up
    return score <= most


#: Words looked ahead for the next place where two texts agree again.
AHEAD = 6
_STEPS = [(x, total - x) for total in range(1, AHEAD + 1) for x in range(total + 1)]


def edits_by_words(a: list[str], b: list[str], most: int) -> int:
    """Edits of one way to turn a into b: words that differ are replaced up to
    the next place where both agree. The distance is never larger. Stops past
    ``most``."""
    i = j = edits = 0
    while i < len(a) and j < len(b) and edits <= most:
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            continue
        near, other = a[i : i + AHEAD + 1], b[j : j + AHEAD + 1]
        x = y = 1
        if not set(near).isdisjoint(other):
            x, y = next(((x, y) for x, y in _STEPS if x < len(near) and y < len(other) and near[x] == other[y]), (1, 1))
        edits += max(sum(map(len, near[:x])) + x, sum(map(len, other[:y])) + y)
        i, j = i + x, j + y
    return edits + max(sum(map(len, a[i:])) + len(a) - i, sum(map(len, b[j:])) + len(b) - j)


def similar(a: str, b: str, least: float) -> bool:
    """Whether 1 - edits / longer length is ``least`` or more, in characters.

    Replacing words is one way to edit, so few enough of its edits settle the
    matter without the distance table."""
    most = int((1 - least) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > most:
        return False
    return edits_by_words(a.split(" "), b.split(" "), most) <= most or within_edits(a, b, most)


#: Longest texts that are compared many at once, and the letters of one such step.
SHORT, TOGETHER = 2000, 100_000
#: Diagonals after which pairs that are too far apart are looked for.
CHECKED = 128


def similar_pairs(a: list[str], b: list[str], least: float) -> np.ndarray:
    """``similar`` of each pair (a[i], b[i])."""
    sizes = np.array([[len(x), len(y)] for x, y in zip(a, b)], dtype=np.int64).reshape(-1, 2)
    longest = sizes.max(axis=1)
    most = ((1 - least) * longest + 1e-9).astype(np.int64)
    found = np.abs(sizes[:, 0] - sizes[:, 1]) <= most
    for i in np.flatnonzero(found & (longest > SHORT)).tolist():
        found[i] = similar(a[i], b[i], least)
    rest = np.flatnonzero(found & (longest <= SHORT))
    settled = [edits_by_words(a[i].split(" "), b[i].split(" "), limit) <= limit for i, limit in zip(rest.tolist(), most[rest].tolist())]
    rest = rest[~np.array(settled, dtype=bool)]
    apart = {i: _apart(a[i], b[i]) for i in rest.tolist()}
    longest[rest] = [max(map(len, pair)) for pair in apart.values()]
    rest = rest[longest[rest] > most[rest]]
    rest = rest[np.argsort(longest[rest], kind="stable")]
    while len(rest):
        count = max(1, TOGETHER // (int(longest[rest[-1]]) + 1))
        rest, now = rest[:-count], rest[-count:]
        found[now] = _distances(*zip(*(apart[i] for i in now.tolist())), most[now]) <= most[now]
    return found


def _letters(texts: list[str], height: int) -> np.ndarray:
    """A column of code points for each text."""
    padded = "".join(t.ljust(height) for t in texts).encode("utf-32-le", "surrogatepass")
    return np.ascontiguousarray(np.frombuffer(padded, np.uint32).reshape(len(texts), height).T)


def _distances(a: Sequence[str], b: Sequence[str], limits: np.ndarray) -> np.ndarray:
    """Edit distance of each pair, right up to its limit; larger ones come out
    larger than that. The distance tables of all pairs are filled together,
    one diagonal after the other, no further than the largest limit from the
    middle. Pairs with only larger numbers on two diagonals are left out."""
    most = int(limits.max())
    m, n = (np.array([len(t) for t in x]) for x in (a, b))
    high, wide = int(m.max()), int(n.max())
    first, other = _letters(a, high), _letters(b, wide)[::-1].copy()
    if max(first.max(initial=0), other.max(initial=0)) < 256:
        first, other = first.astype(np.uint8), other.astype(np.uint8)
    far = np.int16(2 * SHORT + 1)
    before, last, now = (np.full((high + 2, len(a)), far) for _ in range(3))
    last[0] = 0
    found, pair = np.where(m + n == 0, 0, far), np.arange(len(a))
    ends = {d: np.flatnonzero(m + n == d) for d in set((m + n).tolist())}
    for d in range(1, high + wide + 1):
        low, top = max(1, d - wide, (d - most + 1) // 2), min(high, d - 1, (d + most) // 2)
        now[low - 1] = d if low == 1 and d <= most else far
        if low <= top:
            cells = now[low : top + 1]
            np.not_equal(first[low - 1 : top], other[wide - d + low : wide - d + top + 1], out=cells, casting="unsafe")
            cells += before[low - 1 : top]
            beside = np.minimum(last[low : top + 1], last[low - 1 : top])
            beside += 1
            np.minimum(cells, beside, out=cells)
        now[max(low, top + 1)] = d if d <= min(high, most) and top == d - 1 else far
        if d in ends:
            found[pair[ends[d]]] = now[m[ends[d]], ends[d]]
        before, last, now = last, now, before
        if d % CHECKED == 0:
            low, top = max(0, low - 2), top + 2
            near = (np.minimum(before[low:top], last[low:top]).min(axis=0) <= limits) & (m + n > d)
            if not near.any():
                break
            if near.mean() < 0.8:
                first, other, before, last, now = (np.ascontiguousarray(x[:, near]) for x in (first, other, before, last, now))
                m, n, limits, pair = m[near], n[near], limits[near], pair[near]
                ends = {total: np.flatnonzero(m + n == total) for total in set((m + n).tolist())}
    return found
