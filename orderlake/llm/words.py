"""Words of many texts at once, as arrays: where they lie and their hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The white space that separates words: space and the characters 9 to 13.
WHITE = bytes([9, 10, 11, 12, 13, 32])
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
CHUNK = 1 << 18
_POWERS = np.concatenate([[np.uint64(1)], np.full(CHUNK - 1, BASE)]).cumprod(dtype=np.uint64)
_INVERSES = np.concatenate([[np.uint64(1)], np.full(CHUNK - 1, INVERSE)]).cumprod(dtype=np.uint64)


@dataclass
class Words:
    """Words of several texts in one buffer. The words of text i are those
    from ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same wherever the word
        lies: a polynomial over prefix sums, then mixed. ``data`` may give
        other bytes for the same places, such as lower-cased ones."""
        data = self.data if data is None else data
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            low = self.starts[at]
            stop = max(at + 1, int(np.searchsorted(self.ends, low + CHUNK, "left")))
            out[at:stop] = self._hash(data, at, stop)
            at = stop
        return mixed(out)

    def _hash(self, data: np.ndarray, at: int, stop: int) -> np.ndarray:
        low, high = int(self.starts[at]), int(self.ends[stop - 1])
        if high - low >= CHUNK:  # one very long word
            value = np.uint64(0)
            for a in range(low, high, CHUNK):
                part = data[a : min(high, a + CHUNK)].astype(np.uint64) + np.uint64(1)
                value = mixed(np.array([value]))[0] + (part * _POWERS[: len(part)]).sum(dtype=np.uint64)
            return np.array([value])
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * _POWERS[: high - low], out=sums[1:])
        a, b = self.starts[at:stop] - low, self.ends[at:stop] - low
        return (sums[b] - sums[a]) * _INVERSES[a]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def find_words(texts: list[bytes], white: bytes = WHITE) -> Words:
    """Runs of bytes other than ``white`` in each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    blank = np.zeros(256, dtype=bool)
    blank[list(white)] = True
    gap = blank[data]
    turns = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, np.searchsorted(starts, begins))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * BASE + hashes[i : i + count]
    return mixed(total)
