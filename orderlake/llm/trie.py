"""A trie of number sequences in two arrays, walked from many places at once."""

from __future__ import annotations

import numpy as np

#: Bits of a symbol. A state has at most 64 children, so one machine word says
#: which places around a base they need.
BITS = 6


class Trie:
    """Double-array trie over sequences of word codes (from 1), all of one length.

    The child of state s by symbol c is ``base[s] + c``, if ``check`` of that place
    is s. A code is a few symbols. The base of a last state is the sequence's
    number, its row in ``phrases``, which are sorted and distinct.
    """

    def __init__(self, phrases: np.ndarray, largest: int):
        self.phrases = phrases
        steps = max(1, -(-int(largest).bit_length() // BITS))
        self.shifts = [BITS * i for i in reversed(range(steps))]
        symbols = np.stack([phrases[:, w] >> s & 63 for w in range(phrases.shape[1]) for s in self.shifts], axis=1).astype(np.int64)
        begins = np.ones(symbols.shape, dtype=bool)
        begins[1:] = np.logical_or.accumulate(symbols[1:] != symbols[:-1], axis=1)
        used = np.zeros(int(1.5 * begins.sum()) + 256, dtype=bool)
        used[0] = True
        self.base, self.check = np.zeros(0, np.int32), np.zeros(0, np.int32)
        state = np.zeros(len(phrases), np.int64)
        for own, new in zip(symbols.T, begins.T):
            child = np.flatnonzero(new)
            parent = state[child]
            first = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]])
            bases, used = _placed(used, own[child], first)
            more = len(used) - len(self.base)
            self.base, self.check = np.r_[self.base, np.zeros(more, np.int32)], np.r_[self.check, np.full(more, -1, np.int32)]
            slots = np.repeat(bases, np.diff(np.r_[first, len(child)])) + own[child]
            self.base[parent[first]], self.check[slots] = bases, parent
            state = slots[np.cumsum(new) - 1]
        self.base[state] = np.arange(len(phrases))

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where sequences of the trie start in ``codes``, and their numbers. All
        places advance together, a symbol at a time, and those without a next
        state drop out."""
        length = self.phrases.shape[1]
        at = np.flatnonzero(codes[: max(0, len(codes) - length + 1)])
        state = np.zeros(len(at), np.int32)
        for word in range(length):
            for shift in self.shifts:
                after = self.base[state] + (codes[at + word] >> shift & 63)
                alive = self.check[after] == state
                at, state = at[alive], after[alive]
        return at, self.base[state]


def _placed(used: np.ndarray, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A base for each state, so that all its children get places of their own, and
    the places in use after that. The children of state i begin at ``first[i]``."""
    sizes = np.diff(np.r_[first, len(symbols)])
    needs = np.bitwise_or.reduceat(np.uint64(1) << symbols.astype(np.uint64), first)
    bases = np.zeros(len(first), np.int64)
    draw = np.random.default_rng(7)
    waiting = np.argsort(-sizes, kind="stable")
    waiting, single = waiting[sizes[waiting] > 1], waiting[sizes[waiting] == 1]
    while len(waiting):
        bits = np.packbits(used, bitorder="little")
        taken = np.r_[bits, np.zeros(16 - len(bits) % 8, np.uint8)].view(np.uint64)
        some = waiting[: 1 << 15]
        at = draw.integers(0, len(used) - 64, (len(some), 64))
        low = (at & 63).astype(np.uint64)
        around = taken[at >> 6] >> low | taken[(at >> 6) + 1] << np.uint64(1) << (np.uint64(63) - low)
        fits = around & needs[some, None] == 0
        pick = fits.argmax(axis=1)
        good = np.flatnonzero(fits[np.arange(len(some)), pick])
        chosen, base = some[good], at[good, pick[good]]
        many = sizes[chosen]
        edges = np.cumsum(many) - many
        slots = np.repeat(base, many) + symbols[np.repeat(first[chosen] - edges, many) + np.arange(many.sum())]
        alone = np.zeros(len(slots), dtype=bool)
        alone[np.unique(slots, return_index=True)[1]] = True
        kept = np.logical_and.reduceat(alone, edges) if len(edges) else np.empty(0, dtype=bool)
        bases[chosen[kept]] = base[kept]
        used[slots[np.repeat(kept, many)]] = True
        waiting = np.r_[some[~np.isin(some, chosen[kept])], waiting[len(some) :]]
        if 4 * kept.sum() < len(some):  # crowded: go on with more room
            used = np.r_[used, np.zeros(len(used) // 4 + 4096, dtype=bool)]
    used = np.r_[used, np.zeros(max(0, len(single) + int(used.sum()) + 64 - len(used)), dtype=bool)]
    free = np.flatnonzero(~used[64:])[: len(single)] + 64
    used[free] = True
    bases[single] = free - symbols[first[single]]
    return bases, used
