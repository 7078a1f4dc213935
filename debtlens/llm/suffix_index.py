"""A bidirectional FM-index over a set of distinct words, searched for many patterns at once.

The words are joined by delimiters into one ring of symbols. All its rotations,
sorted, form a list in which the occurrences of any pattern are an interval. The
index keeps that interval for the ring and for the reversed ring, so a pattern
can grow by a symbol at either end. Every operation works on arrays of patterns.
"""

from __future__ import annotations

import numpy as np

#: The symbol between words; letters are numbered from 1 on.
END = 0


def sorted_rotations(ring: np.ndarray) -> np.ndarray:
    """Where each rotation starts, in sorted order, by doubling the length that is compared.

    No two rotations may be equal.
    """
    n, length = len(ring), 1
    _, rank = np.unique(ring, return_inverse=True)
    while True:
        keys = rank.astype(np.int64) * n + np.roll(rank, -length)
        order = np.argsort(keys, kind="stable")
        fresh = np.diff(keys[order], prepend=-1) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh) - 1
        if fresh.all():
            return order
        length *= 2


class Symbols:
    """The symbols before each sorted rotation, as a wavelet matrix: how often each occurs before any place."""

    def __init__(self, ring: np.ndarray, rotations: np.ndarray, n_symbols: int) -> None:
        last = ring[rotations - 1]
        self.levels, order = [], last
        for bit in reversed(range(max(n_symbols - 1, 1).bit_length())):
            ones = (order >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)))
            order = np.concatenate([order[~ones], order[ones]])
        counts = np.bincount(last, minlength=n_symbols)
        starts = np.zeros(n_symbols, np.int64)
        present, first = np.unique(order, return_index=True)
        starts[present] = first
        self.shift = np.concatenate([[0], np.cumsum(counts)[:-1]]) - starts

    def before(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The intervals of patterns with ``symbol`` put before them, and how many occurrences have a smaller one."""
        smaller = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            ones, low_zeros, high_zeros = (symbol >> bit & 1).astype(bool), zeros[low], zeros[high]
            smaller += np.where(ones, high_zeros - low_zeros, 0)
            low = np.where(ones, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(ones, zeros[-1] + high - high_zeros, high_zeros)
        return low + self.shift[symbol], high + self.shift[symbol], smaller

    def all_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """The same for every symbol that occurs before a pattern: pattern number, symbol, low, high, smaller."""
        pattern, symbol, smaller = np.arange(len(low)), np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        for _, zeros in self.levels:
            low_zeros, high_zeros = zeros[low], zeros[high]
            low = np.concatenate([low_zeros, zeros[-1] + low - low_zeros])
            high = np.concatenate([high_zeros, zeros[-1] + high - high_zeros])
            smaller = np.concatenate([smaller, smaller + high_zeros - low_zeros])
            pattern, symbol = np.tile(pattern, 2), np.concatenate([symbol * 2, symbol * 2 + 1])
            some = high > low
            pattern, symbol, low, high, smaller = (a[some] for a in (pattern, symbol, low, high, smaller))
        return pattern, symbol, low + self.shift[symbol], high + self.shift[symbol], smaller


class WordIndex:
    """Finds the words of a set that differ from given ones by one inserted, deleted or replaced letter."""

    def __init__(self, words: list[str]) -> None:
        """``words`` are distinct and not empty."""
        self.alphabet = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32))
        ring, starts = self._ring(words)
        rotations, backwards = sorted_rotations(ring), ring[::-1].copy()
        # Symbols before a pattern of the ring, and those after it, which stand before it in the reversed ring.
        sides = ((ring, rotations), (backwards, sorted_rotations(backwards)))
        self.size, self.sides = len(ring), [Symbols(r, o, len(self.alphabet) + 2) for r, o in sides]
        # Rotations that start with a delimiter come first; each tells a word.
        self.word_at = np.searchsorted(starts, rotations[: len(words)])

    def _ring(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of the words, each after a delimiter, and where the words start; unknown letters share one symbol."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        place = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        ring, within = np.zeros(starts[-1], np.int64), np.ones(starts[-1], bool)
        within[starts[:-1]] = False
        ring[within] = np.where(self.alphabet[place] == letters, place, len(self.alphabet)) + 1
        return ring, starts[:-1]

    def near(self, words: list[str], split: np.ndarray, left: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, number of a word in the set) of words one edit apart that agree in one part.

        ``words`` are cut in two after ``split`` letters. With ``left`` the first
        part agrees and the second holds the edit, otherwise the other way round.
        The exact part is matched from the cut outwards up to the delimiter, then
        the other part with one error.
        """
        ring, starts = self._ring(words)
        exact, other, step = (0, 1, 1) if left else (1, 0, -1)  # step: from the cut into the part with the error
        cut, none = starts + 1 + split, np.zeros(len(words), np.int64)
        at = cut - 1 if left else cut
        # Pattern, place of its next symbol, interval on the side where it grows, start of the interval on the other side.
        state, done = [np.arange(len(words)), at, none, none + self.size, none], []
        while len(state[0]):
            state, ended = self._matched(ring, state, exact, -step)
            done.append(ended)
        pattern, _, low, high, mirror = (np.concatenate(a) for a in zip(*done, strict=True))
        at = (cut if left else cut - 1)[pattern]
        return self._with_one_error(ring, [pattern, at, mirror, mirror + high - low, low], other, step)

    def _matched(self, ring: np.ndarray, state: list[np.ndarray], side: int, step: int) -> tuple[list[np.ndarray], ...]:
        """Patterns grown by their next symbol, where that occurs: those that go on, and those that met a delimiter."""
        pattern, at, low, high, mirror = state
        symbol = ring[at % len(ring)]
        low, high, smaller = self.sides[side].before(low, high, symbol)
        state, some, ended = [pattern, at + step, low, high, mirror + smaller], high > low, symbol == END
        return [a[some & ~ended] for a in state], [a[some & ended] for a in state]

    def _with_one_error(
        self, ring: np.ndarray, state: list[np.ndarray], side: int, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow patterns to the next delimiter: those without an error branch at every symbol, others must match."""
        wrong, found = [np.zeros(0, np.int64)] * 5, []
        while len(state[0]) or len(wrong[0]):
            wrong, ended = self._matched(ring, wrong, side, step)
            found.append(ended)
            pattern, at, low, high, mirror = state
            wanted, following = ring[at % len(ring)], ring[(at + step) % len(ring)]
            # Of equal neighbours only the last is left out, so that no word is found twice.
            missing = [a[(wanted != END) & (wanted != following)] for a in (pattern, at + step, low, high, mirror)]
            of, symbol, low, high, smaller = self.sides[side].all_before(low, high)
            grown, wanted = [pattern[of], at[of], low, high, mirror[of] + smaller], wanted[of]
            same, letter = symbol == wanted, symbol != END
            added = [a[~same & letter] for a in grown]
            grown[1] = grown[1] + step
            replaced = [a[~same & letter & (wanted != END)] for a in grown]
            state = [a[same & letter] for a in grown]
            wrong = [np.concatenate(a) for a in zip(wrong, missing, added, replaced, strict=True)]
        pattern, _, low, _, mirror = (np.concatenate(a) for a in zip(*found, strict=True))
        return pattern, self.word_at[low if side == 0 else mirror]
