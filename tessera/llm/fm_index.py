"""An FM-index over sequences of word numbers: finds phrases without scanning the text."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Index of ``text``, an array of word numbers from 1 in which 0 separates sequences.

    Separators count as different, ordered by place, so every suffix is distinct and sorting by
    doubled prefixes ends after log2 of the longest sequence.
    """

    def __init__(self, text: np.ndarray, every: int = 8):
        text = np.concatenate([text, [0]]).astype(np.int64)
        n = len(text)
        breaks = np.flatnonzero(text == 0)
        rank = text + len(breaks)
        rank[breaks] = np.arange(len(breaks))
        step = 1
        while True:
            after = np.concatenate([rank[step:], np.zeros(min(step, n), np.int64)])[:n]
            key = rank * (rank.max() + 1) + after
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1:
                break
            step *= 2
        self.last = text[order - 1]
        counts = np.bincount(text)
        self.start = np.concatenate([[0], np.cumsum(counts)])
        # Positions are kept for every eighth place and for the first word of each sequence.
        kept = (order % every == 0) | (self.last == 0)
        self.sampled = np.where(kept, order, -1)
        self.levels = []
        rest = self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (rest >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, n - int(before[-1])))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    def rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each word occurs in the transformed text before ``at``, through the wavelet tree."""
        first = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = ((word >> bit) & 1).astype(bool)
            first = np.where(up, zeros + ones[first], first - ones[first])
            at = np.where(up, zeros + ones[at], at - ones[at])
        return at - first

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (phrase number, position) for every place where a row of ``phrases`` occurs."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            word = column[alive].astype(np.int64)
            known = word < len(self.start) - 1
            alive, word = alive[known], word[known]
            low[alive] = self.start[word] + self.rank(word, low[alive])
            high[alive] = self.start[word] + self.rank(word, high[alive])
            alive = alive[low[alive] < high[alive]]
        count = (high - low)[alive]
        phrase = np.repeat(alive, count)
        row = np.repeat(low[alive], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place, steps = np.full(len(row), -1), 0
        open_ = np.arange(len(row))
        while len(open_):
            here = self.sampled[row[open_]]
            done = here >= 0
            place[open_[done]] = here[done] + steps
            open_ = open_[~done]
            word = self.last[row[open_]]
            row[open_] = self.start[word] + self.rank(word, row[open_])
            steps += 1
        return phrase, place
