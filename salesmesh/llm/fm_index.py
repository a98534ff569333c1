"""A compressed full-text index over number sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a value occurs before a position, one bit level at a time."""

    def __init__(self, values: np.ndarray, top: int):
        self.levels = []
        for bit in range(max(1, int(top).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(values) // 64 + 1, dtype=np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def place(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Where ``position`` ends up among the equal values; differences are counts."""
        for bit, words, before, zeros in self.levels:
            word = position >> 6
            low = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & low)
            position = np.where(value >> bit & 1, zeros + ones, position - ones)
        return position


class FMIndex:
    """Index of ``text`` (codes from 0) for patterns of up to ``depth`` codes.

    Suffixes need to be in order for their first ``depth`` codes only, so the
    Burrows-Wheeler transform takes a few sorts whatever the text.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        rank, known = text.astype(np.int64), 1
        while known < depth:
            step = min(known, depth - known)
            after = np.zeros(n, dtype=np.int64)
            after[: n - step] = rank[step:] + 1
            _, rank = np.unique(rank * (n + 2) + after, return_inverse=True)
            known += step
        order = np.argsort(rank, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.last = WaveletMatrix(text[order - 1].astype(np.int64), int(text.max()))
        codes = np.arange(len(self.first) - 1)
        self.origin = self.last.place(codes, np.zeros(len(codes), dtype=np.int64))

    def occurrences(self, patterns: np.ndarray, least: int = 1) -> np.ndarray:
        """How often each row of ``patterns`` occurs; a search ends once that is below ``least``."""
        counts = np.zeros(len(patterns), dtype=np.int64)
        alive, code = np.arange(len(patterns)), patterns[:, -1]
        low, high = self.first[code], self.first[code + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            keep = high - low >= least
            alive, low, high = alive[keep], low[keep], high[keep]
            code = patterns[alive, column]
            start = self.first[code] - self.origin[code]
            low, high = start + self.last.place(code, low), start + self.last.place(code, high)
        counts[alive] = high - low
        return counts
