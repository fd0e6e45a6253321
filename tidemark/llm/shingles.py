"""Hashes of words and word shingles, computed over whole texts without a loop per word.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. The 64-bit hashes are the same in every process.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)


def _powers_to(count: int) -> np.ndarray:
    """Powers of an odd base modulo 2^64; the table grows to the longest word met."""
    global _powers
    if len(_powers) < count:
        table = np.full(max(64, 2 * count), _BASE, np.uint64)
        table[0] = 1
        _powers = np.multiply.accumulate(table)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str, fold_ascii: bool = False) -> np.ndarray:
    """One hash for each word, in order; ``fold_ascii`` treats A-Z as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    if fold_ascii:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(letters * _powers_to(int(lengths.max()))[places], firsts))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; fewer words make one run, no words none."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * _NEXT_WORD + words[k : k + count]
    return mix(total + np.uint64(width))


def shingle_set(text: str, width: int = 5, fold_ascii: bool = True) -> np.ndarray:
    """The distinct shingles of a text, as ascending hashes."""
    return np.unique(window_hashes(word_hashes(text, fold_ascii), width))
