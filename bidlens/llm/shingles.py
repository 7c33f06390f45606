"""Hashes of words and of word n-grams, vectorised over the bytes of a text.

A word is a run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``).  Hashes are 64-bit and equal on every machine.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRAM = np.uint64(0xD6E8FEB86659FD93)
_CHUNK = 1 << 20
_powers = np.cumprod(np.full(64, _STEP, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.full(2 * n, _STEP, np.uint64))
    return _powers


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte of every word."""
    b = np.frombuffer(data, np.uint8)
    word = ~_SPACE[b]
    edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = ends - starts
    letters = b[word].astype(np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    letters += np.uint64(1)
    letters *= _power_table(int(lengths.max()))[place]
    return mix(np.add.reduceat(letters, first)), starts


def word_hashes(text: str | None) -> np.ndarray:
    """The 64-bit hash of every word of ``text`` in order; none for null."""
    data = (text or "").encode()
    if len(data) <= _CHUNK:
        return hashed_words(data)[0]
    parts, start = [], 0
    while start < len(data):
        end = min(start + _CHUNK, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(hashed_words(data[start:end])[0])
        start = end
    return np.concatenate(parts)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words, one for each start; empty if the text is shorter."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    # hashes of runs of 1, 2, 4, ... words, joined by the binary digits of n
    run, size, out, done = words, 1, None, 0
    while True:
        if n & size:
            count = len(words) - n + 1
            part = run[done:done + count]
            out = part.copy() if out is None else out * (_GRAM ** np.uint64(size)) + part
            done += size
        if done == n:
            return mix(out)
        run = run[:-size] * (_GRAM ** np.uint64(size)) + run[size:]
        size *= 2


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``n``-word shingles.

    A text of fewer than ``n`` words, but at least one, has one shingle: all of it.
    """
    if not len(words):
        return words
    return np.unique(gram_hashes(words, min(n, len(words))))
