"""Words of many texts as arrays of hashes.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return, taken unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
BLOCK_BYTES = 1_000_000


@dataclass
class Words:
    """Words of a block of texts, in order.

    ``hashes`` has one entry per word; text i owns those from ``first[i]`` up
    to ``first[i + 1]``.  Word j lies at ``data[begin[j]:end[j]]``.
    """

    data: bytes
    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def ranges_hash(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[b:e]`` for every b, e, from one running sum."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * _powers(BASE, n), out=sums[1:])
    return mix((sums[end] - sums[begin]) * _powers(_inverse(BASE), n + 1)[begin] + (end - begin).astype(np.uint64))


def split_words(texts: list[str]) -> Words:
    raw = [t.encode("utf-8", errors="replace") for t in texts]
    data = b" ".join(raw) + b" "
    chars = np.frombuffer(data, np.uint8)
    edge = np.flatnonzero(np.diff(SPACES[chars], prepend=True))
    begin, end = edge[::2], edge[1::2]
    text_start = np.cumsum([0, *(len(r) + 1 for r in raw)])
    hashes = ranges_hash(chars.astype(np.uint64), begin, end)
    return Words(data, hashes, np.searchsorted(begin, text_start), begin, end)


def blocks(texts: list[str]):
    """Slices of ``texts`` of about ``BLOCK_BYTES`` characters, at least one text each."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES:
            yield slice(at, i + 1)
            at, size = i + 1, 0
    if at < len(texts):
        yield slice(at, len(texts))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; runs may cross texts."""
    at = np.arange(max(0, len(words) - n + 1))
    return ranges_hash(words, at, at + n)
