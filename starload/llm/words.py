"""Words of UTF-8 text as numpy arrays: where they lie, and 64-bit hashes of them.

A word is a run of bytes other than ASCII white space (``\\x20`` and
``\\x09`` to ``\\x0D``). Text is scanned in blocks cut at white space, so a
very long text never needs more than a block's worth of scratch memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SPACE = re.compile(rb"[\x20\x09-\x0D]")
WORD = re.compile(rb"[^\x20\x09-\x0D]")
BLOCK = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random-looking value per byte, with and without the case of A-Z.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def blocks(data: bytes, size: int = BLOCK) -> Iterator[bytes]:
    """The text in pieces of about ``size`` bytes that end at white space."""
    start = 0
    while start < len(data):
        cut = SPACE.search(data, start + size)
        end = cut.end() if cut else len(data)
        yield data[start:end]
        start = end


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of every word."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[np.frombuffer(data, np.uint8)], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _hash_block(data: bytes, table: np.ndarray) -> np.ndarray:
    starts, ends = word_spans(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    weights = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    letters = np.frombuffer(data, np.uint8)[place + np.repeat(starts, lengths)]
    return mix(np.add.reduceat(table[letters] * weights[place], first) + lengths.astype(np.uint64))


def word_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash per word, in order; ``fold_case`` reads A-Z as a-z."""
    table = _FOLDED if fold_case else _BYTES
    parts = [_hash_block(b, table) for b in blocks(data)]
    return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.uint64), *parts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash per run of ``width`` words; a shorter text is one run, no words give none."""
    width = min(width, len(words))
    if not width:
        return words
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[i : len(runs) + i])
    return runs
