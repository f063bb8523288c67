"""Hash words and word windows of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _table(fold: bool) -> np.ndarray:
    """Value of each byte inside a word; 0 separates words."""
    values = np.arange(256, dtype=np.uint8)
    if not fold:
        values[[0x20, *range(0x09, 0x0E)]] = 0
        values[0] = 0xFF  # a NUL is part of a word; UTF-8 has no byte 0xFF
        return values
    kept = np.zeros(256, np.uint8)
    for first, last in ((b"0", b"9"), (b"a", b"z")):
        kept[first[0]:last[0] + 1] = values[first[0]:last[0] + 1]
    kept[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    kept[0x80:] = values[0x80:]
    return kept


#: Words are runs of anything but white space, unchanged.
PLAIN = _table(fold=False)
#: Words are runs of letters and digits, without case; other ASCII separates them.
FOLDED = _table(fold=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    return _powers(base, 1 << max(10, int(n).bit_length()))[:n]


def slices(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in runs of about SLICE_BYTES, each with the index of its first."""
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if text else b""
        if held and size + len(data) > SLICE_BYTES:
            yield first, held
            first, held, size = k, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def hash_words(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words begin and end.

    The second array has one entry more than there are texts.
    """
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    values = table[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    # The byte between two texts always separates words.
    ends_of_text = np.cumsum(lengths)
    values[ends_of_text - 1] = 0
    inside = values != 0
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, np.concatenate(([0], ends_of_text)))
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    size = ends - starts
    first = np.cumsum(size) - size
    letters = values[inside].astype(np.uint64)
    letters *= powers(_BASE, int(size.max()))[np.arange(len(letters)) - np.repeat(first, size)]
    return mix(np.add.reduceat(letters, first) + size.astype(np.uint64)), bounds


def hash_windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n consecutive words; the caller skips runs across texts."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    inverse = pow(_BASE, -1, 1 << 64) & _MASK
    total = np.concatenate((np.zeros(1, np.uint64),
                            np.cumsum(words * powers(_BASE, len(words)), dtype=np.uint64)))
    return mix((total[n:] - total[:-n]) * powers(inverse, len(words) - n + 1) + np.uint64(n))
