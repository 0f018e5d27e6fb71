"""Words of a text and hashes of word runs, as numpy arrays inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)


def split_words(text: str | None) -> list[bytes]:
    """Maximal runs of characters other than space, tab, \\n, \\v, \\f and \\r, in UTF-8."""
    # bytes.split() cuts at exactly these six; str.split() cuts at more.
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes all output bits."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _STEP
    return values ^ (values >> _HALF)


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; of the whole sequence if it is shorter."""
    codes = hash_words(words)
    if not len(codes):
        return codes
    size = min(size, len(codes))
    count = len(codes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = mix(out + codes[i : i + count])
    return out
