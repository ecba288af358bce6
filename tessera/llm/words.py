"""Words and word shingles of texts, for code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

#: Digits, letters and all bytes of non-ASCII characters belong to words; A-Z become a-z.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Words in a shingle.
WIDTH = 5


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, letters A-Z in small; none for null."""
    return text.encode("utf-8", "replace").translate(FOLD).split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``WIDTH`` words and how often each occurs.

    A text of fewer words, but not none, is one shingle.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(WIDTH, len(h))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - width + 1 + i]
    return np.unique(mix(total), return_counts=True)
