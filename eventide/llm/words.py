"""Words as runs of characters between ASCII white space, and their 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

#: Lower-cases A to Z and leaves every other byte alone.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LOWER).split()


def word_hashes(text: str | None) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words. A shorter text is one run; a text
    without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    span = min(width, len(hashes))
    runs = np.full(len(hashes) - span + 1, span, np.uint64)
    for i in range(span):
        runs = mixed(runs ^ hashes[i:i + len(runs)])
    return np.unique(runs)
