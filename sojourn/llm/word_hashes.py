"""Words and word shingles of a text as numpy hashes, for code that runs inside tasks."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_WORDS = 5


class WordHashes(dict):
    """Hash of each word, remembered for up to ``limit`` words at a time."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter((self[w] for w in words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit depending on all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring values."""
    n = len(hashes) - size + 1
    out = np.full(max(n, 0), size, np.uint64)
    for k in range(size if n > 0 else 0):
        out = mixed(out * MIX + hashes[k:k + n])
    return out


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct five-word shingles of ``text``, A-Z lower-cased.

    Shorter texts have one shingle of all their words; texts without words none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.unique(joined(hashes.of(words), min(SHINGLE_WORDS, len(words)))) if words \
        else np.empty(0, np.uint64)
