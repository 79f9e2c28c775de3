"""Hashed words and word shingles of whole texts, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
ORDER_FACTOR = np.uint64(0x9E3779B97F4A7C15)
MEMO_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of words, remembered while they are few enough."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def split_words(text: str | None) -> list[bytes]:
    """Words as UTF-8, A-Z lower-cased. ``bytes`` methods treat only ASCII
    letters and ASCII white space, whatever the language of the text."""
    return [] if text is None else text.encode("utf-8", "replace").lower().split()


def hash_words(words: list[bytes], memo: WordHashes) -> np.ndarray:
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that leaves no visible order."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """One hash per position, over the words at ``offsets`` from it."""
    n = len(words) - max(offsets)
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for offset in offsets:
        total = (total + words[offset : offset + n]) * ORDER_FACTOR
        total ^= total >> np.uint64(29)
    return scramble(total)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle."""
    if not len(words):
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(words, tuple(range(min(width, len(words))))))
