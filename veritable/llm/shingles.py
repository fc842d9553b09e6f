"""Sets of hashed word shingles."""

from __future__ import annotations

import string
from hashlib import blake2b

import numpy as np

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
#: Distinct words a worker remembers before it starts afresh.
REMEMBERED = 500_000


class WordHashes(dict):
    """64-bit hashes of words, the same in every process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, size: int) -> np.ndarray:
    """The distinct hashes of a text's runs of ``size`` words, sorted.

    A-Z are lower-cased, and words are separated by ASCII white space. A text with fewer words has one shingle
    of them all; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for at in range(size):  # a polynomial of the words' hashes keeps their order
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashed[at: at + len(total)]
    found = mixed(total)
    found.sort()
    return found[np.concatenate([[True], found[1:] != found[:-1]])]
