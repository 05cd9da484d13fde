"""Hashes of runs of consecutive words, as numpy arrays."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from pricetide.llm.texts import remembered

WORD = re.compile(r"\w+")
#: Distinct words that a worker remembers before it starts afresh, and their characters at most.
TABLE_WORDS, WORD_CHARACTERS = 250_000, 64


class WordHashes(dict):
    """Word -> 64-bit hash, the same on every machine."""

    def __missing__(self, word: str) -> int:
        if len(self) >= TABLE_WORDS:
            self.clear()
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= WORD_CHARACTERS:
            self[word] = value
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str, width: int = 5) -> np.ndarray:
    """Hashes of every run of ``width`` words in text order, in lower case and
    without punctuation. A text of fewer words is one run; one without words
    has none."""
    words = WORD.findall(text.lower())
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(remembered(WordHashes).__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - width + 1 + i]
    return mix(runs)
