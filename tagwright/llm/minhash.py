"""Document fingerprints: one-permutation MinHash, densified and packed to a few bits a bin."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, functions as F
from pyspark.sql.types import DoubleType, StringType

BINS = 256
BITS = 4
SHINGLE = 5
MEMORY = 400_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words; remembers recent ones."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMORY:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def bin_minima(text: str, words: WordHashes) -> np.ndarray:
    """The smallest hash of each bin, or the largest number where a bin got none; each shingle is hashed once."""
    hashes = np.array(list(map(words.__getitem__, text.split())), dtype=np.uint64)
    n = max(1, len(hashes) - SHINGLE + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(hashes))):
        runs = _mix(runs * ODD + hashes[i : i + n])
    minima = np.full(BINS, np.iinfo(np.uint64).max)
    np.minimum.at(minima, (runs >> np.uint64(56)).astype(np.int64) * BINS >> 8, runs << np.uint64(8))
    return minima


def _donors() -> np.ndarray:
    """For each bin, the bins that an empty one tries in turn: optimal densification draws them from a hash of (bin, attempt)."""
    tries = np.arange(BINS * 64, dtype=np.uint64).reshape(BINS, 64) + np.uint64(1)
    return (_mix(tries * ODD) % np.uint64(BINS)).astype(np.int64)


DONORS = _donors()


def fingerprint(text: str | None, words: WordHashes) -> str:
    """``BINS`` hexadecimal digits: the low bits of each bin's minimum.

    Texts of fewer than five words are one shingle; a text without words has that of no words.
    """
    minima = bin_minima(text or "", words)
    empty = minima == np.iinfo(np.uint64).max
    if empty.any():
        filled = np.flatnonzero(~empty)
        tries = DONORS[empty]
        found = ~empty[tries]
        donor = np.where(found.any(axis=1), tries[np.arange(len(tries)), found.argmax(axis=1)], filled[0])
        minima[empty] = minima[donor]
    low = (_mix(minima) & np.uint64(15)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes().hex()


@F.pandas_udf(StringType())
def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint of each text; null counts as empty, and equal texts have equal fingerprints."""
    words = WordHashes()
    for texts in batches:
        yield pd.Series([fingerprint(t, words) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    chance = 2.0**-BITS
    digits = [np.frombuffer("".join(x).encode(), np.uint8).reshape(-1, BINS) for x in (a, b)]
    equal = (digits[0] == digits[1]).mean(axis=1)
    return pd.Series(np.clip((equal - chance) / (1 - chance), 0.0, 1.0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two fingerprints' texts, corrected for bins equal by chance; null if one is null."""
    return F.when(a.isNotNull() & b.isNotNull(), _likeness(F.coalesce(a, F.lit("0" * BINS)), F.coalesce(b, F.lit("0" * BINS))))
