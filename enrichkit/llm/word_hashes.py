"""Hashes of words and of runs of consecutive words, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

from enrichkit.llm.word_bpe import Table

# Odd, so that multiplication modulo 2 ** 64 can be undone.
BASE = 0x9E3779B97F4A7C15
_hashes = Table(lambda word: xxhash.xxh3_64_digest(word))


def words_of(text: str | None) -> list[bytes]:
    """The runs of anything but ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(_hashes.__getitem__, words)), np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; none if there are fewer words."""
    count = len(hashes) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total, weight = np.zeros(count, np.uint64), 1
    for i in range(length):
        total += hashes[i:i + count] * np.uint64(weight)
        weight = weight * BASE % 2 ** 64
    return mixed(total)
