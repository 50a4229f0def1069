"""Hashes of words that are the same in every process."""

from __future__ import annotations

import numpy as np


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of the words at ``places`` that are the same in every process: sums over
    their bytes, each mixed with its place in the word."""
    size = int(lengths.sum())
    if not size:
        return np.zeros(len(places), np.uint64)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    inside = np.arange(size) - np.repeat(first, lengths)
    letters = np.frombuffer(data, np.uint8)[np.repeat(places, lengths) + inside].astype(np.uint64)
    return mixed(np.add.reduceat(mixed(letters + (inside.astype(np.uint64) + np.uint64(1)) * np.uint64(257)), first))
