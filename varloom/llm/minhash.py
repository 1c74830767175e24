"""Shingle sets of whole texts and their minima under many universal hash functions."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from varloom.llm.words import mix, split_words, text_slices, window_starts, windows


class ShingleSets(NamedTuple):
    """Distinct shingles of several documents, sorted within each; ``first`` says where each document's start."""

    shingles: np.ndarray
    first: np.ndarray


def shingle_sets(texts: pa.Array, words: int) -> ShingleSets:
    """Sets of ``words``-word shingles; a shorter text is one shingle, a text without words has none."""
    found = split_words(texts, fold_case=True)
    at, row = window_starts(found.first, words)
    hashes = windows(found.hashes, words)[at] if len(at) else np.zeros(0, np.uint64)
    count = np.diff(found.first)
    for n in range(1, words):
        short = np.flatnonzero(count == n)
        if len(short):
            hashes = np.concatenate([hashes, windows(found.hashes, n, seed=n)[found.first[:-1][short]]])
            row = np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return ShingleSets(hashes[fresh], np.searchsorted(row[fresh], np.arange(len(count) + 1)))


def minima(sets: ShingleSets, functions: int, seed: int = 7) -> np.ndarray:
    """Least value of each set under ``functions`` universal hash functions a*x + b modulo 2**32; empty sets give zeros."""
    out = np.zeros((len(sets.first) - 1, functions), np.uint32)
    filled = np.flatnonzero(np.diff(sets.first))
    if len(filled):
        values = (sets.shingles >> np.uint64(32)).astype(np.uint32)
        factors = np.random.default_rng(seed).integers(0, 2**32, (functions, 2), dtype=np.uint32)
        for i, (a, b) in enumerate(factors):
            out[filled, i] = np.minimum.reduceat(values * (a | np.uint32(1)) + b, sets.first[filled])
    return out


def identity(sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that tell sets apart whatever the order of their members."""
    ends = sets.first[1:]
    return tuple(np.diff(np.append(np.uint64(0), np.cumsum(mix(sets.shingles + np.uint64(salt)), dtype=np.uint64))[np.append(0, ends)]).view(np.int64) for salt in (1, 2))


def slices(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    for part in text_slices(batches, "text"):
        yield part, shingle_sets(part["text"], words)
