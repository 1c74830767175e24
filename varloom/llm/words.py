"""Word and shingle fingerprints of whole Arrow text columns, computed with numpy inside tasks.

A word is a run of bytes other than space and the controls 0x09-0x0D. The
functions work on a slice of documents at a time: all words of the slice lie
in one array, and ``first`` says where each document's words start.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SPACE_BYTES = np.zeros(256, bool)
SPACE_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Every ASCII sign but letters and digits parts words as well.
SIGN_BYTES = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BYTE = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of several documents: byte positions in ``data``, hashes, and the first word of each document."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches between rows so that each slice holds about ``max_bytes`` of text (one longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column as one array, and where each text starts in it (null counts as empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; spans follow one another from the first byte to the last."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = np.diff(np.append(start, len(data)))
    at = np.arange(len(data)) - np.repeat(start, length)
    return mix(np.add.reduceat(_BYTE[data] * powers(_BASE, int(length.max()))[at], start) + length.astype(np.uint64))


def split_words(texts: pa.Array, fold_case: bool = False, between: np.ndarray = SPACE_BYTES, apart: np.ndarray | None = None) -> Words:
    """Find and hash the words of each text; ``fold_case`` lower-cases A-Z first, ``between`` marks the bytes that part words.

    ``apart``, a table of 256 times 256, marks neighbouring bytes that belong to different words.
    """
    data, offsets = text_bytes(texts)
    if fold_case:
        data = _FOLD[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if apart is not None:
        cut[1:-1] |= apart.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    length = end - start
    # Words lie apart: the bytes between them are left out first.
    hashes = span_hashes(data[inside[1:-1]], np.cumsum(length) - length)
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position on; needs about 2 log2(n) passes.

    Positions are not checked against document ends; use :func:`window_starts`.
    """
    out, length, piece, size = None, 0, mix(hashes + np.uint64(seed)), 1
    left = n
    while left:
        if left & 1:
            if out is None:
                out = piece
            else:
                out = out[: max(0, len(piece) - length)] * np.uint64(pow(_BASE, size, 2**64)) + piece[length:][: len(out)]
            length += size
        left >>= 1
        if left:
            piece = piece[: max(0, len(piece) - size)] * np.uint64(pow(_BASE, size, 2**64)) + piece[size:]
            size *= 2
    return mix(out)


def window_starts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``n`` words inside one document: its first word and its document's row."""
    count = np.maximum(0, np.diff(first) - n + 1)
    row = np.repeat(np.arange(len(count)), count)
    return np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count) + first[:-1][row], row
