"""Large sets of 64-bit fingerprints: dealt into hash partitions by leading bits, and told apart by a small bit table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bounds of the table that every task receives, as powers of two: 128 KB to 128 MB. A fuller table lets more keys through.
LEAST_BITS, MOST_BITS = 20, 30
#: Each key sets a bit for each of these factors, all in the stretch of its hash partition.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def hash_partitions(spark: SparkSession) -> int:
    """Number of hash partitions: the session's shuffle partitions, rounded up to a power of two."""
    return 1 << (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def stretches(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each hash partition starts in sorted keys, and their end."""
    if parts == 1:
        return np.array([0, len(keys)])
    return np.append(np.searchsorted(keys, np.arange(parts, dtype=np.uint64) << np.uint64(65 - parts.bit_length())), len(keys))


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, first all lowest bytes, then the next ones: the high bytes are mostly zero and compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    """The keys given to :func:`pack_sorted`."""
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _places(keys: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Places of each key in a stretch of ``size`` bits, a power of two."""
    for factor in FACTORS:
        yield ((keys * np.uint64(factor)) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def bit_table(keys: DataFrame, parts: int) -> np.ndarray:
    """Packed bits of all keys of a table (part, keys); one row for each hash partition, at least 128 bits a key if bounds allow."""
    n = (keys.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 8
    size = 2 ** min(MOST_BITS, max(LEAST_BITS, parts.bit_length() + 2, (128 * n).bit_length())) // parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, packed in zip(batch["part"].to_pylist(), batch["keys"], strict=True):
                stretch = np.zeros(size, bool)
                for place in _places(np.frombuffer(packed.as_py(), np.uint64), size):
                    stretch[place] = True
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(stretch, bitorder="little").tobytes()], pa.binary())], ["part", "bits"])

    table = np.zeros((parts, size // 8), np.uint8)
    for part, stretch in keys.mapInArrow(run, "part int, bits binary").toLocalIterator():
        table[part] = np.frombuffer(stretch, np.uint8)
    return table


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether all bits of each key are set: always for keys of the table, rarely for others."""
    parts, size = table.shape[0], 8 * table.shape[1]
    part = (keys >> np.uint64(65 - parts.bit_length())).astype(np.int64) if parts > 1 else np.zeros(len(keys), np.int64)
    at = np.arange(len(keys))
    for place in _places(keys, size):
        at = at[(table[part[at], place[at] >> 3] >> (place[at] & 7).astype(np.uint8)) & 1 > 0]
    out = np.zeros(len(keys), bool)
    out[at] = True
    return out
