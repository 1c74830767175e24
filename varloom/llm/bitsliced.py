"""Exact top-k search by integer inner product on a bit-sliced index.

Components become whole numbers, and bit s of component j of all rows of a
block is one bitmap. A query adds up the slices, weighted by its own bits, with
bitmap arithmetic; the sum is again a stack of slices. From its highest slice
down, rows are taken or left until k remain, and rows that tie at the boundary
are taken by id.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.nearest import asked_once, best_first, search_blocks, usable

SCALE = 256
ROWS, QUERIES = 16_384, 128


def bitmaps(values: np.ndarray) -> np.ndarray:
    """Slices of non-negative whole numbers, lowest bit first: one packed bitmap of all rows for each bit."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros(-(-len(values) // 64) * 64, np.int64)
    padded[: len(values)] = values
    return np.stack([np.packbits((padded >> s) & 1 == 1, bitorder="little").view(np.uint64) for s in range(bits)])


def add(total: list[np.ndarray], slices: np.ndarray, shift: int, chosen: np.ndarray) -> None:
    """Add ``slices`` * 2**shift to the sums of the queries whose mask in ``chosen`` is all ones."""
    carry = None
    at = shift
    while at < shift + len(slices) or carry is not None:
        while len(total) <= at:
            total.append(np.zeros_like(total[0]))
        one = total[at]
        if at < shift + len(slices):
            two = slices[at - shift] & chosen
            half = one ^ two
            total[at], carry = (half, one & two) if carry is None else (half ^ carry, (one & two) | (half & carry))
        else:
            total[at], carry = one ^ carry, one & carry
        if at >= shift + len(slices) - 1 and not carry.any():
            break
        at += 1


def top_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """(query, row) flags of each query's k highest sums among the allowed rows, ties to the first rows."""
    sure, maybe = np.zeros_like(allowed), allowed
    for bits in reversed(total):
        higher = maybe & bits
        fits = (np.bitwise_count(sure | higher).sum(axis=1) <= k)[:, None]
        sure = np.where(fits, sure | higher, sure)
        maybe = np.where(fits, maybe & ~bits, higher)
    flags = [np.unpackbits(x.view(np.uint8), axis=1, bitorder="little").astype(bool) for x in (sure, maybe)]
    left = k - flags[0].sum(axis=1, keepdims=True)
    return flags[0] | flags[1] & (np.cumsum(flags[1], axis=1) <= left)


class SlicedIndex:
    """The bit slices of one block of rows, built once for all queries. Rows given twice count once."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, k: int):
        rows = np.unique(np.column_stack([ids, values]), axis=0)
        self.ids, self.values, self.k = rows[:, 0], rows[:, 1:], k
        self.slices = [bitmaps(column - column.min()) for column in self.values.T]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, id and score of the k best rows for each query; a query is no match of itself."""
        ids, words = self.ids, -(-len(self.ids) // 64)
        every = np.uint64(2**64 - 1)
        total = [np.zeros((len(queries), words), np.uint64)]
        for j, slices in enumerate(self.slices):
            # A negative factor takes the complement of the slices, which differs by the same amount for all rows.
            factor = np.abs(queries[:, j])
            for negative in (False, True):
                own = (queries[:, j] < 0) == negative
                planes = ~slices if negative else slices
                for shift in range(int(factor[own].max(initial=0)).bit_length()):
                    add(total, planes[:, None, :], shift, np.where(own & ((factor >> shift) & 1 == 1), every, np.uint64(0))[:, None])
        allowed = np.packbits(np.pad(ids != query_ids[:, None], ((0, 0), (0, words * 64 - len(ids)))), axis=1, bitorder="little").view(np.uint64)
        row, place = np.nonzero(top_rows(total, allowed, self.k))
        return row, ids[place], (queries[row] * self.values[place]).sum(axis=1)


def top_matches(candidates: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of each query's ``k`` highest integer inner products, ties to the smaller id.

    Component x counts as floor(256 * x). Null and empty vectors, those with
    null or non-finite components, and rows without an id take no part. Scores
    are long integers; vectors must have the same length. Repeated rows count
    once; an id with several vectors is a candidate and a query with each.
    """

    def prepared(df: DataFrame) -> DataFrame:
        whole = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * SCALE))
        rows = df.where(F.col(id_column).isNotNull() & usable(F.col(vector_column)))
        return rows.select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"))

    every = prepared(candidates)
    blocks = max(1, math.ceil(every.count() / ROWS))
    dealt = every.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    # Each row is exchanged once; an exact search has to ask every block.
    asked = asked_once(prepared(queries)).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = search_blocks(dealt, asked, lambda ids, values: SlicedIndex(ids, values, k), QUERIES, "bigint")
    return best_first(found, k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def top_matches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
