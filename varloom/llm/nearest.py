"""Approximate nearest neighbours by inner product: stable projections in a kd-tree, with a chi-square stopping test.

Vectors get one more component so that all have the same length; the largest
inner product is then the least distance. Gaussian projections to a few
dimensions keep distances up to a chi-square factor. Each query takes the
tree's leaves by projected distance and checks their vectors exactly, until a
vector nearer than its present k-th would hardly project so far away.

The upper part of the tree deals the candidates into blocks, once; the rest of it
is built once in each block. Queries travel: first to the block they lie in, then
to those that the stopping test can't rule out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from varloom.llm.storage import stored

PROJECTED = 8
LEAF = 64
#: Candidates of one block, and queries that search it together.
CANDIDATES, QUERIES = 10_000, 1_000
#: The upper tree halves a sample of about so many vectors, at most so many times; every vector is then placed in it.
SAMPLE, DEPTH = 32_768, 10
#: A search stops once a nearer vector would be projected this far with a smaller chance than this.
MISS = 0.02


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null or non-finite."""
    doubles = vector.cast("array<double>")
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(doubles) > 0) & ~bad, F.lit(False))


def chi_square_bound(dimensions: int, chance: float) -> float:
    """The value that a chi-square variable exceeds with ``chance``, for an even number of dimensions."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        tail = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (middle, high) if tail > chance else (low, middle)
    return high


def build_tree(points: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree: rows halved at the median of their widest dimension. Equal points are halved as well."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


class Projection:
    """Stable projection of vectors that were brought to one length, and the upper part of the tree over it."""

    def __init__(self, dimensions: int, longest: float):
        self.longest = longest
        self.axes = np.random.default_rng(3).standard_normal((dimensions + 1, PROJECTED))
        self.cuts: list[tuple[np.ndarray, np.ndarray]] = []
        self.low = np.full((1, PROJECTED), -np.inf)
        self.high = np.full((1, PROJECTED), np.inf)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        extra = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return vectors @ self.axes[:-1] + extra[:, None] * self.axes[-1]

    def targets(self, queries: np.ndarray) -> np.ndarray:
        return queries / lengths(queries)[:, None] * self.longest @ self.axes[:-1]

    def split(self, sample: np.ndarray, depth: int) -> None:
        """Halve the cells ``depth`` times at the medians of a sample; cell i becomes cells 2i and 2i + 1."""
        points, cell = self.points(sample), np.zeros(len(sample), np.int64)
        for _ in range(depth):
            low, high = np.repeat(self.low, 2, axis=0), np.repeat(self.high, 2, axis=0)
            cuts = []
            for i in range(len(self.low)):
                own = points[cell == i]
                axis = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
                at = float(np.median(own[:, axis])) if len(own) else 0.0
                cuts.append((axis, at))
                high[2 * i, axis], low[2 * i + 1, axis] = min(high[2 * i, axis], at), max(low[2 * i + 1, axis], at)
            self.cuts.append((np.array([c[0] for c in cuts]), np.array([c[1] for c in cuts])))
            self.low, self.high = low, high
            cell = self._deeper(points, cell, len(self.cuts) - 1)

    def _deeper(self, points: np.ndarray, cell: np.ndarray, level: int) -> np.ndarray:
        axis, at = self.cuts[level]
        return 2 * cell + (points[np.arange(len(points)), axis[cell]] > at[cell])

    def cells(self, points: np.ndarray) -> np.ndarray:
        cell = np.zeros(len(points), np.int64)
        for level in range(len(self.cuts)):
            cell = self._deeper(points, cell, level)
        return cell


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)


def squared_distance(low: np.ndarray, high: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distance of each target from each box."""
    return np.stack([(np.maximum(np.maximum(low - t, t - high), 0) ** 2).sum(axis=1) for t in targets])


def reach(longest: float, scores: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Squared distance, before projection, of a vector with this score from a query of length ``scale``."""
    return np.maximum(2 * longest**2 - 2 * longest * scores / scale, 0)


class Block:
    """One block of candidates with its part of the tree. Rows given twice count once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        # Of equal vectors only the k + 1 smallest ids can be wanted.
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        by = np.argsort(same, kind="stable")
        by = by[np.append(True, (same[by][1:] != same[by][:-1]) | (ids[by][1:] != ids[by][:-1]))]
        count = np.bincount(same[by])
        keep = np.sort(by[np.arange(len(by)) - np.repeat(np.cumsum(count) - count, count) <= k])
        self.ids, self.vectors, self.projection, self.k = ids[keep], vectors[keep], projection, k
        points = projection.points(self.vectors)
        leaves = build_tree(points)
        self.low, self.high = (np.stack([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
        size = max(map(len, leaves))
        self.leaves = np.stack([np.append(x, np.full(size - len(x), -1)) for x in leaves])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, miss: float = MISS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, id and score of the neighbours found; a query is no neighbour of itself.

        Ties go to the smaller id. ``least`` is the score of each query's k-th neighbour known so far.
        """
        ids, k, longest = self.ids, self.k, self.projection.longest
        scale = lengths(queries)
        away = squared_distance(self.low, self.high, self.projection.targets(queries))
        turn = np.argsort(away, axis=1)
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        active, bound = np.arange(len(queries)), chi_square_bound(PROJECTED, miss)
        for step in range(len(self.leaves)):
            leaf = turn[active, step]
            go = away[active, leaf] <= bound * reach(longest, np.maximum(best[active, -1], least[active]), scale[active])
            active, leaf = active[go], leaf[go]
            if not len(active):
                break
            rows = self.leaves[leaf]
            score = np.einsum("qd,qnd->qn", queries[active], self.vectors[rows])
            score[(rows < 0) | (ids[rows] == query_ids[active, None])] = -np.inf
            scores = np.concatenate([best[active], score], axis=1)
            names = np.concatenate([found[active], np.where(np.isfinite(score), ids[rows], np.iinfo(np.int64).max)], axis=1)
            first = np.lexsort((names, -scores), axis=1)[:, :k]
            best[active], found[active] = np.take_along_axis(scores, first, 1), np.take_along_axis(names, first, 1)
        row, place = np.nonzero(np.isfinite(best))
        return row, found[row, place], best[row, place]


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def search_blocks(candidates: DataFrame, queries: DataFrame, build: Callable, at_once: int, score_type: str) -> DataFrame:
    """Ask each block of candidates the queries sent to it: (query_id, version, id, score).

    ``candidates`` has block, id and vector; ``queries`` also version and least.
    Each block's candidates arrive before its queries and ``build(ids, vectors)``
    turns them into an index once; queries stream past it, ``at_once`` at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            blocks, asks = batch["block"].to_numpy(), batch["version"].is_valid().to_numpy(zero_copy_only=False)
            bounds = np.flatnonzero(np.append(True, (blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1]))) if len(blocks) else []
            for a, b in zip(bounds, np.append(bounds[1:], len(blocks)), strict=True):
                if blocks[a] != block:
                    block, held, index = blocks[a], [], None
                if not asks[a]:
                    part = batch.slice(a, b - a)
                    held.append((part["id"].to_numpy().copy(), matrix(part["vector"]).copy()))
                    continue
                if held:
                    index, held = build(*map(np.concatenate, zip(*held, strict=True))), []
                for at in range(a, b if index else a, at_once):
                    part = batch.slice(at, min(at_once, b - at))
                    row, found, score = index.search(part["id"].to_numpy(), matrix(part["vector"]), part["least"].to_numpy())
                    rows = pa.array(row)
                    yield pa.RecordBatch.from_arrays([part["id"].take(rows), part["version"].take(rows), pa.array(found), pa.array(score)], ["query_id", "version", "id", "score"])

    both = candidates.select("block", "id", "vector", F.lit(None).cast("long").alias("version"), F.lit(None).cast("double").alias("least"))
    both = both.unionByName(queries.select("block", "id", "vector", "version", "least"))
    dealt = both.repartition("block").sortWithinPartitions("block", F.col("version").isNotNull())
    return dealt.mapInArrow(run, f"query_id bigint, version bigint, id bigint, score {score_type}")


def best_first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best answers of each query with their ranks, ties to the smaller id."""
    rank = F.row_number().over(W.partitionBy("query_id", "version").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def asked_once(queries: DataFrame) -> DataFrame:
    """Queries without repeated rows; ``version`` tells different vectors of one id apart."""
    return queries.dropDuplicates(["id", "vector"]).withColumn("version", F.xxhash64("vector")).withColumn("least", F.lit(float("-inf")))


def nearest_neighbours(candidates: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of each query's ``k`` nearest candidates found, by inner product in double precision.

    Null, empty and zero vectors and those with null or non-finite components
    take no part, as queries or candidates, nor do rows without an id. All
    vectors must have the same length. A query with fewer candidates gets all
    that were found. Repeated rows count once; an id with several vectors is a
    candidate and a query with each of them.
    """

    def prepared(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        rows = df.where(F.col(id_column).isNotNull() & usable(F.col(vector_column))).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        return rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).where("length > 0")

    every, asked = prepared(candidates), asked_once(prepared(queries))
    size = every.agg(F.count("*").alias("n"), F.max("length").alias("longest"), F.max(F.size("vector")).alias("dimensions")).first()
    projection = Projection(size["dimensions"] or 1, size["longest"] or 1.0)
    depth = min(DEPTH, max(0, math.ceil(math.log2(max(1, size["n"]) / CANDIDATES))))
    if depth:
        sample = every.select("vector").sample(min(1.0, SAMPLE / size["n"]), seed=3).toPandas()["vector"]
        projection.split(np.stack(sample) if len(sample) else np.zeros((0, size["dimensions"])), depth)

    def in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                cell = projection.cells(projection.points(matrix(part["vector"])))
                yield pa.RecordBatch.from_arrays([part["id"], part["vector"], pa.array(cell)], ["id", "vector", "cell"])

    # A cell of very many vectors, such as equal ones, is dealt over several blocks.
    placed = every.select("id", "vector").mapInArrow(in_cells, "id bigint, vector array<double>, cell bigint")
    count = dict(placed.groupBy("cell").count().collect()) if depth else {0: size["n"]}
    parts = np.array([math.ceil(count.get(i, 0) / CANDIDATES) for i in range(2**depth)])
    part_count = F.element_at(F.array(*map(F.lit, parts.tolist())), (F.col("cell") + 1).cast("int"))
    blocks = placed.withColumn("block", F.col("cell") * 2**32 + F.pmod(F.xxhash64("id"), part_count))

    def to_blocks(df: DataFrame, others: bool) -> DataFrame:
        """Send queries to the nearest cell that holds candidates, or to all others that may hold nearer ones."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled, bound = np.flatnonzero(parts), chi_square_bound(PROJECTED, MISS)
            for batch in batches:
                for at in range(0, batch.num_rows if len(filled) else 0, QUERIES):
                    part = batch.slice(at, QUERIES)
                    vectors = matrix(part["vector"])
                    away = squared_distance(projection.low[filled], projection.high[filled], projection.targets(vectors))
                    home = np.arange(len(filled)) == np.argmin(away, axis=1)[:, None]
                    near = away <= bound * reach(projection.longest, part["least"].to_numpy(), lengths(vectors))[:, None]
                    row, cell = np.nonzero(~home & near if others else home)
                    cell = filled[cell]
                    again = parts[cell]
                    piece = np.arange(int(again.sum())) - np.repeat(np.cumsum(again) - again, again)
                    rows = pa.array(np.repeat(row, again))
                    yield pa.RecordBatch.from_arrays([*[c.take(rows) for c in part.columns], pa.array(np.repeat(cell, again) * 2**32 + piece)], [*part.schema.names, "block"])

        columns = df.select("id", "vector", "version", "least")
        return columns.mapInArrow(run, "id bigint, vector array<double>, version bigint, least double, block bigint")

    def build(ids: np.ndarray, vectors: np.ndarray) -> Block:
        return Block(ids, vectors, projection, k)

    found = search_blocks(blocks, to_blocks(asked, others=False), build, QUERIES, "double")
    if np.count_nonzero(parts) > 1:
        found = stored(best_first(found, k).drop("rank"))
        known = found.groupBy(F.col("query_id").alias("id"), "version").agg(F.when(F.count("*") == k, F.min("score")).alias("known"))
        again = asked.join(known, ["id", "version"], "left").withColumn("least", F.coalesce("known", "least"))
        found = found.unionByName(search_blocks(blocks, to_blocks(again, others=True), build, QUERIES, "double"))
    return best_first(found, k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_neighbours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
