"""Quality scores by histogram gradient-boosted trees over statistics of the whole text.

The trees are complete and of equal depth, so a forest is three arrays and a
document's leaf is found by ``DEPTH`` array look-ups for all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.labels import held_out, labelled_sample
from varloom.llm.words import split_words, text_bytes, text_slices

#: Labelled documents that the trees are fitted on: a few hundred bytes each.
SAMPLE = 20_000
DEPTH, TREES, RATE, BINS, LEAST_ROWS = 4, 80, 0.15, 64, 8

_CLASSES = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (32, 9, 11, 12, 13), "line": (10,),
    "stop": (33, 46, 63), "comma": (44, 58, 59), "bar": (124, 9), "markup": (60, 62, 123, 125, 91, 93, 61), "sign": (35, 36, 37, 38, 42, 64, 94, 95, 126), "other": range(128, 256),
}
FEATURES = (*_CLASSES, "bytes", "words", "word_length", "distinct_words", "repeated_pairs", "long_words", "words_a_line")


class Forest(NamedTuple):
    """Splits of all trees by level order, and the value of each leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` for every text; an empty or null one is all zeros."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    share = []
    for members in _CLASSES.values():
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        total = np.append(0, np.cumsum(table[data]))
        share.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
    found = split_words(texts)
    n = np.diff(found.first)
    row = np.repeat(np.arange(len(n)), n)
    length = found.end - found.start

    def distinct(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, of))
        keys, of = keys[order], of[order]
        fresh = np.ones(len(of), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
        return np.bincount(of[fresh], minlength=len(n))

    pair = row[1:] == row[:-1]
    pairs = distinct((found.hashes[:-1] * np.uint64(3) + found.hashes[1:])[pair], row[1:][pair])
    words = np.maximum(n, 1)
    lines = share[list(_CLASSES).index("line")] * size + 1
    per_word = [
        np.bincount(row, length, len(n)) / words, distinct(found.hashes, row) / words, 1 - pairs / np.maximum(n - 1, 1) * (n > 1),
        np.bincount(row, length > 20, len(n)) / words, n / lines,
    ]
    return np.where((n > 0)[:, None], np.stack([*share, np.log1p(np.diff(offsets)), np.log1p(n), *per_word], axis=1), 0.0)


def fit(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost trees on the logistic loss; splits are sought among at most ``BINS`` quantiles of each feature."""
    inner = 2**DEPTH - 1
    feature, threshold, leaf = np.zeros((TREES, inner), np.int32), np.full((TREES, inner), np.inf), np.zeros((TREES, 2**DEPTH))
    if not len(rows):
        return Forest(feature, threshold, leaf, 0.0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(rate / (1 - rate)))
    margin = np.full(len(rows), bias)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            nodes = 2**level
            best, choice = np.full(nodes, 1e-6), np.full((nodes, 2), -1)
            for k, e in enumerate(edges):
                at = node * BINS + binned[:, k]
                g, h, c = (np.cumsum(np.bincount(at, w, nodes * BINS).reshape(nodes, BINS), axis=1) for w in (gradient, curvature, None))
                total = [x[:, -1:] for x in (g, h, c)]
                gain = g**2 / (h + 1) + (total[0] - g) ** 2 / (total[1] - h + 1) - total[0] ** 2 / (total[1] + 1)
                gain[(c < LEAST_ROWS) | (total[2] - c < LEAST_ROWS)] = 0
                gain[:, len(e) :] = 0
                top = gain.argmax(axis=1)
                better = gain[np.arange(nodes), top] > best
                best[better] = gain[np.arange(nodes), top][better]
                choice[better] = np.stack([np.full(nodes, k), top], axis=1)[better]
            place = nodes - 1 + np.arange(nodes)
            for i in np.flatnonzero(choice[:, 0] >= 0):
                feature[tree, place[i]], threshold[tree, place[i]] = choice[i, 0], edges[choice[i, 0]][choice[i, 1]]
            split = nodes - 1 + node
            node = node * 2 + (rows[np.arange(len(rows)), feature[tree, split]] > threshold[tree, split])
        leaf[tree] = RATE * np.bincount(node, gradient, 2**DEPTH) / (np.bincount(node, curvature, 2**DEPTH) + 1)
        margin += leaf[tree][node]
    return Forest(feature, threshold, leaf, bias)


def predict(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    trees = np.arange(len(forest.leaf))
    node = np.zeros((len(rows), len(trees)), np.int64)
    for level in range(DEPTH):
        at = node + 2**level - 1
        node = node * 2 + (np.take_along_axis(rows, forest.feature[trees, at], axis=1) > forest.threshold[trees, at])
    return 1 / (1 + np.exp(-(forest.bias + forest.leaf[trees, node].sum(axis=1))))


def learn(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> Forest:
    """Fit on the statistics of at most ``sample`` labelled documents; only those numbers reach Spark's driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            values = statistics(part["text"])
            yield pa.RecordBatch.from_arrays([part["order"], part["label"], pa.array([v.tobytes() for v in values], pa.binary())], ["order", "label", "values"])

    rows = labelled_sample(documents, labels, label, sample).mapInArrow(run, "order bigint, label int, values binary").toPandas().sort_values(["order", "values"])
    return fit(np.frombuffer(b"".join(rows["values"]), np.float64).reshape(-1, len(FEATURES)), rows["label"].to_numpy(np.float64))


def score(forest: Forest, text_column: str = "text") -> Column:
    """Probability that a text is good; null and empty ones are scored as texts without words.

    Only the text goes to Python and only the score comes back.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
        return pa.array(np.concatenate([predict(forest, statistics(part["text"])) for part in parts] or [np.zeros(0)]))

    return scored(F.col(text_column).cast("string"))


def with_score(documents: DataFrame, forest: Forest, text_column: str = "text") -> DataFrame:
    """Add :func:`score` as ``score``, in place of any column of that name."""
    return documents.withColumn("score", score(forest, text_column))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    forest = learn(documents, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out("doc_id")))
    return with_score(documents, forest).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
