"""Toxicity scores by logistic regression over hashed words, word pairs and skip pairs, learned with FTRL-proximal.

Each coordinate has its own learning rate, and the L1 term leaves most weights
at exactly zero, so what remains is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.labels import held_out, labelled_sample
from varloom.llm.words import SIGN_BYTES, mix, split_words, text_slices

BITS = 20
#: Labelled documents that the model is fitted on; more don't change it noticeably.
SAMPLE = 12_000


class Settings(NamedTuple):
    """Learning rate alpha / (beta + root of summed squared gradients), L1 and L2 terms, passes over the sample."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    passes: int = 8


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of every text, sorted within it, and where each text's start."""
    found = split_words(texts, fold_case=True, between=SIGN_BYTES)
    words, row = found.hashes, np.repeat(np.arange(len(texts)), np.diff(found.first))
    keys, rows = [words], [row]
    for gap, salt in ((1, 0x1F), (2, 0x2F)):
        inside = row[gap:] == row[:-gap]
        keys.append(mix(words[:-gap] * np.uint64(3) + words[gap:] + np.uint64(salt))[inside])
        rows.append(row[gap:][inside])
    packed = np.unique((np.concatenate(rows).astype(np.uint64) << np.uint64(BITS)) | (np.concatenate(keys) >> np.uint64(64 - BITS)))
    first = np.searchsorted(packed, np.arange(len(texts) + 1).astype(np.uint64) << np.uint64(BITS))
    return (packed & np.uint64(2**BITS - 1)).astype(np.int32), first


def fit(examples: list[np.ndarray], labels: np.ndarray, settings: Settings = Settings(), seed: int = 1) -> tuple[np.ndarray, np.ndarray, float]:
    """Indexes and values of the non-zero weights, and the bias. Without examples the model is empty."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    a, b, l1, l2, passes = settings

    def weights(at: np.ndarray) -> np.ndarray:
        shrink = np.where(at == 2**BITS, 0.0, l1)
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - shrink, 0) / ((b + np.sqrt(n[at])) / a + l2)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], 2**BITS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            root = np.sqrt(n[at])
            n[at] += gradient**2
            z[at] += gradient - (np.sqrt(n[at]) - root) / a * w
    every = weights(np.arange(2**BITS + 1))
    index = np.flatnonzero(every[:-1])
    return index, every[index], float(every[-1])


def learn(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE, settings: Settings = Settings()) -> DataFrame:
    """(index, weight) learned from at most ``sample`` labelled documents; index 2**BITS is the bias."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            values, first = features(part["text"])
            yield pa.RecordBatch.from_arrays([part["order"], part["label"], pa.array([values[i:j].tobytes() for i, j in zip(first[:-1], first[1:], strict=True)], pa.binary())], ["order", "label", "features"])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "features"])
        index, weight, bias = fit([np.frombuffer(x, np.int32) for x in rows["features"]], rows["label"].to_numpy(), settings)
        return pd.DataFrame({"index": np.append(index, 2**BITS), "weight": np.append(weight, bias)})

    chosen = labelled_sample(documents, labels, label, sample).mapInArrow(examples, "order bigint, label int, features binary")
    return chosen.groupBy().applyInPandas(run, "index int, weight double")


def score(documents: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every whole text; null and empty texts get the score of the bias alone.

    ``weights`` has at most 2**BITS + 1 rows, whatever the size of the corpus.
    """
    table = np.zeros(2**BITS + 1, np.float32)
    rows = weights.toPandas()
    table[rows["index"]] = rows["weight"]
    filled = np.flatnonzero(table)
    shared = documents.sparkSession.sparkContext.broadcast((filled, table[filled]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(2**BITS + 1, np.float32)
        weight[shared.value[0]] = shared.value[1]
        for part in text_slices(batches, "text"):
            values, first = features(part["text"])
            total = np.append(0, np.cumsum(weight[values], dtype=np.float64))
            margin = total[first[1:]] - total[first[:-1]] + weight[-1]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))], ["id", "score"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score(documents, learn(documents, labels.where(~held_out("doc_id"))))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
