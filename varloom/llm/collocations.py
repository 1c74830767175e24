"""Phrases of two to four words that occur together more often than their parts suggest, per language.

Counting every n-gram would shuffle the whole corpus several times over. A
phrase can only be frequent if its words and word pairs are, so a first pass
finds the frequent words and pairs: their fingerprints are dealt into hash
partitions, and each partition keeps a Misra-Gries summary with more counters
than its occurrences divided by the threshold. No frequent pair can drop out of
it. The survivors form a compact bit table, and a second pass counts exactly
the phrases whose words and pairs all lie in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.llm.bit_table import bit_table, hash_partitions, marked, stretches
from varloom.llm.storage import stored
from varloom.llm.words import SPACE_BYTES, Words, mix, span_hashes, split_words, text_bytes, text_slices, windows

LONGEST = 4
#: A phrase is dropped if one longer phrase accounts for this percentage of its occurrences.
COVERED = 80
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Fingerprints that a task gathers before it counts and sends them.
GATHERED = 6_000_000


class Pieces(NamedTuple):
    """Words of several texts, the language key of each, and a number that is the same within a piece of text."""

    words: Words
    lang: np.ndarray
    piece: np.ndarray


def _pieces(batch: pa.RecordBatch) -> tuple[Pieces, np.ndarray]:
    """The words of a slice of documents, and the row of each word."""
    words = split_words(batch["text"], fold_case=True, between=SPACE_BYTES | BREAKS)
    row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    lang = span_hashes(*_spans(batch["lang"]))
    # Rows and breaks before a word never decrease, so equal sums mean equal rows and no break between.
    piece = np.cumsum(BREAKS[words.data])[words.start] + row if len(row) else row
    return Pieces(words, lang[row], piece), row


def _spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of short texts, each ended by a zero byte so that none is empty, and their starts."""
    data, offsets = text_bytes(pa.array([f"{x}\0" for x in texts.to_pylist()], pa.string()))
    return data, offsets[:-1]


def _keys(pieces: Pieces, n: int) -> np.ndarray:
    """Fingerprint of the ``n`` words from each word on, its language included."""
    hashes = pieces.words.hashes
    return mix(windows(hashes, n, seed=n) + pieces.lang[: len(hashes) - n + 1]) if len(hashes) >= n else np.zeros(0, np.uint64)


def _within(pieces: Pieces, n: int) -> np.ndarray:
    """Whether the ``n`` words from each word on lie in one piece."""
    return pieces.piece[n - 1 :] == pieces.piece[: max(0, len(pieces.piece) - n + 1)]


def _dealt(documents: DataFrame, parts: int) -> DataFrame:
    """Counted fingerprints of words and word pairs: one row for each hash partition and batch of text."""

    def counted(gathered: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(gathered), return_counts=True)
        at = stretches(keys, parts)
        rows = [(p, int(counts[a:b].sum()), keys[a:b].tobytes(), counts[a:b].astype("<u4").tobytes()) for p, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if b > a]
        part, mass, packed, times = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(mass, pa.int64()), pa.array(packed, pa.binary()), pa.array(times, pa.binary())], ["part", "mass", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in text_slices(batches, "text"):
            pieces, _ = _pieces(batch)
            new = [_keys(pieces, 1), _keys(pieces, 2)[_within(pieces, 2)]]
            gathered, size = gathered + new, size + sum(map(len, new))
            if size > GATHERED:
                yield counted(gathered)
                gathered, size = [], 0
        if size:
            yield counted(gathered)

    return documents.mapInArrow(run, "part int, mass long, keys binary, counts binary")


class Summary:
    """Misra-Gries counters of one hash partition; no key is undercounted by more than ``error``."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(keys) for keys, _ in self.waiting) > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, at = np.unique(np.concatenate([self.keys, *(k for k, _ in self.waiting)]), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, at, np.concatenate([self.counts, *(c for _, c in self.waiting)]))
        if len(keys) > self.capacity:
            # Taking as much from every counter as the first one too many holds leaves at most the capacity.
            least = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.error += int(least)
            keys, counts = keys[counts > least], counts[counts > least] - least
        self.keys, self.counts, self.waiting = keys, counts, []

    def frequent(self, threshold: int) -> np.ndarray:
        """All keys that may have occurred ``threshold`` times."""
        self.merge()
        return self.keys[self.counts + self.error >= threshold]


def _survivors(dealt: DataFrame, threshold: int) -> DataFrame:
    """(part, keys) of the words and pairs that may reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([summary.frequent(threshold).tobytes()], pa.binary())], ["part", "keys"])

        for batch in batches:
            for i in range(batch.num_rows):
                now = batch["part"][i].as_py()
                if now != part:
                    if summary:
                        yield row()
                    part, summary = now, Summary(batch["total"][i].as_py() // threshold + 1)
                summary.add(np.frombuffer(batch["keys"][i].as_py(), np.uint64), np.frombuffer(batch["counts"][i].as_py(), "<u4"))
        if summary:
            yield row()

    total = F.sum("mass").over(Window.partitionBy("part"))
    return dealt.select("part", "keys", "counts", total.alias("total")).mapInArrow(run, "part int, keys binary")


def _phrases(pieces: Pieces, at: np.ndarray, n: int) -> pa.Array:
    """Texts of ``n`` words from each of these words on, joined by one space."""
    data, start, end = pieces.words.data, pieces.words.start, pieces.words.end
    first = (at[:, None] + np.arange(n)).ravel()
    length = end[first] - start[first] + 1
    length[n - 1 :: n] -= 1
    ends = np.cumsum(length)
    place = np.repeat(start[first] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
    out = data[np.minimum(place, len(data) - 1)]
    between = np.ones(len(ends), bool)
    between[n - 1 :: n] = False
    out[ends[between] - 1] = 0x20
    offsets = np.append(0, ends[n - 1 :: n]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(out.tobytes())).cast(pa.string())


def _counted(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """Exact counts of all phrases whose words and pairs are in the table; size 0 counts all words of a language."""
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            pieces, row = _pieces(batch)
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array([0] * batch.num_rows, pa.int32()), pa.array([""] * batch.num_rows), pa.array(np.diff(pieces.words.first))], ["lang", "size", "phrase", "a"])
            pair = None
            for n in range(1, LONGEST + 1):
                keys = _keys(pieces, n)
                if not len(keys):
                    break
                if n <= 2:
                    fits = marked(shared.value, keys) & _within(pieces, n)
                    pair = fits if n == 2 else None
                else:
                    fits = fits[: len(keys)] & pair[n - 2 :]
                at = np.flatnonzero(fits)
                _, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(row[at])), pa.array(np.full(len(at), n, np.int32)), _phrases(pieces, at, n), pa.array(counts)], ["lang", "size", "phrase", "a"])

    found = documents.mapInArrow(run, "lang string, size int, phrase string, a long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a"))


def frequent_phrases(documents: DataFrame, threshold: int = 30) -> DataFrame:
    """(lang, size, phrase, a): words and phrases of up to four words that occur ``threshold`` times in a language.

    Words are lower-cased in A-Z and parted by spaces and tabs; phrases don't
    cross punctuation (.,;:!?) or line breaks. The row of size 0 holds the
    number of all words of a language. A null lang is "und", a null text empty.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    parts = hash_partitions(documents.sparkSession)
    table = bit_table(stored(_survivors(_dealt(texts, parts), threshold)), parts)
    return _counted(texts, table).where((F.col("size") == 0) | (F.col("a") >= threshold))


def collocations(documents: DataFrame, threshold: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, ``n``
    all words. The score is 2,000,000 a / (l + r), rounded down: a million means
    that the parts never occur apart. Ties go to the more frequent phrase, then
    to the first in byte order. Phrases that mostly occur inside one longer
    phrase are left out.
    """
    frequent = stored(frequent_phrases(documents, threshold))
    candidates = frequent.where("size >= 2").withColumn("words", F.split("phrase", " "))
    part = frequent.where("size >= 1").select("lang", "phrase", "a")

    def joined(start: str, size: str) -> F.Column:
        return F.expr(f"array_join(slice(words, {start}, {size}), ' ')")

    cuts = candidates.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined("1", "k").alias("left"), joined("k + 1", "size - k").alias("right"))
    cuts = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = candidates.where("size > 2").select("lang", "words", "size", "a", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    inside = inside.select("lang", "words", "a", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"))
    longer = inside.groupBy("lang", joined("start", "length").alias("phrase")).agg(F.max("a").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or cast(100 as decimal(3, 0)) * longer < cast({COVERED} as decimal(3, 0)) * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = frequent.where("size = 0").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
