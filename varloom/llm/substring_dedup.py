"""Remove long passages that an earlier document already holds, by a compacted De Bruijn graph of word sequences.

Every window of ``window`` consecutive words is an edge of the graph; two
windows one word apart meet in a node. Windows are first set apart by their
least 12-word sequence, which equal windows share, so only edges near sequences
that several documents hold are exchanged. Where the graph branches, an edge
goes on as in the earliest document that holds it, so every path is a passage of
one document. A later document leaves it only where their texts part: however
many other documents branch off there, its number of spans stays the same. Text
that repeats itself walks a loop of the graph, which is one span as well. Joins on
the ends of the stretches that a document shares with a path compact these to
maximal ones, and the words at both places are read again and compared before
anything is cut. Only texts that a step concerns are exchanged for it; the others
stay where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from varloom.llm.storage import stored
from varloom.llm.words import SPACE_BYTES, Words, split_words, text_slices, window_starts, windows

ANCHOR_WORDS = 12
#: Documents of one anchor that go to one place.
ANCHOR_SHARE = 50_000
#: Bits that Spark's bitmap functions keep in one row, and the most rows of them that every task receives: 64 MB.
BITMAP_BITS, MOST_BITMAPS = 2**15, 2**14
#: So many bits to a document let one in 16 others through. A fuller table lets more through.
DOCUMENT_BITS = 16


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _anchors(found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, document row and anchor (least short sequence) of every window."""
    start, row = window_starts(found.first, window)
    size = min(ANCHOR_WORDS, window)
    anchor = _sliding_least(windows(found.hashes, size), window - size + 1)[start] if len(start) else np.zeros(0, np.uint64)
    return start, row, anchor.view(np.int64)


def _anchor_rows(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            _, row, anchor = _anchors(split_words(part["text"]), window)
            fresh = np.ones(len(row), bool)
            fresh[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
            row, anchor = row[fresh], anchor[fresh]
            yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(row)), part["digest"].take(pa.array(row)), pa.array(anchor)], ["id", "digest", "anchor"])

    return texts.mapInArrow(run, "id bigint, digest bigint, anchor bigint")


def _edge_runs(texts: DataFrame, window: int) -> DataFrame:
    """Runs of edges that share an anchor of ``anchors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = split_words(part["text"])
            start, row, anchor = _anchors(found, window)
            if not len(start):
                continue
            edge = windows(found.hashes, window)[start].view(np.int64)
            ends = np.searchsorted(row, np.arange(part.num_rows + 1))
            places = np.full(len(row), -1, np.int32)
            for i in np.flatnonzero(part["anchors"].is_valid().to_numpy(zero_copy_only=False)):
                anchors = part["anchors"][i]
                wanted = np.array([x["anchor"] for x in anchors.as_py()], np.int64)
                order = np.argsort(wanted)
                own = anchor[ends[i] : ends[i + 1]]
                at = np.minimum(np.searchsorted(wanted[order], own), len(wanted) - 1)
                place = np.array([x["place"] for x in anchors.as_py()], np.int32)[order]
                places[ends[i] : ends[i + 1]] = np.where(wanted[order][at] == own, place[at], -1)
            keep = places >= 0
            start, row, anchor, places, edge = (x[keep] for x in (start, row, anchor, places, edge))
            if not len(start):
                continue
            fresh = np.ones(len(start), bool)
            fresh[1:] = (start[1:] != start[:-1] + 1) | (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            at = np.flatnonzero(fresh)
            bounds = np.append(at, len(start))
            rows = pa.array(row[at])
            columns = [part["id"].take(rows), part["digest"].take(rows), pa.array(anchor[at]), pa.array(places[at]), pa.array((start - found.first[row])[at], pa.int32())]
            columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(edge)))
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "anchor", "place", "start", "edges"])

    return texts.mapInArrow(run, "id bigint, digest bigint, anchor bigint, place int, start int, edges array<bigint>")


def _repeated_edges(runs: DataFrame, split: bool) -> DataFrame:
    """The edges of each run that a document of smaller id holds, with their first place in the earliest one.

    ``split`` says that the runs of an anchor lie in several places.
    """
    rows = runs.select("id", "digest", "anchor", "place", "start", F.posexplode("edges").alias("step", "edge"))
    first = F.min(F.struct("id", "digest", (F.col("start") + F.col("step")).alias("at")))
    if split:
        rows = rows.join(rows.groupBy("anchor", "edge").agg(first.alias("first")), ["anchor", "edge"])
    else:
        rows = rows.withColumn("first", first.over(W.partitionBy("anchor", "place", "edge")))
    edge = F.struct("step", F.col("first.id").alias("source"), F.col("first.digest").alias("origin"), "first.at")
    return rows.where("first.id < id").groupBy("anchor", "place", "id", "digest", "start").agg(F.collect_list(edge).alias("edges")).select("id", "digest", "start", "edges")


def _stretches(edges: DataFrame, window: int) -> DataFrame:
    """Join neighbouring edges of a run that are neighbours in the same earlier document, ``source``, as well.

    A stretch that comes back every ``step`` words, before its own words end, is given once, with its number of ``turns``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if not part.num_rows:
                continue
            lists = part["edges"]
            row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            step, source, origin, place = (x.to_numpy() for x in lists.flatten().flatten())
            order = np.lexsort((step, row))
            row, step, source, origin, place = (x[order] for x in (row, step, source, origin, place))
            fresh = np.ones(len(row), bool)
            fresh[1:] = (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1) | (source[1:] != source[:-1]) | (origin[1:] != origin[:-1]) | (place[1:] != place[:-1] + 1)
            at = np.flatnonzero(fresh)
            count = np.diff(np.append(at, len(row))).astype(np.int32)
            row, source, origin, place = (x[at] for x in (row, source, origin, place))
            start = part["start"].to_numpy()[row] + step[at]
            order = np.lexsort((start, count, place, origin, source, row))
            row, start, source, origin, place, count = (x[order] for x in (row, start, source, origin, place, count))
            other, gap = np.ones(len(row), bool), np.diff(start, prepend=start[:1])
            other[1:] = np.any([x[1:] != x[:-1] for x in (row, source, origin, place, count)], axis=0)
            fresh = other | (gap >= count + window)
            fresh[1:] |= (gap[1:] != gap[:-1]) & ~other[:-1]
            at = np.flatnonzero(fresh)
            turns = np.diff(np.append(at, len(row))).astype(np.int32)
            step = np.where(turns > 1, gap[np.minimum(at + 1, len(row) - 1)], 0).astype(np.int32)
            rows = pa.array(row[at])
            columns = [part["id"].take(rows), part["digest"].take(rows), *(pa.array(x[at]) for x in (start, source, origin, place, count)), pa.array(step), pa.array(turns)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "start", "source", "origin", "at", "edges", "step", "turns"])

    return edges.mapInArrow(run, "id bigint, digest bigint, start int, source bigint, origin bigint, at int, edges int, step int, turns int")


def _compacted(stretches: DataFrame) -> DataFrame:
    """Join stretches that follow one another both in their document and in its source to maximal ones.

    A stretch that continues none is a first one, an end that none continues a
    last one. Stretches of a document don't overlap, so its first ones and last
    ones pair up in order. Loops stay as they are.
    """
    loops, stretches = stretches.where("turns > 1"), stretches.where("turns = 1")
    place = ["id", "digest", "start", "source", "origin", "at"]
    ends = stretches.select("id", "digest", (F.col("start") + F.col("edges")).alias("start"), "source", "origin", (F.col("at") + F.col("edges")).alias("at"))
    number = F.row_number().over(W.partitionBy("id", "digest").orderBy("start")).alias("number")
    firsts = stretches.select(place).join(ends, place, "left_anti").select("*", number)
    lasts = ends.join(stretches.select(place), place, "left_anti").select("id", "digest", F.col("start").alias("end"), number)
    whole = firsts.join(lasts, ["id", "digest", "number"]).select(*place, (F.col("end") - F.col("start")).alias("edges"), F.lit(0).alias("step"), F.lit(1).alias("turns"))
    return whole.union(loops.select(whole.columns))


def _span_words(texts: DataFrame) -> DataFrame:
    """A 128-bit digest of the words at each of the texts' ``spans``, and how many words the span has with all its turns.

    There is no digest if the words of a later turn differ.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = split_words(part["text"])
            # The words one after another, each with one space behind it.
            length = found.end - found.start + 1
            ends = np.cumsum(length)
            words = np.full(int(length.sum()), 32, np.uint8)
            inside = np.ones(len(words), bool)
            inside[ends - 1] = False
            words[inside] = found.data[~SPACE_BYTES[found.data]]
            row = np.repeat(np.arange(part.num_rows), part["spans"].value_lengths().to_numpy())
            start, size, step, turns, *source = part["spans"].flatten().flatten()
            start, size, step, turns = (x.to_numpy() for x in (start, size, step, turns))
            first = found.first[row] + start
            a, b = ends[first] - length[first], ends[first + size - 1]
            digests = [blake2b(words[i:j], digest_size=16).digest() for i, j in zip(a.tolist(), b.tolist(), strict=True)]
            written = words.tobytes()
            for i in np.flatnonzero(turns > 1):
                later = first[i] + step[i] * np.arange(1, turns[i])
                if not all(written.startswith(written[a[i] : b[i]], j) for j in (ends[later] - length[later]).tolist()):
                    digests[i] = None
            rows = pa.array(row)
            columns = [part["id"].take(rows), part["digest"].take(rows), pa.array(start), pa.array(size), pa.array(size + step * (turns - 1)), *source, pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "start", "length", "total", "source", "origin", "at", "words"])

    return texts.mapInArrow(run, "id bigint, digest bigint, start int, length int, total int, source bigint, origin bigint, at int, words binary")


def _cut(texts: DataFrame) -> DataFrame:
    """Cut the words of ``spans`` out of each text, with the white space after them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = split_words(part["text"])
            total = np.diff(found.first)
            removed, out = np.zeros(part.num_rows, np.int64), part["text"].to_pylist()
            for i in np.flatnonzero(part["spans"].is_valid().to_numpy(zero_copy_only=False)):
                start, length = (x.to_numpy() for x in part["spans"][i].values.flatten())
                change = np.zeros(total[i] + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                removed[i] = gone.sum()
                first, raw = found.start[found.first[i] : found.first[i + 1]], out[i].encode()
                # Words are placed in the bytes of the whole slice; the first one here follows this text's leading space.
                lead = len(raw) - len(raw.lstrip(b" \t\n\v\f\r"))
                bounds = np.append(first - first[0] + lead, len(raw))
                mask = np.ones(len(raw), bool)
                mask[bounds[0] :] = np.repeat(~gone, np.diff(bounds))
                out[i] = np.frombuffer(raw, np.uint8)[mask].tobytes().decode()
            columns = [part.column(c) for c in part.schema.names if c not in ("text", "spans")]
            names = [c for c in part.schema.names if c not in ("text", "spans")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(out, pa.string()), pa.array(total), pa.array(removed)], [*names, "text", "n_words", "n_removed"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name not in ("text", "spans"))
    return texts.mapInArrow(run, f"{kept}, text string, n_words bigint, n_removed bigint")


def _marks(listed: DataFrame) -> tuple[DataFrame, Column]:
    """A small table of bits, and the condition on which a text is marked there: always if ``listed`` has its id and digest, rarely if not."""
    bitmaps = min(MOST_BITMAPS, max(1, ceil(listed.count() * DOCUMENT_BITS / BITMAP_BITS)))
    key = F.xxhash64("id", "digest")
    bitmap, position = F.pmod(key, F.lit(bitmaps)), F.shiftrightunsigned(key, 49)
    # Dealt by bitmap first, or every task would make a part of each.
    places = listed.select(bitmap.alias("bitmap"), position.alias("position")).repartition("bitmap")
    table = places.groupBy("bitmap").agg(F.bitmap_construct_agg("position").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.broadcast(table), (F.col("bitmap") == bitmap) & (F.getbit(byte, position.bitwiseAND(7).cast("int")) == 1)


def remove_repeats(documents: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text", counts: bool = True) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start in a document of smaller id.

    Returns the columns of ``documents`` with the shorter text and, with
    ``counts``, ``n_words`` and ``n_removed``, which replace columns of these
    names. Windows are judged
    on the texts as given. Texts without such a window stay exactly as they
    are; null texts have no words; a row with a null id neither loses words nor
    counts as a source. Rows with equal ids are not sources for one another.
    """
    added = ["n_words", "n_removed"] if counts else []
    other = [c for c in documents.columns if c not in (id_column, text_column, *added)]
    text = F.col(text_column).cast("string")
    carried = [F.struct(*[F.col(f"`{c}`") for c in other]).alias("other")] if other else []
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"), *carried)
    texts = rows.select("id", "digest", "text")

    anchors = stored(_anchor_rows(texts.where("id is not null"), window))
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).where("low < high")
    shared = stored(shared.select("anchor", F.ceil(F.col("n") / ANCHOR_SHARE).alias("places")))
    # Place 0 holds a whole anchor; the documents of a larger one go to places from 1 on.
    place = F.when(F.col("places") == 1, 0).otherwise(F.pmod(F.xxhash64("id"), "places") + 1).cast("int").alias("place")
    wanted = stored(anchors.join(shared, "anchor").groupBy("id", "digest").agg(F.collect_set(F.struct("anchor", place)).alias("anchors")))

    runs = _edge_runs(texts.join(*_marks(wanted), "left_semi").join(wanted, ["id", "digest"]), window).repartition("anchor", "place")
    edges = _repeated_edges(runs.where("place = 0"), split=False)
    if shared.where("places > 1").head(1):
        edges = edges.unionByName(_repeated_edges(runs.where("place > 0"), split=True))
    # Repeated rows give equal stretches.
    spans = stored(_compacted(stored(_stretches(edges, window).distinct())).withColumn("length", F.col("edges") + window - 1).drop("edges"))

    sources = spans.select("source", "origin", "at", "length").distinct().select("*", F.col("source").alias("id"), F.col("origin").alias("digest"), F.col("at").alias("start"), F.lit(0).alias("step"), F.lit(1).alias("turns"))
    span = F.struct("start", "length", "step", "turns", "source", "origin", "at")
    compared = stored(spans.unionByName(sources).groupBy("id", "digest").agg(F.collect_list(span).alias("spans")))
    # Stored, so that a passage of very many documents can be split between the tasks of the join.
    words = stored(_span_words(texts.join(*_marks(compared), "left_semi").join(compared, ["id", "digest"])).distinct())
    same = ["source", "origin", "at", "length", "words"]
    repeated = words.where("id > source").join(words.where("id = source").select(same), same, "left_semi")
    repeated = stored(repeated.groupBy("id", "digest").agg(F.collect_list(F.struct("start", F.col("total").alias("length"))).alias("spans")))
    marks = _marks(repeated)
    shorter = rows.join(*marks, "left_semi").join(repeated, ["id", "digest"], "left")
    done = _cut(shorter.unionByName(rows.join(*marks, "left_anti"), allowMissingColumns=True))
    restored = {id_column: F.col("id").cast(documents.schema[id_column].dataType), text_column: F.col("text")} | {c: F.col(f"other.`{c}`") for c in other}
    return done.select(*[restored[c].alias(c) for c in documents.columns if c in restored], *added)


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses to earlier documents, and a digest of the words it keeps."""
    done = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
