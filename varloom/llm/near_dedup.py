"""Near-duplicate documents: MinHash candidates, links confirmed on whole shingle sets, connected components.

Equal sets are one class from the start, so thousands of copies cost one
representative. Classes that agree in a band of minima meet in a bucket. First
each member is compared with the bucket's least member only. Buckets that then
still hold several components are compared in full, block against block inside
tasks that return no more links than connect what they were given. So every
link counts towards the components, but no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.components import connected_components
from varloom.llm.minhash import identity, minima, slices
from varloom.llm.storage import stored

BANDS, ROWS = 32, 4
#: Share of equal minima below which a pair isn't compared in full: 4.5 standard errors under the threshold.
MARGIN = 0.16
BLOCK = 512


def _signed(texts: DataFrame, words: int, functions: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in slices(batches, words):
            one, two = identity(sets)
            signature = [row.tobytes() for row in minima(sets, functions)]
            columns = [part["id"], pa.array(np.diff(sets.first)), pa.array(one), pa.array(two), pa.array(signature, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "one", "two", "signature"])

    return texts.mapInArrow(run, "id bigint, n bigint, one bigint, two bigint, signature binary")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """Packed sorted shingle set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in slices(batches, words):
            packed = [sets.shingles[a:b].tobytes() for a, b in zip(sets.first[:-1], sets.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(packed, pa.binary())], ["id", "members"])

    return texts.mapInArrow(run, "id bigint, members binary")


def _similar(one: bytes, two: bytes, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, in whole numbers."""
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = int((b[place] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(x.as_py(), y.as_py(), percent) for x, y in zip(batch["members_a"], batch["members_b"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "members_a", "members_b").mapInArrow(run, "a bigint, b bigint")


def _link_blocks(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join different components among the rows of two blocks of one bucket."""
    band, one, two = (int(group[c].iloc[0]) for c in ("band", "block_a", "block_b"))
    group = group.sort_values("id")
    ids, block, members = group["id"].to_numpy(), group["block"].to_numpy(), group["members"].to_numpy()
    minima_ = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(len(group), -1)
    component, links = group["component"].to_numpy().copy(), []
    for i in range(len(ids)):
        others = np.flatnonzero((component[i + 1 :] != component[i]) & ((one == two) | (block[i + 1 :] != block[i]))) + i + 1
        same = minima_[others] == minima_[i]
        others = others[same.mean(axis=1) >= percent / 100 - MARGIN]
        for j in others:
            # Pairs that already met in an earlier band were compared there.
            met = (minima_[i, : band * ROWS] == minima_[j, : band * ROWS]).reshape(-1, ROWS).all(axis=1).any()
            if component[i] != component[j] and not met and _similar(members[i], members[j], percent):
                links.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document, ids being whole numbers.

    Two documents are linked when their sets of ``words``-word shingles overlap
    by ``percent`` of their union; a component carries its least id, and that
    document is the one kept. Words are lower-cased in A-Z. Texts without words,
    null included, have no shingles and stay alone. A row whose id is null is
    kept, with no component. Rows that repeat an id are taken as one document
    each and share the component.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(_signed(texts, words, BANDS * ROWS))
    filled = signed.where("n > 0 and id is not null")
    classes = stored(filled.groupBy("n", "one", "two").agg(F.min("id").alias("class")))

    one_each = filled.join(classes, ["n", "one", "two"]).where("id = class").dropDuplicates(["id"]).select("id", "signature")
    band_key = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(signature, i * {4 * ROWS} + 1, {4 * ROWS})))")
    bands = one_each.select("id", F.posexplode(band_key).alias("band", "key"))
    hubs = bands.groupBy("band", "key").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    buckets = stored(bands.join(hubs, ["band", "key"]))

    met = stored(buckets.select("id").distinct())
    sets = stored(_sets(texts.join(met, "id", "left_semi"), words).join(signed.select("id", "signature"), "id").dropDuplicates(["id"]))
    pairs = buckets.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("members").alias(f"members_{side}")), side)
    links = stored(_confirmed(pairs, percent))
    components = stored(connected_components(links))

    labelled = buckets.where("size > 2").join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("size") / BLOCK)
    rows = (
        labelled.join(mixed.select("band", "key"), ["band", "key"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("band", "key", "id", "component", "block", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"))
        .join(sets, "id")
    )
    more = rows.groupBy("band", "key", "block_a", "block_b").applyInPandas(lambda group: _link_blocks(group, percent), "a bigint, b bigint")
    more = stored(more)
    if more.head(1):
        components = stored(connected_components(links.union(more)))

    classes = classes.join(components.withColumnRenamed("node", "class"), "class", "left")
    classes = classes.select("n", "one", "two", F.coalesce("component", "class").alias("component"))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return (
        signed.drop("signature").join(classes, ["n", "one", "two"], "left")
        .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)
