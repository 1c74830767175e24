"""Join of documents whose shingle sets lie within a Jaccard distance, exact for every pair.

The distance is a metric, so distances to a pivot tell which documents can't be
close to one another. Documents without a common shingle lie at distance one
from each other and from every pivot, and no pivot separates those. They are set
apart first: two similar sets differ in few shingles, so if the space of
shingles is cut into more slices than that, some slice must hold the same
shingles of both. Only documents that agree in a slice meet, and the least of
them becomes the pivot of a region. In a region, further pivots make Voronoi
cells. A cell also receives the documents outside it that lie within twice the
distance of its border, as the triangle inequality asks, and cells are joined in
the same way until they are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, exp, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.bit_table import bit_table, hash_partitions, marked, pack_sorted, stretches, unpack_sorted
from varloom.llm.components import connected_components
from varloom.llm.minhash import ShingleSets, identity, slices
from varloom.llm.storage import stored
from varloom.llm.words import mix

#: Slice fingerprints that a task gathers before it sends them.
GATHERED = 4_000_000
#: Documents of one region that a task joins at a time, pivots of a cell, and the size at which a cell is joined pair by pair.
BLOCK, PIVOTS, SMALL = 2048, 8, 32
#: Slices are cut again, differently, for the rare sets that leave too many of them empty.
CUTS = 12
CLASS = ["n", "one", "two"]


@lru_cache(maxsize=None)
def _slices_of(level: int, percent: int) -> tuple[int, int]:
    """How many slices the sets of a size level are cut into, and how many of them may be empty.

    Level L holds sizes below (100 / percent) ** (L + 1). Similar sets of such
    sizes differ in at most ``most`` shingles and thus agree in more slices than
    may be empty.
    """
    largest = ceil((100 / percent) ** (level + 1)) - 1
    most = 2 * largest * (100 - percent) // (100 + percent)
    empty = (most + 1) * exp(-largest * percent / 100 / (most + 1))
    spare = int(empty + 2 * sqrt(empty)) if empty > 0.05 else 0
    return most + 1 + spare, spare


def _slice_keys(sets: ShingleSets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the slices of each set, at the level of its size and the next one, and their rows.

    Sizes of similar sets lie at most one level apart.
    """
    size = np.diff(sets.first)
    own = np.full(len(size), -1)
    own[size > 0] = np.floor(np.log(size[size > 0]) / log(100 / percent) + 1e-9)
    keys, rows = [], []
    for above in (0, 1):
        counts = np.array([_slices_of(int(level) + above, percent) if level >= 0 else (0, 0) for level in own], np.int64).reshape(-1, 2)
        # Sets of a single slice are similar only if they are equal.
        left = np.flatnonzero(counts[:, 0] > 1)
        for cut in range(CUTS):
            if not len(left):
                break
            at = np.repeat(sets.first[left], size[left]) + np.arange(size[left].sum()) - np.repeat(np.cumsum(size[left]) - size[left], size[left])
            # Sets are sorted, so without remixing a slice is a run of shingles.
            values = sets.shingles[at] if cut == 0 else mix(sets.shingles[at] + np.uint64(cut))
            row = np.repeat(left, size[left])
            number = ((values >> np.uint64(32)) * counts[row, 0].astype(np.uint64)) >> np.uint64(32)
            if cut:
                order = np.lexsort((number, row))
                values, row, number = values[order], row[order], number[order]
            start = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (row[1:] != row[:-1])))
            level = (own[row[start]] + above) * CUTS + cut
            keys.append(mix(np.add.reduceat(mix(values + np.uint64(99)), start) + mix(number[start] + (level.astype(np.uint64) << np.uint64(32)))))
            rows.append(row[start])
            filled = np.bincount(row[start], minlength=len(size))[left]
            left = left[counts[left, 0] - filled > counts[left, 1]]
        if len(left):
            # Sets of few shingles may leave slices empty at every cut; they all meet.
            keys.append(mix(((own[left] + above).astype(np.uint64) << np.uint64(32)) + np.uint64(CUTS)))
            rows.append(left)
    # The last bytes are left out: 48 bits tell nearly all slices apart, and fewer bytes are exchanged.
    # Where they don't, documents meet that need not.
    return (np.concatenate(keys) & ~np.uint64(0xFFFF), np.concatenate(rows)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _signed(texts: DataFrame, words: int) -> DataFrame:
    """(id, n, one, two): size and identity of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in slices(batches, words):
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(sets.first)), *map(pa.array, identity(sets))], ["id", *CLASS])

    return texts.mapInArrow(run, "id long, n long, one long, two long")


def _dealt(texts: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """(part, keys, sets): slices of many documents by hash partition, and a mark of the set that each belongs to."""

    def counted(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, sets = (np.concatenate(x) for x in zip(*gathered, strict=True))
        order = np.lexsort((sets, keys))
        keys, sets = keys[order], sets[order]
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
        keys, sets = keys[fresh], sets[fresh]
        at = stretches(keys, parts)
        rows = [(p, pack_sorted(keys[a:b]), sets[a:b].tobytes()) for p, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if b > a]
        part, keys, sets = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], ["part", "keys", "sets"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for _, sets in slices(batches, words):
            keys, rows = _slice_keys(sets, percent)
            if len(keys):
                gathered.append((keys, (identity(sets)[0][rows] & 0xFFFFFFFF).astype(np.uint32)))
                size += len(keys)
            if size > GATHERED:
                yield counted(gathered)
                gathered, size = [], 0
        if size:
            yield counted(gathered)

    return texts.mapInArrow(run, "part int, keys binary, sets binary")


def _shared(dealt: DataFrame) -> DataFrame:
    """(part, keys) of the slices that different sets have in common."""

    def common(part: int, keys: list[bytes], sets: list[bytes]) -> pa.RecordBatch:
        keys, sets = np.concatenate([unpack_sorted(x) for x in keys]), np.frombuffer(b"".join(sets), np.uint32)
        order = np.lexsort((sets, keys))
        keys, sets = keys[order], sets[order]
        keys = np.unique(keys[1:][(keys[1:] == keys[:-1]) & (sets[1:] != sets[:-1])])
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([keys.tobytes()], pa.binary())], ["part", "keys"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, sets = None, [], []
        for batch in batches:
            for now, more, whose in zip(batch["part"].to_pylist(), batch["keys"], batch["sets"], strict=True):
                if now != part:
                    if keys:
                        yield common(part, keys, sets)
                    part, keys, sets = now, [], []
                keys.append(more.as_py())
                sets.append(whose.as_py())
        if keys:
            yield common(part, keys, sets)

    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(run, "part int, keys binary")


def _meeting(texts: DataFrame, words: int, percent: int, table: np.ndarray) -> DataFrame:
    """(n, one, two, slices, text) of the sets that share a slice with another set; a task sends equal sets once.

    Sets travel as their texts: these compress well, the fingerprints of their shingles don't.
    """
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[tuple[int, int]] = set()
        for part, sets in slices(batches, words):
            keys, rows = _slice_keys(sets, percent)
            known = marked(shared.value, keys)
            keys, rows = keys[known], rows[known]
            order = np.argsort(rows, kind="stable")
            keys, met, first = keys[order], *np.unique(rows[order], return_index=True)
            n, (one, two) = np.diff(sets.first)[met], (x[met] for x in identity(sets))
            offsets = pa.array(np.append(first, len(keys)).astype(np.int32))
            fresh = []
            for name in zip(one.tolist(), two.tolist(), strict=True):
                fresh.append(name not in sent)
                sent.add(name)
            found = pa.RecordBatch.from_arrays([pa.array(n), pa.array(one), pa.array(two), pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))), part["text"].take(pa.array(met))], [*CLASS, "slices", "text"])
            yield found.filter(pa.array(fresh, pa.bool_()))

    return texts.mapInArrow(run, "n long, one long, two long, slices array<long>, text string")


class Region:
    """Sets that are joined inside a task; ``component`` changes as links are found."""

    def __init__(self, nodes: np.ndarray, texts: pa.Array, words: int, percent: int):
        self.nodes, self.percent = nodes, percent
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        self.sets = [one for _, sets in slices([batch], words) for one in np.split(sets.shingles, sets.first[1:-1])]
        self.size = np.array([len(x) for x in self.sets])
        self.component = np.arange(len(nodes))
        self.links: list[tuple[int, int]] = []

    def distances(self, i: int, others: np.ndarray) -> np.ndarray:
        """Jaccard distance of one set to others; sets that are similar enough are linked."""
        if not len(others):
            return np.zeros(0)
        values, mine = np.concatenate([self.sets[j] for j in others]), self.sets[i]
        hit = mine[np.minimum(np.searchsorted(mine, values), len(mine) - 1)] == values
        common = np.add.reduceat(hit.astype(np.int64), np.cumsum(self.size[others]) - self.size[others])
        union = self.size[others] + len(mine) - common
        for j in others[100 * common >= self.percent * union]:
            if self.component[i] != self.component[j]:
                self.links.append((int(self.nodes[i]), int(self.nodes[j])))
                self.component[self.component == self.component[j]] = self.component[i]
        return 1 - common / union

    def join(self, home: np.ndarray, guests: np.ndarray, across: bool = False) -> None:
        """Link every similar pair of a home document with another home document or a guest; only with guests if ``across``."""
        rows = np.concatenate([home, guests])
        if len(np.unique(self.component[rows])) < 2:
            return
        reach = 1 - self.percent / 100 + 1e-9
        pivots = home[:PIVOTS] if len(rows) > SMALL else home[:0]
        table = np.array([self.distances(i, rows) for i in pivots]).reshape(len(pivots), len(rows))
        home_at, guest_at = np.arange(len(pivots), len(home)), np.arange(len(home), len(rows))
        if len(pivots):
            nearest, border = table.argmin(axis=0), table.min(axis=0) + 2 * reach
            cells = []
            for cell in range(len(pivots)):
                # A pair of two cells is joined in the first of them.
                near = guest_at if across else np.concatenate([home_at[nearest[home_at] > cell], guest_at])
                cells.append((home_at[nearest[home_at] == cell], near[table[cell, near] <= border[near]]))
            if sum(len(a) * (len(a) + len(b)) for a, b in cells) < 0.4 * len(home_at) * len(rows):
                for inside, near in cells:
                    self.join(rows[inside], rows[near], across)
                return
        # Cells that overlap too much are not worth making: the distances to the pivots still rule pairs out.
        for at in home_at:
            i, later = rows[at], guest_at if across else np.arange(at + 1, len(rows))
            low, high = np.minimum(self.size[i], self.size[rows[later]]), np.maximum(self.size[i], self.size[rows[later]])
            later = later[(self.component[rows[later]] != self.component[i]) & (100 * low >= self.percent * high)]
            self.distances(i, rows[later[(np.abs(table[:, later] - table[:, at, None]) <= reach).all(axis=0)]])


def _joined(group: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Component of each document of one block, or of two blocks whose documents are only compared across.

    ``far`` is the distance to the region's pivot, ``linked`` whether links lead there; documents known to be linked stay together.
    """
    group = group.sort_values("node")
    region = Region(group["node"].to_numpy(), pa.array(group["text"], pa.large_string()), words, percent)
    everything, first = np.arange(len(group)), (group["block"] == group["block"].min()).to_numpy()
    linked = np.flatnonzero(group["linked"])
    region.component[linked] = linked[:1].repeat(len(linked))
    far = region.distances(0, everything) if group["node"].iloc[0] == group["pivot"].iloc[0] else np.zeros(len(group))
    region.join(everything[first], everything[~first], across=not first.all())
    links = pd.DataFrame(region.links, columns=["node", "other"], dtype="int64").assign(pivot=group["pivot"].iloc[0], far=0.0, linked=True)
    own = group[["pivot", "node"]].assign(other=None, far=far, linked=region.component == region.component[0])
    return pd.concat([links, own])[["pivot", "node", "other", "far", "linked"]]


def _links(met: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets (node, slices, text) among ``nodes``."""
    places = met.select("node", "slices").join(nodes, "node").select("node", F.explode("slices").alias("slice"))
    pivots = places.groupBy("slice").agg(F.min("node").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    regions = stored(places.join(pivots, "slice").select("pivot", "node").distinct())
    texts = met.select("node", "text")

    def blocks(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "pivot").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        rows = rows.join(texts, "node")
        return stored(rows.groupBy("pivot", *keys).applyInPandas(lambda group: _joined(group, words, percent), "pivot long, node long, other long, far double, linked boolean"))

    # Every block of a region meets the pivot.
    everywhere = F.explode(F.when(F.col("node") == F.col("pivot"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block")))
    found = joined(blocks(regions).select("pivot", "node", "blocks", everywhere.alias("block"), F.lit(False).alias("linked")).drop("blocks"), "block")
    links = found.where("other is not null").select("node", "other")

    # Blocks of large regions are joined with each other, but for documents that the distance to the pivot rules out.
    large = found.where("other is null").join(regions.groupBy("pivot").count().where(F.col("count") > BLOCK).select("pivot"), "pivot")
    nearest = large.where("not linked").groupBy("pivot").agg(F.min("far").alias("nearest"))
    rest = large.join(nearest, "pivot").where((~F.col("linked") | (F.col("far") >= F.col("nearest") - (1 - percent / 100 + 1e-9))) & (F.col("node") != F.col("pivot")))
    rest = blocks(stored(rest.select("pivot", "node", "linked"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rest = rest.select("pivot", "node", "linked", "block", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"))
    return links.union(joined(rest, "block_a", "block_b").where("other is not null").select("node", "other"))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every document, ids being whole numbers.

    Two documents are linked when the sets of their ``words``-word shingles
    overlap by ``percent`` of their union; a component carries the least id that
    links lead to. Words are lower-cased in A-Z. Texts without words, null
    included, have no shingles and stay alone. Rows that repeat an id are linked
    by their own texts. A row without id takes part in links, but no component
    is named after it. Other columns are left out.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    parts = hash_partitions(documents.sparkSession)
    signed = stored(_signed(texts, words))
    # Equal sets are one node from here on.
    classes = signed.where("n > 0").groupBy(*CLASS).agg(F.min("id").alias("least"))
    table = bit_table(stored(_shared(_dealt(texts, words, percent, parts))), parts)
    # Sets are large, so of equal ones the first row stands for all, and the others stay where they are.
    met = stored(_meeting(texts, words, percent, table).withColumn("node", F.monotonically_increasing_id()))
    nodes = stored(met.groupBy(*CLASS).agg(F.min("node").alias("node")))
    components = stored(connected_components(_links(met, nodes.select("node"), words, percent)))

    grouped = stored(classes.join(nodes.join(components, "node").select(*CLASS, "component"), CLASS, "left"))
    names = grouped.where("component is not null").groupBy("component").agg(F.min("least").alias("first"))
    named = grouped.join(names, "component", "left").select(*CLASS, F.when(F.col("component").isNull(), F.col("least")).otherwise(F.col("first")).alias("component_id"))
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return signed.join(named, CLASS, "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))


def similar_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that are linked by 85 percent of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
