"""The reference genome as a joinable table, and checks of alleles against it.

The genome is stored as fixed-width tiles ``(chr, tile, start, seq)``. A
position lookup is an equi-join on ``(chr, tile)``; giving each tile some
bases of its neighbours ("flanks") lets a variant near a tile edge see its
context without a range join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = 1000


def tile_of(pos: Column, tile_size: int = TILE) -> Column:
    return F.floor((pos - 1) / tile_size).cast("long")


def _tiles(genome: DataFrame) -> DataFrame:
    # Rows sharing (chr, tile) are copies; keep one.
    return genome.select("chr", "tile", "start", "seq").dropDuplicates(["chr", "tile"])


def tiles_with_flank(genome: DataFrame, flank: int = 100, tile_size: int = TILE, targets: DataFrame | None = None) -> DataFrame:
    """Each tile with up to ``flank`` bases from the contiguous tiles on either side.

    A neighbour counts only when it starts exactly where the previous one
    ends (start +/- tile_size), so a gap in the genome's coverage cuts the
    flank short. Every tile sends itself to the 2k neighbours it can flank
    (k = ceil(flank / tile_size)), so each group holds at most 2k+1 tiles.
    With ``targets`` (distinct chr, tile), only those tiles are built and only
    their neighbours are fetched.
    Output: chr, tile, start, flanked_start, flanked_seq.
    """
    tiles = _tiles(genome)
    k = max(1, math.ceil(flank / tile_size))
    around = F.explode(F.sequence(F.col("tile") - k, F.col("tile") + k))
    if targets is None:
        sent = tiles.select("chr", around.alias("target"), F.struct("tile", "start", "seq").alias("n")).where(F.col("target") != F.col("n.tile"))
    else:
        wanted = targets.select("chr", F.col("tile").alias("target"), around.alias("tile")).where(F.col("tile") != F.col("target"))
        sent = wanted.join(tiles, ["chr", "tile"]).select("chr", "target", F.struct("tile", "start", "seq").alias("n"))
        tiles = tiles.join(targets, ["chr", "tile"], "left_semi")
    neighbours = sent.groupBy("chr", F.col("target").alias("tile")).agg(F.collect_list("n").alias("ns"))
    joined = tiles.join(neighbours, ["chr", "tile"], "left").withColumn("ns", F.coalesce("ns", F.array()))

    def walk(ordered: Column, step: int) -> Column:
        init = F.struct((F.col("start") + step * tile_size).alias("want"), F.lit("").alias("text"), F.lit(True).alias("ok"))

        def add(acc, n):
            take = acc["ok"] & (n["start"] == acc["want"])
            text = F.when(take, F.concat(n["seq"], acc["text"]) if step < 0 else F.concat(acc["text"], n["seq"])).otherwise(acc["text"])
            return F.struct((acc["want"] + step * tile_size).alias("want"), text.alias("text"), take.alias("ok"))

        return F.aggregate(ordered, init, add)["text"]

    left_ns = F.array_sort(F.filter("ns", lambda n: n["tile"] < F.col("tile")), lambda a, b: (b["tile"] - a["tile"]).cast("int"))
    right_ns = F.array_sort(F.filter("ns", lambda n: n["tile"] > F.col("tile")), lambda a, b: (a["tile"] - b["tile"]).cast("int"))
    left_text, right_text = walk(left_ns, -1), walk(right_ns, 1)
    left = F.substring(left_text, F.greatest(F.length(left_text) - flank + 1, F.lit(1)), flank)
    right = F.substring(right_text, 1, flank)
    return joined.select(
        "chr", "tile", "start",
        (F.col("start") - F.length(left)).alias("flanked_start"),
        F.concat(left, F.col("seq"), right).alias("flanked_seq"),
    )


def reference_check(records: DataFrame, genome: DataFrame, tile_size: int = TILE) -> DataFrame:
    """Flag each record 'unknown_contig', 'not_covered', 'ref_mismatch' or 'ok'. Nothing is dropped.

    Work happens on distinct (chr, pos, ref): each spans a few tiles, every
    piece is compared with its tile's bases (case-sensitive), and the pieces
    are folded back per site before joining to the records.
    """
    tiles = _tiles(genome)
    sites = records.select("chr", "pos", "ref").distinct()
    last = F.greatest(F.col("pos") + F.length("ref") - 1, F.col("pos"))
    pieces = sites.select(
        "chr", "pos", "ref",
        F.explode(F.sequence(tile_of(F.col("pos"), tile_size), tile_of(last, tile_size))).alias("tile"),
    )
    p = pieces.join(tiles, ["chr", "tile"], "left")
    lo = F.greatest(F.col("pos"), F.col("tile") * tile_size + 1)
    hi = F.least(last, (F.col("tile") + 1) * tile_size)
    n = (hi - lo + 1).cast("int")
    piece_ok = F.col("seq").isNotNull() & (F.col("start") <= lo) & (F.col("start") + F.length("seq") - 1 >= hi)
    same = F.substring(F.col("ref"), (lo - F.col("pos") + 1).cast("int"), n) == F.substring(
        F.col("seq"), (lo - F.col("start") + 1).cast("int"), n
    )
    per_site = p.groupBy("chr", "pos", "ref").agg(
        F.bool_and(F.coalesce(piece_ok, F.lit(False))).alias("covered"),
        F.bool_and(F.coalesce(piece_ok & same, F.lit(False))).alias("matches"),
    )
    contigs = tiles.select("chr").distinct().withColumn("known", F.lit(True))
    status = (
        per_site.join(contigs, "chr", "left")
        .select(
            "chr", "pos", "ref",
            F.when(F.col("known").isNull(), "unknown_contig")
            .when(~F.col("covered"), "not_covered")
            .when(~F.col("matches"), "ref_mismatch")
            .otherwise("ok").alias("status"),
        )
    )
    return records.join(status, ["chr", "pos", "ref"], "left")
