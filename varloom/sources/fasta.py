"""Reference genome from FASTA text, cut into the fixed-width tiles that position lookups join on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.operators.genome import TILE

# '>name' or '>name:start', anything after white space being a description.
HEADER = r"^>([^\s]+?)(?::([0-9]+))?(?:\s.*)?$"


def read_fasta(spark: SparkSession, path: str, tile_size: int = TILE) -> DataFrame:
    """Tiles (chr, tile, start, seq) of every sequence in the FASTA files under ``path``, bases in upper case.

    A header '>chr:start' says where its first base lies; without a start it
    is 1. A file is read in splits. Lines are numbered inside their split, and
    one small row per split carries the open sequence and its length so far
    over to the next, so a whole genome in one file still spreads over tasks.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(path)
        .select(
            F.trim("value").alias("text"), F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line"),
        )
        .where(F.length("text") > 0)
    )
    is_header = F.col("text").startswith(">")
    marked = lines.select(
        "file", "split", "line", "text", is_header.alias("is_header"),
        F.when(is_header, F.struct(
            F.regexp_extract("text", HEADER, 1).alias("chr"),
            F.coalesce(F.regexp_extract("text", HEADER, 2).try_cast("long"), F.lit(1).cast("long")).alias("start"),
        )).alias("header"),
        F.when(is_header, 0).otherwise(F.length("text")).cast("long").alias("n"),
    )
    in_split = Window.partitionBy("file", "split").orderBy("line")
    so_far = in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = marked.select("*", F.sum(F.col("is_header").cast("int")).over(so_far).alias("part"))
    in_part = Window.partitionBy("file", "split", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = numbered.select(
        "*", F.last("header", ignorenulls=True).over(so_far).alias("own_header"), (F.sum("n").over(in_part) - F.col("n")).alias("before")
    )

    # What each split leaves open for the next one.
    ends = placed.groupBy("file", "split").agg(
        F.max_by(F.struct("own_header", (F.col("before") + F.col("n")).alias("open")), "line").alias("e"), F.max("part").alias("parts")
    )
    by_split = Window.partitionBy("file").orderBy("split")
    runs = ends.select("file", "split", "e.*", F.sum(F.when(F.col("parts") > 0, 1).otherwise(0)).over(by_split).alias("run"))
    open_so_far = F.sum("open").over(Window.partitionBy("file", "run").orderBy("split"))
    carried = runs.select("file", "split", "own_header", open_so_far.alias("open")).select(
        "file", "split",
        F.last("own_header", ignorenulls=True).over(by_split.rowsBetween(Window.unboundedPreceding, -1)).alias("open_header"),
        F.lag("open").over(by_split).alias("carried"),
    )

    bases = placed.where(~F.col("is_header")).join(carried, ["file", "split"])
    header = F.coalesce("own_header", "open_header")
    offset = F.col("before") + F.when(F.col("part") == 0, F.coalesce("carried", F.lit(0))).otherwise(0)
    located = bases.select(header["chr"].alias("chr"), (header["start"] + offset).alias("pos"), F.upper("text").alias("text"), "n")
    pieces = located.select(
        "*", F.explode(F.sequence(F.floor((F.col("pos") - 1) / tile_size), F.floor((F.col("pos") + F.col("n") - 2) / tile_size))).alias("tile")
    )
    start = F.greatest(F.col("pos"), F.col("tile") * tile_size + 1)
    end = F.least(F.col("pos") + F.col("n") - 1, (F.col("tile") + 1) * tile_size)
    cut = F.substring(F.col("text"), (start - F.col("pos") + 1).cast("int"), (end - start + 1).cast("int"))
    return (
        pieces.select("chr", "tile", F.struct(start.alias("start"), cut.alias("seq")).alias("piece"))
        .groupBy("chr", "tile").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
        .select("chr", "tile", F.col("pieces")[0]["start"].alias("start"), F.array_join(F.col("pieces.seq"), "").alias("seq"))
    )
