"""Interval joins by genome bins: target-region restriction and variant-to-transcript overlap.

A join on contig alone is quadratic per contig. Both sides are instead
expanded to the fixed-width bins they touch and equi-joined on
(chr, bin); the overlap test runs as the join condition. When a pair can
meet in several bins it is kept only in the bin holding the larger of the
two starts, so no ``distinct`` is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN = 100_000


def _bins(start: Column, end: Column, size: int) -> Column:
    return F.explode(F.sequence(F.floor((start - 1) / size), F.floor((F.greatest(end, start) - 1) / size)))


#: Bin widths for intervals of very different lengths, such as reference blocks.
WIDTHS = (1_000, 32_000, 1_000_000)


def interval_bins(start: Column, end: Column) -> Column:
    """Bins (width, bin) that hold an interval, at the least width that is no shorter than it: one or two for most.

    Intervals longer than the last width lie in as many bins as they touch.
    """
    length = end - start + 1
    width = F.lit(WIDTHS[-1])
    for w in reversed(WIDTHS[:-1]):
        width = F.when(length <= w, F.lit(w)).otherwise(width)
    width = width.cast("long")
    bins = F.sequence(F.floor((start - 1) / width), F.floor((F.greatest(end, start) - 1) / width))
    return F.transform(bins, lambda b: F.struct(width.alias("width"), b.alias("bin")))


def lookup_bins(start: Column, end: Column | None = None) -> Column:
    """Bins (width, bin) in which :func:`interval_bins` of anything that touches these positions can lie.

    A single position has one bin of each width, so it meets an interval once.
    """
    end = start if end is None else end

    def level(width: int) -> Column:
        bins = F.sequence(F.floor((start - 1) / width), F.floor((end - 1) / width))
        return F.transform(bins, lambda b: F.struct(F.lit(width).cast("long").alias("width"), b.alias("bin")))

    return F.concat(*map(level, WIDTHS))


def canonical_exons(transcripts: DataFrame) -> DataFrame:
    """Exon intervals (chr, start, end) of canonical transcripts, each interval once."""
    return (
        transcripts.where(F.col("canonical"))
        .select("chr", F.explode("exons").alias("e"))
        .select("chr", F.col("e.start").alias("start"), F.col("e.end").alias("end"))
        .distinct()
    )


def restrict_to_regions(df: DataFrame, regions: DataFrame, bin_size: int = BIN) -> DataFrame:
    """Rows of ``df`` whose pos lies inside at least one region on the same chr; row multiplicity kept.

    A left-semi join on (chr, bin) with the containment test: each row is
    emitted once however many regions contain it.
    """
    r = regions.select("chr", F.col("start").alias("_rs"), F.col("end").alias("_re"), _bins(F.col("start"), F.col("end"), bin_size).alias("_bin"))
    left = df.withColumn("_bin", F.floor((F.col("pos") - 1) / bin_size))
    cond = (left["chr"] == r["chr"]) & (left["_bin"] == r["_bin"]) & left["pos"].between(r["_rs"], r["_re"])
    return left.join(r, cond, "left_semi").drop("_bin")


def restrict_to_covered(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows of ``df`` all of whose positions, pos to the end of ref, lie in some region (chr, start, end).

    Regions may overlap, adjoin or repeat: what counts is the positions they hold together.
    """
    end = F.col("pos") + F.length("ref") - 1
    spans = df.select("chr", "pos", end.alias("_end")).distinct()
    looked_up = spans.select("*", F.inline(lookup_bins(F.col("pos"), F.col("_end"))))
    held = regions.select("chr", "start", "end").distinct()
    held = held.select("chr", F.col("start").alias("_rs"), F.col("end").alias("_re"), F.inline(interval_bins(F.col("start"), F.col("end"))))
    met = looked_up.join(held, ["chr", "width", "bin"]).where((F.col("_rs") <= F.col("_end")) & (F.col("_re") >= F.col("pos")))
    # Cut to the span, so that a span meets no more different pieces than it has positions to start and end at.
    piece = F.struct(F.greatest("_rs", "pos").alias("start"), F.least("_re", "_end").alias("end"))
    pieces = met.groupBy("chr", "pos", "_end").agg(F.array_sort(F.collect_set(piece)).alias("_pieces"))
    reach = F.aggregate("_pieces", F.col("pos") - 1, lambda far, x: F.when(x["start"] <= far + 1, F.greatest(far, x["end"])).otherwise(far))
    covered = pieces.where(reach >= F.col("_end")).select("chr", "pos", "_end")
    return df.withColumn("_end", end).join(covered, ["chr", "pos", "_end"], "left_semi").select(df.columns)


def overlap_transcripts(variants: DataFrame, transcripts: DataFrame, flank: int = 5000, bin_size: int = BIN) -> DataFrame:
    """Pairs of variants and transcripts whose span meets the transcript extended by ``flank`` bases.

    Adds location ('exonic', 'intronic', 'upstream', 'downstream'), exon
    'i/N' and intron 'i/(N-1)' numbered in transcript direction.
    """
    v = variants.select(
        "*",
        (F.col("pos") + F.length("ref") - 1).alias("_vend"),
    )
    v = v.select("*", _bins(F.col("pos"), F.col("_vend"), bin_size).alias("_bin"))
    t = transcripts.select(
        F.col("chr").alias("_tchr"), "transcript_id", "gene_id", "symbol", "biotype", F.col("start").alias("_ts"),
        F.col("end").alias("_te"), "strand", "exons", "cds_start", "cds_end", "canonical",
        (F.col("start") - flank).alias("_ws"), (F.col("end") + flank).alias("_we"),
    )
    t = t.select("*", _bins(F.col("_ws"), F.col("_we"), bin_size).alias("_tbin"))
    owner = F.floor((F.greatest(F.col("pos"), F.col("_ws")) - 1) / bin_size)
    cond = (
        (v["chr"] == t["_tchr"]) & (v["_bin"] == t["_tbin"])
        & (v["pos"] <= t["_we"]) & (v["_vend"] >= t["_ws"])
    )
    pairs = v.join(t, cond, "inner").where(F.col("_bin") == owner).drop("_bin", "_tbin", "_tchr")
    return _locate(pairs)


def _locate(pairs: DataFrame) -> DataFrame:
    n = F.size("exons")
    minus = F.col("strand") == "-"
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    hits = F.filter(
        idx,
        lambda j: (j <= n) & (F.get(F.col("exons"), j - 1)["start"] <= F.col("_vend")) & (F.get(F.col("exons"), j - 1)["end"] >= F.col("pos")),
    )
    first_hit = F.when(minus, F.array_max(hits)).otherwise(F.array_min(hits))
    exon_no = F.when(minus, n - first_hit + 1).otherwise(first_hit)
    gaps = F.filter(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda j: (j < n) & (F.get(F.col("exons"), j - 1)["end"] < F.col("pos")) & (F.get(F.col("exons"), j)["start"] > F.col("_vend")),
    )
    gap = F.array_min(gaps)
    intron_no = F.when(minus, n - gap).otherwise(gap)
    in_body = (F.col("pos") <= F.col("_te")) & (F.col("_vend") >= F.col("_ts"))
    exonic = F.size(hits) > 0
    before = F.col("_vend") < F.col("_ts")
    location = (
        F.when(exonic, "exonic")
        .when(in_body, "intronic")
        .when(before != minus, "upstream")
        .otherwise("downstream")
    )
    return pairs.select(
        "*",
        location.alias("location"),
        F.when(exonic, F.concat(exon_no.cast("string"), F.lit("/"), n.cast("string"))).alias("exon"),
        F.when(~exonic & in_body & gap.isNotNull(), F.concat(intron_no.cast("string"), F.lit("/"), (n - 1).cast("string"))).alias("intron"),
    )
