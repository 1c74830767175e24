"""Read-level QC: flag counts, alignment summaries and read depth along the genome.

Depth is computed without expanding reads to bases. Each read becomes the
reference blocks its CIGAR covers; blocks are clipped to fixed genome bins
and turned into +1/-1 events; a running sum per (sample, chr, bin) gives
constant-depth segments. Binning bounds the size of every window partition,
so one deeply covered contig or sample still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNMAPPED, SECONDARY, QC_FAIL, DUPLICATE, SUPPLEMENTARY = 4, 256, 512, 1024, 2048
DEPTH_BIN = 100_000


def _has(flag_bit: int) -> Column:
    return (F.col("flag").bitwiseAND(flag_bit)) != 0


def flagstat(reads: DataFrame) -> DataFrame:
    """Per sample: totals by flag bit and the mapping rate over QC-passed reads."""
    qc_pass = ~_has(QC_FAIL)
    mapped = qc_pass & ~_has(UNMAPPED)
    return reads.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_has(QC_FAIL)).alias("qc_failed"),
        F.count_if(_has(DUPLICATE)).alias("duplicates"),
        F.count_if(_has(SECONDARY)).alias("secondary"),
        F.count_if(_has(SUPPLEMENTARY)).alias("supplementary"),
        F.count_if(mapped).alias("mapped"),
        F.try_divide(100.0 * F.count_if(mapped), F.count_if(qc_pass)).alias("mapping_rate"),
    )


def alignment_stats(reads: DataFrame) -> DataFrame:
    """Per sample, over primary mapped QC-passed reads (duplicates included)."""
    primary = reads.where(~(_has(UNMAPPED) | _has(SECONDARY) | _has(QC_FAIL) | _has(SUPPLEMENTARY)))
    return primary.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.sum(F.col("read_length").cast("long")).alias("total_bases"),
        F.avg("read_length").alias("mean_read_length"),
        F.avg("mapq").alias("mean_mapq"),
        F.avg(F.when(F.col("tlen") > 0, F.col("tlen"))).alias("mean_insert_size"),
    )


def cigar_ops(cigar: Column) -> Column:
    """CIGAR text as an array of (len, op) structs."""
    lens = F.regexp_extract_all(cigar, F.lit(r"(\d+)[MIDNSHP=X]"), 1)
    ops = F.regexp_extract_all(cigar, F.lit(r"\d+([MIDNSHP=X])"), 1)
    return F.arrays_zip(lens.alias("len"), ops.alias("op"))


def read_length_from_cigar(cigar: Column) -> Column:
    """Bases in the read: M, I, S, = and X lengths summed (hard clips excluded)."""
    return F.aggregate(
        cigar_ops(cigar), F.lit(0),
        lambda acc, x: acc + F.when(x["op"].isin("M", "I", "S", "=", "X"), x["len"].cast("int")).otherwise(0),
    )


BLOCK = T.StructType([T.StructField("s", T.LongType()), T.StructField("e", T.LongType())])


def covered_blocks(pos: Column, cigar: Column) -> Column:
    """Reference intervals a read covers: M, = and X cover and advance; D and N only advance."""
    init = F.struct(F.lit(0).cast("long").alias("off"), F.array().cast(T.ArrayType(BLOCK)).alias("blocks"))

    def step(acc, x):
        n = x["len"].cast("long")
        covers = x["op"].isin("M", "=", "X")
        advances = x["op"].isin("M", "=", "X", "D", "N")
        start = pos + acc["off"]
        blocks = F.when(
            covers & (n > 0),
            F.array_append(acc["blocks"], F.struct(start.alias("s"), (start + n - 1).alias("e"))),
        ).otherwise(acc["blocks"])
        return F.struct((acc["off"] + F.when(advances, n).otherwise(0)).alias("off"), blocks.alias("blocks"))

    return F.aggregate(cigar_ops(cigar), init, step)["blocks"]


def depth_reads(reads: DataFrame) -> DataFrame:
    """Reads that count towards depth: mapped, primary, QC-passed, not duplicates."""
    drop = _has(UNMAPPED) | _has(SECONDARY) | _has(QC_FAIL) | _has(DUPLICATE)
    return reads.where(~drop & (F.col("chr") != "*"))


def depth_segments(reads: DataFrame, bin_size: int = DEPTH_BIN) -> DataFrame:
    """Constant non-zero depth segments (sample_id, chr, bin, start, end, depth), maximal within a bin."""
    blocks = depth_reads(reads).select(
        "sample_id", "chr", F.explode(covered_blocks(F.col("pos"), F.col("cigar"))).alias("b")
    )
    pieces = blocks.select(
        "sample_id", "chr", F.col("b.s").alias("s"), F.col("b.e").alias("e"),
        F.explode(F.sequence(F.floor((F.col("b.s") - 1) / bin_size), F.floor((F.col("b.e") - 1) / bin_size))).alias("bin"),
    ).select(
        "sample_id", "chr", "bin",
        F.greatest(F.col("s"), F.col("bin") * bin_size + 1).alias("s"),
        F.least(F.col("e"), (F.col("bin") + 1) * bin_size).alias("e"),
    )
    events = (
        pieces.select("sample_id", "chr", "bin", F.explode(F.array(
            F.struct(F.col("s").alias("p"), F.lit(1).alias("d")),
            F.struct((F.col("e") + 1).alias("p"), F.lit(-1).alias("d")),
        )).alias("ev"))
        .groupBy("sample_id", "chr", "bin", F.col("ev.p").alias("p"))
        .agg(F.sum("ev.d").alias("d"))
        .where(F.col("d") != 0)
    )
    w = Window.partitionBy("sample_id", "chr", "bin").orderBy("p")
    seg = events.select(
        "sample_id", "chr", "bin", F.col("p").alias("start"),
        (F.lead("p").over(w) - 1).alias("end"),
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int").alias("depth"),
    )
    return seg.where((F.col("depth") > 0) & F.col("end").isNotNull())


def read_depth_runs(reads: DataFrame, bin_size: int = DEPTH_BIN) -> DataFrame:
    """Maximal runs of constant non-zero depth per sample and contig.

    Runs are maximal inside a bin already; only segments touching a bin edge
    can continue into the next bin, so only those (at most two per bin) go
    through the ordered merge, keeping that window small.
    """
    seg = depth_segments(reads, bin_size)
    at_edge = (F.col("start") == F.col("bin") * bin_size + 1) | (F.col("end") == (F.col("bin") + 1) * bin_size)
    interior = seg.where(~at_edge).select("sample_id", "chr", "start", "end", "depth")
    edge = seg.where(at_edge)
    w = Window.partitionBy("sample_id", "chr").orderBy("start")
    prev_end, prev_depth = F.lag("end").over(w), F.lag("depth").over(w)
    new_run = F.when((prev_end + 1 == F.col("start")) & (prev_depth == F.col("depth")), 0).otherwise(1)
    runs = (
        edge.withColumn("new_run", new_run)
        .withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("sample_id", "chr", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.first("depth").alias("depth"))
        .select("sample_id", "chr", "start", "end", "depth")
    )
    return interior.unionByName(runs)


def mean_coverage(reads: DataFrame, bin_size: int = DEPTH_BIN) -> DataFrame:
    """Per sample: positions with depth > 0 and mean depth over them (uncovered positions excluded)."""
    seg = depth_segments(reads, bin_size)
    length = F.col("end") - F.col("start") + 1
    return seg.groupBy("sample_id").agg(
        F.sum(length).alias("covered_bases"),
        F.try_divide(F.sum(length * F.col("depth")), F.sum(length)).alias("mean_coverage"),
    )


def merged_territory(regions: DataFrame) -> DataFrame:
    """Regions (chr, start, end) that may overlap, adjoin or repeat, as the longest runs of positions they hold together."""
    in_order = Window.partitionBy("chr").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = regions.where(F.col("end") >= F.col("start")).select("chr", "start", "end").distinct().withColumn("_reach", reach)
    runs = runs.withColumn("_new", F.when(F.col("start") <= F.col("_reach") + 1, 0).otherwise(1))
    runs = runs.withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("chr", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run")


def depth_in_territory(reads: DataFrame, territory: DataFrame, bin_size: int = DEPTH_BIN) -> DataFrame:
    """What reads cover of each territory run, per sample and bin: the one pass over the reads that coverage reports need.

    ``territory`` comes from :func:`merged_territory`. Columns: sample_id,
    chr, run_start, run_end, bin, first and last covered position, covered
    (positions), depth (summed over them) and gaps between covered positions.
    """
    bins = F.explode(F.sequence(F.floor((F.col("start") - 1) / bin_size), F.floor((F.col("end") - 1) / bin_size)))
    places = territory.select("chr", F.col("start").alias("run_start"), F.col("end").alias("run_end"), bins.alias("bin"))
    met = depth_segments(reads, bin_size).join(places, ["chr", "bin"]).where((F.col("start") <= F.col("run_end")) & (F.col("end") >= F.col("run_start")))
    cut = met.select(
        "sample_id", "chr", "run_start", "run_end", "bin", F.greatest("start", "run_start").alias("s"), F.least("end", "run_end").alias("e"), "depth"
    )
    in_order = Window.partitionBy("sample_id", "chr", "bin", "run_start").orderBy("s")
    gap = F.struct((F.lag("e").over(in_order) + 1).alias("start"), (F.col("s") - 1).alias("end"))
    length = F.col("e") - F.col("s") + 1
    return cut.withColumn("gap", gap).groupBy("sample_id", "chr", "run_start", "run_end", "bin").agg(
        F.min("s").alias("first"), F.max("e").alias("last"), F.sum(length).alias("covered"), F.sum(length * F.col("depth")).alias("depth"),
        F.collect_list(F.when(F.col("gap.start") <= F.col("gap.end"), F.col("gap"))).alias("gaps"),
    )


def territory_coverage(samples: DataFrame, covered: DataFrame, territory: DataFrame, min_mean: float = 30.0) -> DataFrame:
    """Per row of ``samples``: how much of the territory is covered, and the mean depth over all of it.

    ``covered`` comes from :func:`depth_in_territory`. Positions without a read
    count with depth 0; an empty territory has no shares or means.
    """
    size = territory.agg(F.coalesce(F.sum(F.col("end") - F.col("start") + 1), F.lit(0).cast("long")).alias("n"))
    sums = covered.groupBy("sample_id").agg(F.sum("covered").alias("_covered"), F.sum("depth").alias("_depth"))
    none = F.lit(0).cast("long")
    counted = samples.join(sums, "sample_id", "left").select(
        "sample_id", size.scalar().alias("territory_bases"), F.coalesce("_covered", none).alias("covered_bases"), F.coalesce("_depth", none).alias("_depth")
    )
    mean = F.try_divide(F.col("_depth"), F.col("territory_bases"))
    return counted.select(
        "sample_id", "territory_bases", "covered_bases",
        F.try_divide(100.0 * F.col("covered_bases"), F.col("territory_bases")).alias("pct_covered"),
        mean.alias("mean_coverage"), (mean < min_mean).alias("low_coverage"),
    )


def uncovered_runs(samples: DataFrame, covered: DataFrame, territory: DataFrame) -> DataFrame:
    """The longest runs of territory positions that no read of a sample covers: sample_id, chr, start, end.

    Gaps inside a bin are known from :func:`depth_in_territory`; the rest lies
    between the outer ends of bins, compared along each territory run.
    """
    inner = covered.select("sample_id", "chr", F.inline("gaps"))
    contigs = territory.agg(F.collect_set("chr").alias("chrs")).scalar()
    runs = territory.select("chr", F.col("start").alias("run_start"), F.col("end").alias("run_end"))
    before = F.col("run_start") - 1
    # Each run starts with an empty entry, so that runs without any read appear too.
    starts = samples.select("sample_id", F.explode(contigs).alias("chr")).join(runs, "chr").select(
        "sample_id", "chr", "run_start", "run_end", F.lit(-1).cast("long").alias("bin"), before.alias("first"), before.alias("last")
    )
    along = Window.partitionBy("sample_id", "chr", "run_start").orderBy("bin")
    ends = starts.unionByName(covered.select(starts.columns)).select(
        "sample_id", "chr", (F.col("last") + 1).alias("start"), F.coalesce(F.lead("first").over(along) - 1, F.col("run_end")).alias("end")
    )
    return inner.unionByName(ends.where(F.col("start") <= F.col("end")))
