"""Calls to annotated rare variants: the cohort's main analysis chain.

variant summary (per-variant counts and cohort AF)
  -> rare variants (population AF below 1% or absent from the population)
  -> annotated variants (per-transcript consequences with an impact class)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators import cohort
from varloom.plans.common import materialize, require_min_rows
from varloom.sources import vcf
from varloom.sources.tables import load


def _summary(spark: SparkSession, data_dir: str, count_partial: bool = False) -> DataFrame:
    return cohort.variant_summary(load(spark, data_dir, "calls"), count_partial=count_partial)


def _rare(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.rare_variants(_summary(spark, data_dir), load(spark, data_dir, "population"))


def annotated_rare_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare variants with annotations, as one lazy plan from the raw tables."""
    return cohort.annotated_variants(_rare(spark, data_dir), load(spark, data_dir, "annotations"))


def variant_summary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarise passing calls per variant and store the summary partitioned by chr."""
    return materialize(spark, _summary(spark, data_dir), "variant_summary_job", "variant_summary", out_dir)


def summarise_vcf(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Summarise the multi-sample VCF text under ``path`` per variant; the imported calls are written as a table.

    The '#CHROM' line, in any file there, names the samples of all files. The table keeps the order of
    the text, which has a row for every line and sample: far more than there are carriers to summarise.
    """
    imported = vcf.vcf_to_calls(vcf.read_vcf(spark, path, header=path))
    written = materialize(spark, imported, "summarise_vcf", "calls", out_dir, partition_by=None, cluster_by=())
    return cohort.variant_summary(written)


def variant_summary_partial_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variant summary counting '1/.'-style partial genotypes as heterozygous carriers."""
    return _summary(spark, data_dir, count_partial=True)


def cohort_summary_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variant summary split by registered sex, males having one copy of chrX."""
    return cohort.summary_by_sex(load(spark, data_dir, "calls"), load(spark, data_dir, "samples"))


def rare_variants_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summary joined to population frequencies, kept when rare or novel; stored by chr."""
    return materialize(spark, _rare(spark, data_dir), "rare_variants_job", "rare_variants", out_dir)


def annotated_rare_variants_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rare variants with per-transcript annotations and impact classes; stored by chr."""
    return materialize(spark, annotated_rare_variants(spark, data_dir), "annotated_rare_variants_job", "annotated_variants", out_dir)


def high_impact_rare_variants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole chain, storing each stage, and list the high-impact rare variants.

    Each stage is written and read back before the next starts, so the rare
    table, which both the annotation join and later reports read, is computed
    once and survives executor loss.
    """
    job = "high_impact_rare_variants"
    calls = load(spark, data_dir, "calls")
    require_min_rows(calls, 1, "calls")
    summary = materialize(spark, cohort.variant_summary(calls), job, "variant_summary", out_dir)
    rare = materialize(spark, cohort.rare_variants(summary, load(spark, data_dir, "population")), job, "rare_variants", out_dir)
    annotated = materialize(
        spark, cohort.annotated_variants(rare, load(spark, data_dir, "annotations")), job, "annotated_variants", out_dir
    )
    return cohort.high_impact(annotated)


def region_lookup(spark: SparkSession, data_dir: str, chr_: str = "chr1", start: int = 1, end: int = 50_000_000) -> DataFrame:
    """Annotated rare variants inside one range; the range filter reaches all three scans."""
    return cohort.restrict_region(annotated_rare_variants(spark, data_dir), chr_, start, end)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the summary, rare and annotated stages, the post-load check."""
    summary = _summary(spark, data_dir)
    rare = cohort.rare_variants(summary, load(spark, data_dir, "population"))
    annotated = cohort.annotated_variants(rare, load(spark, data_dir, "annotations"))

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    return count(summary, "variant_summary").unionByName(count(rare, "rare_variants")).unionByName(count(annotated, "annotated"))


def rare_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many summarised variants are rare, and how many rare variants are high impact.

    The three id sets are tagged and unioned, reduced to distinct (tag, id)
    pairs in one shuffle, then counted in a single global aggregate.
    """
    summary = _summary(spark, data_dir)
    rare = cohort.rare_variants(summary, load(spark, data_dir, "population"))
    annotated = cohort.annotated_variants(rare, load(spark, data_dir, "annotations"))
    tagged = (
        summary.select(F.lit("v").alias("tag"), "variant_id")
        .unionByName(rare.select(F.lit("r").alias("tag"), "variant_id"))
        .unionByName(cohort.high_impact(annotated).select(F.lit("h").alias("tag"), "variant_id"))
        .distinct()
    )
    counts = tagged.agg(
        F.count_if(F.col("tag") == "v").alias("n_variants"),
        F.count_if(F.col("tag") == "r").alias("n_rare"),
        F.count_if(F.col("tag") == "h").alias("n_high_impact"),
    )
    return counts.select(
        "n_variants", "n_rare", F.try_divide(F.col("n_rare"), F.col("n_variants")).alias("rare_share"), "n_high_impact"
    )


def gather_contig_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The variant summary kept as one shard per contig and read back as one table, every row kept.

    The shards are the folders of a table partitioned by chr, written in one
    pass over the calls; gathering them is one read, however many contigs there are.
    """
    return materialize(spark, _summary(spark, data_dir), "gather_contig_shards", "shards", out_dir)
