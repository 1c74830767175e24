"""Normalization jobs: split multi-allelic gVCF records, left-align against the genome, check REF alleles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.variants import locus_order
from varloom.operators import alleles, genome, records, validation
from varloom.plans.common import checkpointed, materialize
from varloom.session import stage_path
from varloom.sources.tables import load


def decompose_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gVCF record and real ALT, with recoded GT, AD and PL."""
    return alleles.decompose(load(spark, data_dir, "gvcf"))


def left_align_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decomposed records with their leftmost, shortest form against the genome."""
    dec = alleles.decompose(load(spark, data_dir, "gvcf"))
    aligned = alleles.left_align(spark, dec, load(spark, data_dir, "genome"))
    return aligned.select("sample_id", "chr", "pos", "ref", "alt", "norm_pos", "norm_ref", "norm_alt")


def reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every gVCF record's REF against the genome."""
    checked = genome.reference_check(load(spark, data_dir, "gvcf"), load(spark, data_dir, "genome"))
    return checked.select("sample_id", "chr", "pos", "ref", "status")


def genome_tiles_flank(spark: SparkSession, data_dir: str, flank: int = 100) -> DataFrame:
    """Genome tiles with ``flank`` bases of each neighbouring tile."""
    return genome.tiles_with_flank(load(spark, data_dir, "genome"), flank).select(
        "chr", "tile", "start", "flanked_start", "flanked_seq"
    )


def genotype_from_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genotype and quality called from each gVCF record's likelihoods."""
    return alleles.genotype_from_likelihoods(load(spark, data_dir, "gvcf"))


def normalize_callset(spark: SparkSession, gvcf: DataFrame, genome_tiles: DataFrame) -> DataFrame:
    """Split and normalize variant records: sample_id, chr, pos, ref, alt, gt, ref_mismatch."""
    dec = alleles.decompose(gvcf)
    aligned = alleles.left_align(spark, dec, genome_tiles)
    return aligned.select(
        "sample_id", "chr",
        F.col("norm_pos").alias("pos"), F.col("norm_ref").alias("ref"), F.col("norm_alt").alias("alt"),
        "gt", "ref_mismatch",
    )


def normalized_benchmark_job(spark: SparkSession, data_dir: str, truth_sample: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Precision, recall and F1 of every sample against ``truth_sample`` (by default the first by name), whatever the spelling.

    Records of all samples are split and left-aligned first, and only calls inside
    the truth sample's records and reference blocks count. Writes the label of
    every call with its original spelling.
    """
    gvcf = load(spark, data_dir, "gvcf")
    truth_sample = truth_sample or gvcf.agg(F.min("sample_id")).first()[0]
    is_truth = F.col("sample_id") == truth_sample
    aligned = alleles.left_align(spark, alleles.decompose(gvcf), load(spark, data_dir, "genome"))
    calls = checkpointed(spark, aligned.select(
        "sample_id", "chr", F.col("norm_pos").alias("pos"), F.col("norm_ref").alias("ref"), F.col("norm_alt").alias("alt"), "gt",
        F.col("pos").alias("called_pos"), F.col("ref").alias("called_ref"), F.col("alt").alias("called_alt"),
    ))
    # Samples without any variant record still miss the whole truth set.
    samples = gvcf.where(~is_truth).select("sample_id").distinct()
    query = samples.join(calls, "sample_id", "left")
    confident = gvcf.where(is_truth).select("chr", F.col("pos").alias("start"), "end")
    labels = validation.label_normalized_calls(query, calls.where(is_truth), confident)
    labels = materialize(spark, labels, "normalized_benchmark_job", "labels", out_dir, partition_by="sample_id", cluster_by=("chr", "pos"))
    return validation.accuracy_metrics(labels)


def normalize_callset_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, normalize and report: record counts at each step, per-sample stats and Ts/Tv warnings.

    Writes the normalized records in genome order plus the three reports.
    """
    gvcf = load(spark, data_dir, "gvcf")
    base = out_dir.rstrip("/") if out_dir else stage_path(spark, "normalize_callset_job", "")
    normalized = checkpointed(spark, normalize_callset(spark, gvcf, load(spark, data_dir, "genome")))
    normalized.orderBy(*locus_order()).write.mode("overwrite").parquet(f"{base}/normalized")
    out = spark.read.schema(normalized.schema).parquet(f"{base}/normalized")
    def count(df: DataFrame, step: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_records")).select(F.lit(step).alias("step"), "n_records")

    counts = (
        count(records.drop_reference_blocks(gvcf), "before_split")
        .unionByName(count(alleles.decompose(gvcf), "after_split"))
        .unionByName(count(out, "after_normalize"))
    )
    counts.coalesce(1).write.mode("overwrite").parquet(f"{base}/transform_counts")
    variants = gvcf.where(F.col("alts").isNotNull())
    records.variant_stats(variants).write.mode("overwrite").parquet(f"{base}/variant_stats")
    records.tstv_warning(variants).write.mode("overwrite").parquet(f"{base}/tstv_warning")
    return out
