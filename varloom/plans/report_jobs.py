"""Reports over calls and annotations, call-set benchmarking and target-region restriction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.operators import annotation, calls, cohort, intervals, validation
from varloom.plans.common import materialize
from varloom.sources.tables import load


def distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique variant sites of the call table."""
    return calls.distinct_sites(load(spark, data_dir, "calls"))


def variant_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and substitution type of every distinct variant."""
    return calls.classify_variants(calls.distinct_sites(load(spark, data_dir, "calls")))


def locus_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct variants ranked in genome order."""
    return calls.locus_sort(spark, load(spark, data_dir, "calls"))


def restrict_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls on chr1-22 and chrX."""
    return cohort.restrict_contigs(load(spark, data_dir, "calls"))


def het_hom_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample het/hom-alt ratio over all calls."""
    return calls.het_hom_ratio(load(spark, data_dir, "calls"))


def pick_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most severe annotation per variant."""
    return annotation.pick_transcript(load(spark, data_dir, "annotations"))


def annotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation counts by consequence term, contig and biotype."""
    return annotation.annotation_summary(load(spark, data_dir, "annotations"))


def callset_benchmark_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Precision, recall and F1 per reference-material sample and variant type; writes per-call labels."""
    truth = load(spark, data_dir, "curated_calls")
    labels = validation.label_calls(validation.query_calls(load(spark, data_dir, "calls"), truth), truth)
    labels = materialize(spark, labels, "callset_benchmark_job", "labels", out_dir, partition_by="sample_id", cluster_by=("chr", "pos"))
    return validation.accuracy_metrics(labels)


def genotype_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference-material sample, the share of shared variants with the same genotype."""
    return validation.genotype_concordance(load(spark, data_dir, "calls"), load(spark, data_dir, "curated_calls"))


def restrict_to_exons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls inside exons of canonical transcripts."""
    regions = intervals.canonical_exons(load(spark, data_dir, "transcripts"))
    return intervals.restrict_to_regions(load(spark, data_dir, "calls"), regions)


def transcript_overlap(spark: SparkSession, data_dir: str, flank: int = 5000) -> DataFrame:
    """Distinct variants paired with the transcripts they touch or lie within ``flank`` bases of."""
    sites = calls.distinct_sites(load(spark, data_dir, "calls"))
    pairs = intervals.overlap_transcripts(sites, load(spark, data_dir, "transcripts"), flank)
    return pairs.select("chr", "pos", "ref", "alt", "transcript_id", "gene_id", "symbol", "biotype", "location", "exon", "intron")
