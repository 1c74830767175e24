"""Sample QC jobs: per-sample metrics from gVCFs and reads, the gate, cohort summaries, manifests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators import alignments, qc, records
from varloom.plans.common import checkpointed, materialize, require_min_rows
from varloom.session import stage_path
from varloom.sources.listing import cohort_manifest, list_gvcfs
from varloom.sources.qc_reports import read_qc_reports
from varloom.sources.tables import load, table_path
from varloom.sources.writers import write_tsv
from varloom.streaming.qc_reports import gate_report_table

GVCF_PREFIX = "/data/gvcf"


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.import_qc_reports(load(spark, data_dir, "qc_metrics"))


def qc_report_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gathered QC reports as typed rows, the mapping rate parsed from percent text."""
    return _reports(spark, data_dir)


def sample_qc_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per report with the whole-genome limits, failed checks in fixed order."""
    return qc.apply_gate(_reports(spark, data_dir)).select("sample_id", "report_path", "qc_status", "fail_reasons")


def assay_aware_qc_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per report, exome limits for WES samples and whole-genome limits otherwise."""
    gated = qc.apply_assay_gate(_reports(spark, data_dir), load(spark, data_dir, "samples"))
    return gated.select("sample_id", "report_path", "qc_status", "fail_reasons")


def qc_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed reports per reason, each report counted once under each of its reasons."""
    return qc.failure_breakdown(qc.apply_gate(qc.one_per_report(_reports(spark, data_dir))))


def pass_manifest(spark: SparkSession, data_dir: str, prefix: str = GVCF_PREFIX, out_dir: str | None = None) -> DataFrame:
    """Manifest of passing reports with gVCF and index paths, written as TSV with a header."""
    manifest = qc.pass_manifest(qc.apply_gate(_reports(spark, data_dir)), prefix)
    path = f"{out_dir.rstrip('/')}/manifest" if out_dir else stage_path(spark, "pass_manifest", "manifest")
    write_tsv(manifest, path, single_file=True)
    return manifest


def cohort_qc_job(spark: SparkSession, data_dir: str, prefix: str = GVCF_PREFIX, out_dir: str | None = None) -> DataFrame:
    """Gate every report once, summarise the cohort, write the failure breakdown and the manifest.

    The gated reports are checkpointed once because three outputs read them.
    """
    reports = _reports(spark, data_dir)
    require_min_rows(reports, 1, "qc reports")
    gated = checkpointed(spark, qc.apply_gate(qc.one_per_report(reports)))
    base = out_dir.rstrip("/") if out_dir else stage_path(spark, "cohort_qc_job", "")
    write_tsv(qc.failure_breakdown(gated), f"{base}/failure_breakdown", single_file=True)
    write_tsv(qc.pass_manifest(gated, prefix), f"{base}/manifest", single_file=True)
    return qc.cohort_summary(gated)


def gather_report_files(spark: SparkSession, folder: str, prefix: str = GVCF_PREFIX, out_dir: str | None = None) -> DataFrame:
    """Gate every '*.qc_summary.tsv' report file under ``folder``; writes the cohort table and the manifest.

    ``report_path`` is the file's path below ``folder``. Fails when there is no report file.
    """
    reports = qc.import_qc_reports(read_qc_reports(spark, folder, "*.qc_summary.tsv", below=folder))
    gated = materialize(
        spark, qc.apply_gate(reports).select(*qc.REPORT_COLUMNS, "qc_status", "fail_reasons"),
        "gather_report_files", "reports", out_dir, partition_by=None, cluster_by=("report_path",),
    )
    require_min_rows(gated, 1, "QC report files")
    path = f"{out_dir.rstrip('/')}/manifest" if out_dir else stage_path(spark, "gather_report_files", "manifest")
    write_tsv(qc.pass_manifest(gated, prefix), path, single_file=True)
    return gated


def streaming_qc_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gate the QC report table as a stream, one decision per report.

    A rerun with the same ``out_dir`` (by default one per data folder) only
    gates what arrived since.
    """
    table = table_path(data_dir, "qc_metrics")
    base = out_dir.rstrip("/") if out_dir else stage_path(spark, "streaming_qc_gate", hashlib.sha256(table.encode()).hexdigest()[:16])
    return gate_report_table(spark, table, f"{base}/decisions", f"{base}/checkpoint")


def flagstat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample read counts by flag and the mapping rate."""
    return alignments.flagstat(load(spark, data_dir, "reads"))


def alignment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample summary of primary mapped reads."""
    return alignments.alignment_stats(load(spark, data_dir, "reads"))


def read_depth_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read depth as maximal constant-depth runs per sample and contig."""
    return alignments.read_depth_runs(load(spark, data_dir, "reads"))


def mean_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample mean depth over covered positions."""
    return alignments.mean_coverage(load(spark, data_dir, "reads"))


def territory_coverage(spark: SparkSession, reads: DataFrame, regions: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per sample, depth over the whole territory that ``regions`` (chr, start, end) make up; writes the uncovered runs."""
    territory = checkpointed(spark, alignments.merged_territory(regions))
    covered = checkpointed(spark, alignments.depth_in_territory(reads, territory))
    samples = reads.select("sample_id").distinct()
    materialize(spark, alignments.uncovered_runs(samples, covered, territory), "territory_coverage_job", "uncovered", out_dir, cluster_by=("sample_id", "start"))
    return alignments.territory_coverage(samples, covered, territory)


def territory_coverage_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coverage of the genome slice that the data folder holds, positions without reads included."""
    regions = load(spark, data_dir, "genome").select("chr", "start", (F.col("start") + F.length("seq") - 1).alias("end"))
    return territory_coverage(spark, load(spark, data_dir, "reads"), regions, out_dir)


def variant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample allele counts by class and Ts/Tv from gVCF records."""
    return records.variant_stats(load(spark, data_dir, "gvcf"))


def tstv_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample Ts/Tv plausibility warning."""
    return records.tstv_warning(load(spark, data_dir, "gvcf"))


def drop_reference_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """gVCF variant records only."""
    return records.drop_reference_blocks(load(spark, data_dir, "gvcf"))


def transform_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts before and after splitting multi-allelic records."""
    return records.transform_counts(load(spark, data_dir, "gvcf"))


def cohort_size_check(spark: SparkSession, data_dir: str, min_samples: int = 1) -> DataFrame:
    """Distinct samples in the gVCFs; raises when fewer than ``min_samples``."""
    checked = records.cohort_size(load(spark, data_dir, "gvcf"), min_samples)
    row = checked.collect()[0]
    if not row["ok"]:
        raise ValueError(f"only {row['n_samples']} samples found, {min_samples} required")
    return checked


def sample_metrics(gvcf: DataFrame, reads: DataFrame) -> DataFrame:
    """Per-sample QC metrics from gVCF records and reads, one row per sample in either.

    Three per-sample aggregates (coverage, mapping rate, Ts/Tv with record
    count) are full-outer-joined on sample_id; a metric a sample lacks stays
    NULL rather than zero.
    """
    cov = alignments.mean_coverage(reads).select("sample_id", "mean_coverage")
    mapping = alignments.flagstat(reads).select("sample_id", "mapping_rate")
    stats = records.allele_class_counts(gvcf).groupBy("sample_id").agg(
        F.try_divide(F.sum("_ts"), F.sum("_tv")).alias("tstv_ratio"),
        F.count(F.lit(1)).alias("n_variants"),
    )
    joined = cov.join(mapping, "sample_id", "full").join(stats, "sample_id", "full")
    return joined.select("sample_id", "mean_coverage", "mapping_rate", "tstv_ratio", "n_variants")


def sample_qc_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-sample metrics and gate; writes one tab-separated report per sample with a header."""
    metrics = sample_metrics(load(spark, data_dir, "gvcf"), load(spark, data_dir, "reads"))
    gated = checkpointed(spark, qc.apply_gate(metrics).select(
        "sample_id", "mean_coverage", "mapping_rate", "tstv_ratio", "n_variants", "qc_status", "fail_reasons"
    ))
    path = f"{out_dir.rstrip('/')}/reports" if out_dir else stage_path(spark, "sample_qc_job", "reports")
    report = gated.withColumn("fail_reasons", F.array_join("fail_reasons", ",")).withColumn("report", F.col("sample_id"))
    (
        report.repartition("report").write.mode("overwrite").partitionBy("report")
        .option("sep", "\t").option("header", True).option("nullValue", "").csv(path)
    )
    return gated


def gvcf_manifest(spark: SparkSession, root: str, min_samples: int = 1, out_path: str | None = None) -> DataFrame:
    """List gVCFs under ``root``, check the cohort size, write the sorted manifest as TSV."""
    manifest = checkpointed(spark, cohort_manifest(list_gvcfs(spark, root)))
    require_min_rows(manifest, min_samples, "gVCF listing")
    write_tsv(manifest, out_path or stage_path(spark, "gvcf_manifest", "manifest"), single_file=True)
    return manifest
