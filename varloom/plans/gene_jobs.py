"""Gene-level reports over rare high-impact variants: disease candidates and burden."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators import cohort, genes, qc
from varloom.plans.common import checkpointed, materialize
from varloom.plans.flagship import annotated_rare_variants
from varloom.sources.tables import load


def _carried(spark: SparkSession, data_dir: str) -> DataFrame:
    damaging = cohort.high_impact(annotated_rare_variants(spark, data_dir))
    return genes.carried_in_genes(load(spark, data_dir, "calls"), damaging)


def disease_candidates_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sample, the rare high-impact variants that fit how a disease gene is inherited; stored as a table."""
    candidates = genes.disease_candidates(
        _carried(spark, data_dir), load(spark, data_dir, "clinical_genes"), load(spark, data_dir, "samples")
    )
    return materialize(
        spark, candidates, "disease_candidates_job", "candidates", out_dir, partition_by=None, cluster_by=("sample_id", "gene_symbol")
    )


def gene_burden_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene, rare high-impact variants and their carriers among samples with a passing QC report.

    Rarity and impact come from the whole cohort; only the carriers are restricted.
    """
    reports = qc.apply_gate(qc.import_qc_reports(load(spark, data_dir, "qc_metrics")))
    passing = reports.where(F.col("qc_status")).select("sample_id").distinct()
    carried = _carried(spark, data_dir).join(passing, "sample_id", "left_semi")
    return genes.gene_burden(checkpointed(spark, carried))
