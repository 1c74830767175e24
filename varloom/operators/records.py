"""Per-record checks and statistics over gVCF and VCF records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.variants import has_real_alt, is_real_alt, is_transition, variant_class


def drop_reference_blocks(records: DataFrame) -> DataFrame:
    """Records with at least one real ALT; reference blocks and NULL or empty ALT lists drop."""
    return records.where(has_real_alt("alts"))


def _real_alts():
    return F.filter(F.col("alts"), lambda a: is_real_alt(a))


def _count_alts(pred) -> F.Column:
    return F.coalesce(F.size(F.filter(_real_alts(), pred)), F.lit(0))


def allele_class_counts(records: DataFrame) -> DataFrame:
    """Per record: real-ALT counts by class, without exploding the ALT list."""
    ref = F.col("ref")

    def snp(a):
        return variant_class(ref, a) == "SNP"

    return records.select(
        "*",
        has_real_alt("alts").alias("_has_alt"),
        _count_alts(snp).alias("_snps"),
        _count_alts(lambda a: variant_class(ref, a) == "MNP").alias("_mnps"),
        _count_alts(lambda a: variant_class(ref, a) == "INDEL").alias("_indels"),
        _count_alts(lambda a: snp(a) & is_transition(ref, a)).alias("_ts"),
        _count_alts(lambda a: snp(a) & ~is_transition(ref, a)).alias("_tv"),
    )


def variant_stats(records: DataFrame) -> DataFrame:
    """Per sample: variant records, ALT alleles by class, transitions, transversions and Ts/Tv."""
    c = allele_class_counts(records)
    return c.groupBy("sample_id").agg(
        F.count_if("_has_alt").alias("n_records"),
        F.sum("_snps").cast("long").alias("n_snps"),
        F.sum("_mnps").cast("long").alias("n_mnps"),
        F.sum("_indels").cast("long").alias("n_indels"),
        F.sum("_ts").cast("long").alias("n_transitions"),
        F.sum("_tv").cast("long").alias("n_transversions"),
    ).withColumn("tstv", F.try_divide(F.col("n_transitions"), F.col("n_transversions")))


def implausible_tstv(ratio: Column) -> Column:
    """Whether a Ts/Tv ratio is below 1 or at least 6; NULL without a ratio."""
    return F.when(ratio.isNotNull(), (ratio < 1) | (ratio >= 6))


def tstv_warning(records: DataFrame) -> DataFrame:
    """Per sample Ts/Tv with a warning when the ratio is below 1 or at least 6; never fails."""
    s = variant_stats(records)
    ratio = F.col("ratio")
    return s.select(
        "sample_id",
        F.col("n_transitions").alias("ts"),
        F.col("n_transversions").alias("tv"),
        F.col("tstv").alias("ratio"),
    ).withColumn("warning", implausible_tstv(ratio))


def transform_counts(records: DataFrame) -> DataFrame:
    """One row: non-reference records before splitting, records after, and multi-allelic records."""
    n_real = F.size(_real_alts())
    return records.agg(
        F.count_if(has_real_alt("alts")).alias("records_before"),
        F.coalesce(F.sum(F.when(has_real_alt("alts"), n_real)), F.lit(0)).cast("long").alias("records_after"),
        F.count_if(F.coalesce(n_real >= 2, F.lit(False))).alias("multiallelic_records"),
    )


def cohort_size(records: DataFrame, min_samples: int = 1) -> DataFrame:
    """One row: distinct samples and whether there are at least ``min_samples``."""
    return records.agg(F.countDistinct("sample_id").alias("n_samples")).withColumn(
        "ok", F.col("n_samples") >= F.lit(min_samples)
    )
