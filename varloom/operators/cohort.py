"""Cohort summaries: per-variant genotype counts, allele frequencies and the
population and annotation joins that turn them into rare, annotated variants.

All joins here use the four key columns ``chr, pos, ref, alt`` rather than
the ``variant_id`` string. The summary comes out of its aggregate hash
partitioned on exactly those columns, so the following sort-merge joins
reuse that partitioning and only the population and annotation tables are
shuffled. The string key is built once per output row at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.annotation import consequence_impact
from varloom.functions.variants import is_hom, is_het, variant_id
from varloom.schemas import ANNOTATED_VARIANT_COLUMNS, RARE_VARIANT_COLUMNS, VARIANT_SUMMARY_COLUMNS

KEY = ["chr", "pos", "ref", "alt"]


def filter_calls(calls: DataFrame, min_lad: int = 20) -> DataFrame:
    """Keep calls whose filter is exactly 'PASS' and whose allele depth sum reaches ``min_lad``.

    NULL filter or lad drops the row, as does any other spelling of PASS.
    Both predicates reach the Parquet scan as pushed filters.
    """
    return calls.where((F.col("filter") == "PASS") & (F.col("lad") >= min_lad))


def _mean(sum_col: str, n_col: str) -> Column:
    return F.try_divide(F.sum(sum_col), F.sum(n_col))


def genotype_counts(kept: DataFrame, count_partial: bool = False) -> DataFrame:
    """Per variant: distinct samples, hom and het rows, and mean lad, dp and gq.

    Two aggregation levels: first per (variant, sample), then per variant.
    Both levels combine map-side, so a variant carried by every sample, or a
    sample present at every variant, never lands whole in one task before
    being reduced; the distinct-sample count becomes a plain row count of
    the first level instead of an expand-based distinct aggregate.
    Repeated call rows count again in homs, hets and the means.
    """
    return _per_variant(_per_sample(kept, count_partial), KEY)


def _per_sample(kept: DataFrame, count_partial: bool = False) -> DataFrame:
    return kept.groupBy(*KEY, "sample_id").agg(
        F.count_if(is_hom("gt")).alias("homs"),
        F.count_if(is_het("gt", count_partial)).alias("hets"),
        F.count_if(F.col("gt") == "1").alias("single_alts"),
        F.sum("lad").alias("lad_sum"), F.count("lad").alias("lad_n"),
        F.sum("dp").alias("dp_sum"), F.count("dp").alias("dp_n"),
        F.sum("gq").alias("gq_sum"), F.count("gq").alias("gq_n"),
    )


def _per_variant(per_sample: DataFrame, keys: list[str]) -> DataFrame:
    return per_sample.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_samples"),
        F.sum("homs").alias("no_of_homs"),
        F.sum("hets").alias("no_of_hets"),
        F.sum("single_alts").alias("_single_alts"),
        _mean("lad_sum", "lad_n").alias("avg_lad"),
        _mean("dp_sum", "dp_n").alias("avg_dp"),
        _mean("gq_sum", "gq_n").alias("avg_gq"),
    )


def allele_frequency(counts: DataFrame) -> DataFrame:
    """allele_count = 2*homs + hets; cohort_af = allele_count / (2*total_samples), which can exceed 1."""
    ac = 2 * F.col("no_of_homs") + F.col("no_of_hets")
    return counts.withColumn("allele_count", ac).withColumn(
        "cohort_af", F.try_divide(F.col("allele_count"), 2 * F.col("total_samples"))
    )


def variant_summary(calls: DataFrame, min_lad: int = 20, count_partial: bool = False) -> DataFrame:
    """One row per variant of the passing calls, with the 13 summary columns.

    ``count_partial`` also counts one-ALT-one-missing genotypes ('1/.', './1')
    as heterozygous carriers.
    """
    summary = allele_frequency(genotype_counts(filter_calls(calls, min_lad), count_partial))
    return summary.withColumn("variant_id", variant_id()).select(*VARIANT_SUMMARY_COLUMNS)


def summary_by_sex(calls: DataFrame, samples: DataFrame, min_lad: int = 20) -> DataFrame:
    """The variant summary per variant and registered sex, with one allele per male on chrX.

    Males on chrX have no homs or hets there: each row with an ALT allele
    counts as one hemizygous carrier (``no_of_hemis``), and the allele number
    is the number of samples. A NULL sex, also of unregistered samples, is a
    group of its own.
    """
    registry = samples.select("sample_id", "sex").dropDuplicates(["sample_id"])
    per_sample = _per_sample(filter_calls(calls, min_lad)).join(registry, "sample_id", "left")
    counts = _per_variant(per_sample, [*KEY, "sex"])
    one_copy = F.coalesce((F.col("sex") == "M") & (F.col("chr") == "chrX"), F.lit(False))
    none = F.lit(0).cast("long")
    homs, hets = F.col("no_of_homs"), F.col("no_of_hets")
    split = counts.select(
        variant_id().alias("variant_id"), *KEY, "sex", "total_samples",
        F.when(one_copy, none).otherwise(homs).alias("no_of_homs"),
        F.when(one_copy, none).otherwise(hets).alias("no_of_hets"),
        F.when(one_copy, homs + hets + F.col("_single_alts")).otherwise(none).alias("no_of_hemis"),
        "avg_lad", "avg_dp", "avg_gq",
        F.when(one_copy, F.col("total_samples")).otherwise(2 * F.col("total_samples")).alias("_allele_number"),
    )
    count = 2 * F.col("no_of_homs") + F.col("no_of_hets") + F.col("no_of_hemis")
    return split.withColumn("allele_count", count).withColumn("allele_number", F.col("_allele_number")).drop("_allele_number").withColumn(
        "cohort_af", F.try_divide(F.col("allele_count"), F.col("allele_number"))
    )


def population_lookup(population: DataFrame) -> DataFrame:
    """Key the population table and rename its frequencies for the output."""
    return population.select(
        *KEY,
        F.lit(True).alias("_matched"),
        F.col("af_joint").alias("_af_joint"),
        F.col("af_afr").alias("gnomad_af_afr"),
        F.col("af_amr").alias("gnomad_af_amr"),
        F.col("af_eas").alias("gnomad_af_eas"),
        F.col("af_nfe").alias("gnomad_af_nfe"),
        F.col("af_sas").alias("gnomad_af_sas"),
        F.col("ac").alias("gnomad_ac"),
        F.col("an").alias("gnomad_an"),
        F.col("nhomalt").alias("gnomad_nhomalt"),
    )


def rare_variants(summary: DataFrame, population: DataFrame, max_af: float = 0.01) -> DataFrame:
    """Attach population frequencies and keep rare or novel variants.

    Left join: a summary row pairs with every population row of its key
    (repeated keys repeat it) or stays alone. The rare filter runs above the
    join and never on the population alone, otherwise common variants would
    look novel. Kept: af_joint < ``max_af`` or NULL; exactly ``max_af`` drops.
    A matched row with NULL af_joint is kept with 0.0 and is not novel.
    """
    joined = summary.join(population_lookup(population), KEY, "left")
    rare = joined.where(F.col("_af_joint").isNull() | (F.col("_af_joint") < F.lit(max_af)))
    return rare.select(
        *VARIANT_SUMMARY_COLUMNS,
        F.coalesce(F.col("_af_joint"), F.lit(0.0)).alias("gnomad_af_joint"),
        "gnomad_af_afr", "gnomad_af_amr", "gnomad_af_eas", "gnomad_af_nfe", "gnomad_af_sas",
        "gnomad_ac", "gnomad_an", "gnomad_nhomalt",
        F.col("_matched").isNull().alias("is_novel"),
    ).select(*RARE_VARIANT_COLUMNS)


def _missing_to_null(c: str) -> Column:
    return F.nullif(F.nullif(F.col(c), F.lit(".")), F.lit(""))


def annotation_lookup(annotations: DataFrame) -> DataFrame:
    """Key the consequence table and rename the fields that reach the output.

    '.' and empty text are missing values in the consequence export.
    """
    s = _missing_to_null
    return annotations.select(
        F.col("chrom").alias("chr"), "pos", "ref", "alt",
        s("consequence").alias("consequence"),
        s("symbol").alias("gene_symbol"),
        s("gene").alias("gene_id"),
        s("feature").alias("transcript_id"),
        s("biotype").alias("biotype"),
        s("hgvsc").alias("hgvsc"),
        s("hgvsp").alias("hgvsp"),
        s("protein_position").alias("protein_position"),
        s("amino_acids").alias("amino_acids"),
        "cadd_phred", "revel",
        s("polyphen").alias("polyphen"),
        s("sift").alias("sift"),
        s("clin_sig").alias("clinvar_significance"),
    )


def annotated_variants(rare: DataFrame, annotations: DataFrame) -> DataFrame:
    """Attach per-transcript annotations (one-to-many) and classify each consequence.

    Unannotated rare variants stay with NULL annotation columns and the
    'modifier' class.
    """
    base = rare.drop("gnomad_ac", "gnomad_an", "gnomad_nhomalt")
    joined = base.join(annotation_lookup(annotations), KEY, "left")
    return joined.withColumn("consequence_impact", consequence_impact("consequence")).select(*ANNOTATED_VARIANT_COLUMNS)


def high_impact(annotated: DataFrame) -> DataFrame:
    """Annotated rows whose consequence is high impact."""
    return annotated.where(F.col("consequence_impact") == "high_impact")


def restrict_region(df: DataFrame, chr_: str, start: int, end: int | None = None) -> DataFrame:
    """Rows on ``chr_`` with ``start <= pos <= end`` (a single position when ``end`` is None).

    On a table partitioned by chr this prunes to one folder and the
    position bounds prune row groups by their statistics.
    """
    stop = start if end is None else end
    return df.where((F.col("chr") == chr_) & F.col("pos").between(start, stop))


def restrict_contigs(df: DataFrame, contigs: list[str] | None = None, chr_col: str = "chr") -> DataFrame:
    """Keep rows on the analysed contigs (chr1-22 and chrX by default), exact text match."""
    from varloom.functions.variants import DEFAULT_CONTIGS

    return df.where(F.col(chr_col).isin(contigs or DEFAULT_CONTIGS))
