"""Variants grouped by the gene they damage: who carries them, and how many each gene has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varloom.functions.variants import is_carrier, is_hom, variant_id
from varloom.operators.cohort import KEY, filter_calls


def carried_in_genes(calls: DataFrame, annotated: DataFrame) -> DataFrame:
    """One row per sample, variant and gene: sample_id, variant_id, gene_symbol, homozygous.

    A carrier has a passing call with an ALT allele; ``homozygous`` says that
    one of its calls is homozygous. Rows of ``annotated`` without a gene are
    left out. Repeated rows of either table change nothing.
    """
    in_gene = annotated.where(F.col("gene_symbol").isNotNull()).select(*KEY, "gene_symbol").distinct()
    carriers = filter_calls(calls).where(is_carrier("gt")).select(*KEY, "sample_id", is_hom("gt").alias("_hom"))
    joined = carriers.join(in_gene, KEY)
    return joined.groupBy("sample_id", variant_id().alias("variant_id"), "gene_symbol").agg(F.bool_or("_hom").alias("homozygous"))


def disease_candidates(carried: DataFrame, clinical_genes: DataFrame, samples: DataFrame) -> DataFrame:
    """Carried variants that fit the inheritance of a disease gene, with phenotype and patient.

    'AR' needs a homozygous variant or two different ones in the gene; 'XL' a
    homozygous variant or a male sample; any other inheritance keeps all.
    """
    in_sample_gene = Window.partitionBy("sample_id", "gene_symbol")
    counted = carried.withColumn("variants_in_gene", F.count(F.lit(1)).over(in_sample_gene))
    diseases = clinical_genes.select("gene_symbol", "phenotype", "inheritance").distinct()
    registry = samples.select("sample_id", "patient_id", "sex").dropDuplicates(["sample_id"])
    joined = counted.join(diseases, "gene_symbol").join(registry, "sample_id", "left")
    male = F.coalesce(F.col("sex") == "M", F.lit(False))
    fits = (
        F.when(F.col("inheritance") == "AR", F.col("homozygous") | (F.col("variants_in_gene") >= 2))
        .when(F.col("inheritance") == "XL", F.col("homozygous") | male)
        .otherwise(True)
    )
    return joined.where(fits).select(
        "sample_id", "patient_id", "variant_id", "gene_symbol", "phenotype", "inheritance", "homozygous", "variants_in_gene"
    )


def gene_burden(carried: DataFrame) -> DataFrame:
    """Per gene: different variants carried, carriers, and carriers with both copies hit.

    Both copies count as hit by a homozygous variant or by two different ones.
    Variants and carriers are each reduced per gene in two steps, so a gene
    with very many carriers is never gathered in one task.
    """
    variants = carried.select("gene_symbol", "variant_id").distinct().groupBy("gene_symbol").agg(F.count(F.lit(1)).alias("n_variants"))
    per_sample = carried.groupBy("gene_symbol", "sample_id").agg(
        (F.bool_or("homozygous") | (F.count(F.lit(1)) >= 2)).alias("_both")
    )
    samples = per_sample.groupBy("gene_symbol").agg(
        F.count(F.lit(1)).alias("n_carriers"), F.count_if(F.col("_both")).alias("n_biallelic")
    )
    return variants.join(samples, "gene_symbol").select("gene_symbol", "n_variants", "n_carriers", "n_biallelic")
