"""Score and clinical lookups attached to annotated variants from separately supplied tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["chr", "pos", "ref", "alt"]


def annotate_scores(
    pairs: DataFrame,
    population: DataFrame | None = None,
    clinical: DataFrame | None = None,
    cadd: DataFrame | None = None,
    revel: DataFrame | None = None,
    protein: DataFrame | None = None,
) -> DataFrame:
    """Attach population AFs, max AF, clinical significance, CADD, REVEL, PolyPhen and SIFT.

    Every score table is reduced to one row per key before its left join,
    so a repeated catalogue entry never multiplies annotation rows. Absent
    tables leave their columns NULL.

    population: chr, pos, ref, alt, gnomad_af, gnomad_afr_af, gnomad_amr_af,
    gnomad_eas_af, gnomad_nfe_af, gnomad_sas_af. clinical: key + clin_sig.
    cadd: key + cadd_phred. revel: key + revel. protein: key + transcript_id,
    polyphen, sift.
    """
    pop_cols = ["gnomad_af", "gnomad_afr_af", "gnomad_amr_af", "gnomad_eas_af", "gnomad_nfe_af", "gnomad_sas_af"]
    out = pairs
    if population is not None:
        out = out.join(population.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in pop_cols]), KEY, "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(c) for c in pop_cols])
    out = out.withColumn("max_af", F.greatest(*[F.col(c) for c in pop_cols[1:]]))

    def attach(df: DataFrame, table: DataFrame | None, col: str, dtype: str, keys: list[str]) -> DataFrame:
        if table is None:
            return df.withColumn(col, F.lit(None).cast(dtype))
        return df.join(table.groupBy(*keys).agg(F.max(col).alias(col)), keys, "left")

    out = attach(out, clinical, "clin_sig", "string", KEY)
    out = attach(out, cadd, "cadd_phred", "double", KEY)
    out = attach(out, revel, "revel", "double", KEY)
    if protein is not None:
        prot = protein.groupBy(*KEY, "transcript_id").agg(F.max("polyphen").alias("polyphen"), F.max("sift").alias("sift"))
        out = out.join(prot, KEY + ["transcript_id"], "left")
    else:
        out = out.withColumn("polyphen", F.lit(None).cast("string")).withColumn("sift", F.lit(None).cast("string"))
    return out


def annotate_clinical(annotated: DataFrame, by_variant: DataFrame, by_gene: DataFrame) -> DataFrame:
    """Add variant-level significance and condition, and gene-level phenotype and inheritance.

    by_variant (variant_id, significance, condition) is folded to one row
    per variant (distinct values joined with ';') and left-joined on
    variant_id. by_gene (gene_symbol, phenotype, inheritance) is folded per
    gene; Spark picks the join by the tables' sizes.
    """
    v = by_variant.groupBy("variant_id").agg(
        F.array_join(F.array_sort(F.collect_set("significance")), ";").alias("clinical_significance"),
        F.array_join(F.array_sort(F.collect_set("condition")), ";").alias("clinical_condition"),
    )
    g = by_gene.groupBy("gene_symbol").agg(
        F.array_join(F.array_sort(F.collect_set("phenotype")), ";").alias("gene_phenotype"),
        F.array_join(F.array_sort(F.collect_set("inheritance")), ";").alias("gene_inheritance"),
    )
    out = annotated.join(v, "variant_id", "left")
    return out.join(g, "gene_symbol", "left")
