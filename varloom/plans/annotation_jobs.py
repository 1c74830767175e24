"""Annotation jobs: consequences from gene models, score and clinical lookups, the clinical export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.variants import is_carrier
from varloom.operators import calls, consequence, intervals
from varloom.operators.annotation import split_csq
from varloom.operators.cohort import KEY, filter_calls
from varloom.plans.common import checkpointed, materialize
from varloom.plans.flagship import annotated_rare_variants
from varloom.schemas import ANNOTATED_VARIANT_COLUMNS
from varloom.session import stage_path
from varloom.sources import vcf
from varloom.sources.tables import load
from varloom.sources.text_tables import write_annotation_table

PAIR_COLUMNS = [
    "chr", "pos", "ref", "alt", "transcript_id", "gene_id", "symbol", "biotype", "location", "exon", "intron",
    "consequence", "cdna_position", "cds_position", "protein_position", "amino_acids", "codons", "hgvsc", "hgvsp",
]

SCORE_COLUMNS = ["clin_sig", "cadd_phred", "revel", "polyphen", "sift"]
SITE_ANNOTATION_COLUMNS = [
    "chr", "pos", "ref", "alt", "transcript_id", "gene_id", "symbol", "biotype", "exon", "intron", "consequence",
    "cdna_position", "cds_position", "protein_position", "codons", "amino_acids", "hgvsc", "hgvsp",
    "clin_sig", "cadd_phred", "revel", "max_af", "polyphen", "sift",
]


def predict_consequences(spark: SparkSession, sites: DataFrame, transcripts: DataFrame, genome: DataFrame, flank: int = 5000) -> DataFrame:
    """Variant-transcript pairs with consequence terms, positions, codons, amino acids and HGVS."""
    pairs = intervals.overlap_transcripts(sites, transcripts, flank)
    return consequence.predict(pairs, consequence.coding_sequences(transcripts, genome)).select(*PAIR_COLUMNS)


def consequence_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consequences of every distinct called variant on every nearby transcript."""
    sites = calls.distinct_sites(load(spark, data_dir, "calls"))
    return predict_consequences(spark, sites, load(spark, data_dir, "transcripts"), load(spark, data_dir, "genome"))


def annotate_sites(sites: DataFrame, transcripts: DataFrame, cds: DataFrame, site_scores: DataFrame, population: DataFrame) -> DataFrame:
    """Every site with its transcripts, consequences, predictor scores and largest population frequency.

    Scores join the distinct sites before transcripts multiply them. A site
    without a transcript gives one 'intergenic_variant' row.
    """
    known = site_scores.select(*KEY, *SCORE_COLUMNS).dropDuplicates(KEY)
    frequencies = [c for c in population.columns if c.startswith("af_")]
    max_af = population.groupBy(*KEY).agg(F.max(F.greatest(*frequencies)).alias("max_af"))
    scored = sites.join(known, KEY, "left").join(max_af, KEY, "left")
    pairs = consequence.predict(intervals.overlap_transcripts(sites, transcripts), cds=cds).select(*PAIR_COLUMNS)
    joined = scored.join(pairs, KEY, "left")
    return joined.withColumn("consequence", F.coalesce("consequence", F.lit("intergenic_variant"))).select(*SITE_ANNOTATION_COLUMNS)


def site_annotation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annotate each distinct called site once against the gene models and score tables; stored by chr."""
    sites = checkpointed(spark, calls.distinct_sites(load(spark, data_dir, "calls")))
    tables = [load(spark, data_dir, name) for name in ("transcripts", "cds", "scores", "population")]
    return materialize(spark, annotate_sites(sites, *tables), "site_annotation_job", "annotations", out_dir)


def read_annotated_vcf(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The lines (chrom, pos, id, ref, alt) of annotated VCF text under ``path``, and one typed row per CSQ entry.

    The header's CSQ declaration names the order of the fields. Records have one ALT each.
    """
    declared = vcf.read_vcf_header(spark, path).where(F.col("csq_fields").isNotNull()).select("csq_fields").first()
    if declared is None:
        raise ValueError(f"no CSQ declaration in the VCF header under {path}")
    fields = [name.strip().lower() for name in declared[0]]
    lines = vcf.read_vcf(spark, path, header=path).select(
        F.col("chr").alias("chrom"), "pos", F.nullif("id", F.lit(".")).alias("id"), "ref", F.array_join("alts", ",").alias("alt"),
        F.element_at("info", F.lit("CSQ")).alias("csq"),
    )
    return lines.drop("csq"), split_csq(lines, fields=fields, encoded=True)


def update_annotations(spark: SparkSession, data_dir: str, vcf_path: str, out_dir: str | None = None) -> DataFrame:
    """Keep the annotations of an annotated VCF and annotate only the called variants that it lacks.

    ``source`` tells 'vcf' rows from 'new' ones; no variant has both. The whole
    result is also written as the 31-column annotation table.
    """
    job = "update_annotations"
    lines, entries = read_annotated_vcf(spark, vcf_path)
    known = lines.select(F.col("chrom").alias("chr"), "pos", "ref", "alt")
    missing = checkpointed(spark, calls.distinct_sites(load(spark, data_dir, "calls")).join(known, KEY, "left_anti"))
    tables = [load(spark, data_dir, name) for name in ("transcripts", "cds", "scores", "population")]
    names = {"chr": "chrom", "gene_id": "gene", "transcript_id": "feature"}
    new = annotate_sites(missing, *tables).withColumnsRenamed(names).withColumn("source", F.lit("new"))
    both = entries.withColumn("source", F.lit("vcf")).unionByName(new, allowMissingColumns=True)
    stored = materialize(spark, both, job, "annotations", out_dir, partition_by="chrom")
    write_annotation_table(stored, f"{out_dir.rstrip('/')}/annotation_table" if out_dir else stage_path(spark, job, "annotation_table"))
    return stored.withColumnsRenamed({v: k for k, v in names.items()}).select(*SITE_ANNOTATION_COLUMNS, "source")


def export_clinical(annotated: DataFrame, call_rows: DataFrame, samples: DataFrame, min_lad: int = 20) -> DataFrame:
    """Annotated rows paired with each carrier call of the same variant, plus patient and call date.

    Carrier calls: filter exactly 'PASS', lad >= ``min_lad`` and a het or
    hom-alt genotype. Annotated rows without a carrier are not exported.
    The sample registry has one row per sample, so its join never
    multiplies rows.
    """
    carriers = call_rows.where((F.col("filter") == "PASS") & (F.col("lad") >= min_lad) & is_carrier("gt")).select(
        "chr", "pos", "ref", "alt", "sample_id"
    )
    joined = annotated.join(carriers, ["chr", "pos", "ref", "alt"], "inner")
    registry = samples.select("sample_id", "patient_id", "call_date")
    return joined.join(registry, "sample_id", "left").select(*ANNOTATED_VARIANT_COLUMNS, "sample_id", "patient_id", "call_date")


def clinical_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export annotated rare variants with carriers, patients and call dates.

    Replaces the whole export, partitioned by call_date and clustered by
    gene_symbol then patient_id inside each partition.
    """
    export = export_clinical(annotated_rare_variants(spark, data_dir), load(spark, data_dir, "calls"), load(spark, data_dir, "samples"))
    path = out_dir.rstrip("/") + "/clinical_export" if out_dir else stage_path(spark, "clinical_export_job", "clinical_export")
    order = ["call_date", "gene_symbol", "patient_id"]
    (
        export.repartition("call_date", "gene_symbol", F.when(F.col("gene_symbol").isNull(), F.col("variant_id"))).sortWithinPartitions(*order)
        .write.mode("overwrite").partitionBy("call_date").parquet(path)
    )
    return spark.read.schema(export.schema).parquet(path).select(*export.columns)


def is_pathogenic(significance: Column) -> Column:
    """Whether one of the '&'-joined terms is pathogenic or likely pathogenic, in any case; NULL isn't."""
    terms = F.split(F.lower(significance), "&")
    return F.coalesce(F.exists(terms, lambda t: t.isin("pathogenic", "likely_pathogenic")), F.lit(False))


def changed_significance(annotated: DataFrame, current: DataFrame) -> DataFrame:
    """Variants that have become pathogenic ('up') or stopped being so ('down') since they were annotated.

    ``current`` has the key and ``clin_sig``, now valid. Output: the key,
    variant_id, gene_symbols and earlier (distinct values in text order), clin_sig, change.
    """
    before = annotated.groupBy(*KEY, "variant_id").agg(
        F.array_sort(F.collect_set("gene_symbol")).alias("gene_symbols"),
        F.array_sort(F.collect_set("clinvar_significance")).alias("earlier"),
    )
    was, now = F.exists("earlier", is_pathogenic), is_pathogenic(F.col("clin_sig"))
    known = current.where(F.col("clin_sig").isNotNull()).select(*KEY, "clin_sig").distinct()
    return before.join(known, KEY).withColumn("change", F.when(now & ~was, "up").when(was & ~now, "down")).where(F.col("change").isNotNull())


def clinical_reanalysis_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Samples that carry a rare variant whose clinical significance has changed; replaces the table of an earlier run."""
    changed = changed_significance(annotated_rare_variants(spark, data_dir), load(spark, data_dir, "scores"))
    carriers = filter_calls(load(spark, data_dir, "calls")).where(is_carrier("gt")).select(*KEY, "sample_id")
    registry = load(spark, data_dir, "samples").select("sample_id", "patient_id")
    found = carriers.join(changed, KEY, "inner").dropDuplicates([*KEY, "sample_id"]).join(registry, "sample_id", "left")
    columns = ["sample_id", "patient_id", "variant_id", "gene_symbols", "earlier", "clin_sig", "change"]
    return materialize(
        spark, found.select(*columns), "clinical_reanalysis_job", "changes", out_dir, partition_by=None, cluster_by=("sample_id", "variant_id")
    )
