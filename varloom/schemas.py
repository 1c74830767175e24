"""Declared schemas of every table the library reads. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INT_ARRAY = T.ArrayType(I, True)
STR_ARRAY = T.ArrayType(S, True)
STR_MAP = T.MapType(S, S, True)
EXON = _struct(("start", L), ("end", L))

CALLS = _struct(
    ("chr", S), ("pos", L), ("ref", S), ("alt", S), ("filter", S), ("sample_id", S),
    ("gt", S), ("ad", INT_ARRAY), ("dp", I), ("gq", I), ("lad", I),
)

POPULATION = _struct(
    ("chr", S), ("pos", L), ("ref", S), ("alt", S),
    ("af_joint", D), ("af_afr", D), ("af_amr", D), ("af_eas", D), ("af_nfe", D), ("af_sas", D),
    ("ac", L), ("an", L), ("nhomalt", L),
)

# The 31 columns of the consequence table, in file order.
ANNOTATIONS = _struct(
    ("chrom", S), ("pos", L), ("id", S), ("ref", S), ("alt", S),
    ("consequence", S), ("symbol", S), ("gene", S), ("feature", S), ("biotype", S),
    ("exon", S), ("intron", S), ("hgvsc", S), ("hgvsp", S), ("cdna_position", S),
    ("cds_position", S), ("protein_position", S), ("amino_acids", S), ("codons", S),
    ("gnomad_af", D), ("gnomad_afr_af", D), ("gnomad_amr_af", D), ("gnomad_eas_af", D),
    ("gnomad_nfe_af", D), ("gnomad_sas_af", D), ("max_af", D),
    ("clin_sig", S), ("cadd_phred", D), ("revel", D), ("polyphen", S), ("sift", S),
)

SAMPLES = _struct(("sample_id", S), ("patient_id", S), ("call_date", T.DateType()), ("sex", S), ("assay", S))

QC_METRICS = _struct(
    ("sample_id", S), ("mean_coverage", D), ("mapping_rate", S), ("tstv_ratio", D),
    ("n_variants", L), ("report_path", S),
)

GVCF = _struct(
    ("sample_id", S), ("chr", S), ("pos", L), ("end", L), ("ref", S), ("alts", STR_ARRAY),
    ("gt", S), ("ad", INT_ARRAY), ("dp", I), ("gq", I), ("pl", INT_ARRAY), ("sb", INT_ARRAY),
    ("info", STR_MAP),
)

GENOME = _struct(("chr", S), ("tile", L), ("start", L), ("seq", S))

READS = _struct(
    ("sample_id", S), ("qname", S), ("flag", I), ("chr", S), ("pos", L), ("mapq", I),
    ("cigar", S), ("tlen", I), ("read_length", I),
)

TRANSCRIPTS = _struct(
    ("transcript_id", S), ("gene_id", S), ("symbol", S), ("biotype", S), ("chr", S),
    ("start", L), ("end", L), ("strand", S), ("canonical", B), ("cds_start", L), ("cds_end", L),
    ("exons", T.ArrayType(EXON, True)),
)

SITES = _struct(
    ("chr", S), ("pos", L), ("id", S), ("ref", S), ("alts", STR_ARRAY), ("qual", D), ("filter", S),
    ("info", STR_MAP), ("qd", D), ("mq", D), ("fs", D), ("sor", D), ("mq_rank_sum", D),
    ("read_pos_rank_sum", D),
)

RESOURCES = _struct(
    ("name", S), ("mode", S), ("chr", S), ("pos", L), ("ref", S), ("alt", S), ("id", S),
    ("known", B), ("training", B), ("truth", B), ("prior", D),
)

CURATED_CALLS = _struct(("sample_id", S), ("chr", S), ("pos", L), ("ref", S), ("alt", S), ("gt", S))

# Per-sample QC report, as written by the sample QC job.
SAMPLE_QC = _struct(
    ("sample_id", S), ("mean_coverage", D), ("mapping_rate", D), ("tstv_ratio", D),
    ("n_variants", L), ("qc_status", B), ("fail_reasons", S),
)

CDS = _struct(("transcript_id", S), ("seq", S))

SCORES = _struct(
    ("chr", S), ("pos", L), ("ref", S), ("alt", S), ("clin_sig", S), ("cadd_phred", D), ("revel", D), ("polyphen", S), ("sift", S),
)

CLINICAL_GENES = _struct(("gene_symbol", S), ("phenotype", S), ("inheritance", S))

TABLES: dict[str, T.StructType] = {
    "calls": CALLS,
    "population": POPULATION,
    "annotations": ANNOTATIONS,
    "samples": SAMPLES,
    "qc_metrics": QC_METRICS,
    "gvcf": GVCF,
    "genome": GENOME,
    "reads": READS,
    "transcripts": TRANSCRIPTS,
    "sites": SITES,
    "resources": RESOURCES,
    "curated_calls": CURATED_CALLS,
    "clinical_genes": CLINICAL_GENES,
    "cds": CDS,
    "scores": SCORES,
}

VARIANT_SUMMARY_COLUMNS = [
    "variant_id", "chr", "pos", "ref", "alt", "total_samples", "no_of_homs", "no_of_hets",
    "avg_lad", "avg_dp", "avg_gq", "allele_count", "cohort_af",
]
RARE_VARIANT_COLUMNS = VARIANT_SUMMARY_COLUMNS + [
    "gnomad_af_joint", "gnomad_af_afr", "gnomad_af_amr", "gnomad_af_eas", "gnomad_af_nfe",
    "gnomad_af_sas", "gnomad_ac", "gnomad_an", "gnomad_nhomalt", "is_novel",
]
ANNOTATED_VARIANT_COLUMNS = [c for c in RARE_VARIANT_COLUMNS if c not in ("gnomad_ac", "gnomad_an", "gnomad_nhomalt")] + [
    "consequence", "gene_symbol", "gene_id", "transcript_id", "biotype", "hgvsc", "hgvsp",
    "protein_position", "amino_acids", "cadd_phred", "revel", "polyphen", "sift",
    "clinvar_significance", "consequence_impact",
]
