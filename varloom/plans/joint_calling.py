"""Joint calling: per-sample gVCFs to a filtered multi-sample call set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.variants import DEFAULT_CONTIGS, has_real_alt, substitution
from varloom.operators import alleles, cohort, genome, genotyping, recalibration, sites
from varloom.operators.records import implausible_tstv
from varloom.plans.common import checkpointed, materialize, require_min_rows
from varloom.session import stage_path
from varloom.sources import vcf
from varloom.sources.tables import load, table_exists


def _checked_gvcf(gvcf: DataFrame, tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """gVCF rows fit for joint calling, and the variant records left out, with the reason.

    Left out are records whose REF disagrees with the genome or with a longer
    REF at the same position. Records that no genome tile covers stay, as do
    all reference blocks.
    """
    is_variant = has_real_alt("alts")
    checked = genome.reference_check(gvcf.where(is_variant), tiles)
    mismatch = F.col("status") == "ref_mismatch"
    agreeing = checked.where(~mismatch).drop("status")
    left_out = checked.where(mismatch).withColumnRenamed("status", "reason").unionByName(
        genotyping.conflicting_records(agreeing).withColumn("reason", F.lit("ref_conflict"))
    )
    return gvcf.where(~is_variant).unionByName(agreeing), left_out


def _usable_gvcf(spark: SparkSession, data_dir: str, job: str, out_dir: str | None = None) -> DataFrame:
    """gVCF rows fit for joint calling; the records left out are written with the reason."""
    usable, left_out = _checked_gvcf(load(spark, data_dir, "gvcf"), load(spark, data_dir, "genome"))
    materialize(spark, left_out, job, "left_out", out_dir)
    return usable


def combine_gvcfs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sample's covering record or block at every variant site, re-indexed to the site's alleles.

    Writes the variant records that can't take part.
    """
    return genotyping.combine_gvcfs(_usable_gvcf(spark, data_dir, "combine_gvcfs", out_dir))


def _joint(spark: SparkSession, data_dir: str, job: str = "joint_genotype", min_qual: float = 30.0, out_dir: str | None = None):
    combined = genotyping.combine_gvcfs(_usable_gvcf(spark, data_dir, job, out_dir))
    return genotyping.called_sites(checkpointed(spark, genotyping.genotype_calls(combined)), min_qual)


def joint_genotype(spark: SparkSession, data_dir: str, min_qual: float = 30.0) -> DataFrame:
    """Jointly called sites with AC, AN, AF, DP and QUAL, keeping QUAL >= ``min_qual`` sites with a carrier."""
    called_sites, _ = _joint(spark, data_dir, min_qual=min_qual)
    return called_sites


def joint_allele_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Allele counts and quality per site from each record's own genotype; writes the records left out."""
    gvcf = load(spark, data_dir, "gvcf")
    left_out = genotyping.conflicting_records(gvcf).withColumn("reason", F.lit("ref_conflict"))
    materialize(spark, left_out, "joint_allele_counts", "left_out", out_dir)
    return genotyping.allele_counts_from_calls(gvcf)


def joint_callset_normalize_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Genotype the cohort jointly, then split and left-align its sites into one canonical row per allele.

    Each row keeps its site's own spelling. Writes the rows as a sites-only
    VCF in genome order, the record counts of each step, and the cohort's
    Ts/Tv ratio with a warning when it is implausible.
    """
    job = "joint_callset_normalize_job"
    joint = checkpointed(spark, joint_allele_counts(spark, data_dir, out_dir))
    split = joint.select("chr", "pos", "ref", "an", "qual", F.inline(F.arrays_zip(F.col("alts").alias("alt"), "ac", "af")))
    aligned = alleles.left_align(spark, split, load(spark, data_dir, "genome"))
    rows = materialize(spark, aligned.select(
        "chr", F.col("norm_pos").alias("pos"), F.col("norm_ref").alias("ref"), F.col("norm_alt").alias("alt"),
        F.col("pos").alias("joint_pos"), F.col("ref").alias("joint_ref"), F.col("alt").alias("joint_alt"), "ac", "an", "af", "qual", "ref_mismatch",
    ), job, "alleles", out_dir)
    steps = [("joint_sites", joint), ("after_split", split), ("after_normalize", rows)]
    counts = spark.createDataFrame([(name, df.count()) for name, df in steps], "step string, n_records long")
    materialize(spark, counts, job, "record_counts", out_dir, partition_by=None, cluster_by=("step",))
    kind = substitution()
    ratio = F.try_divide(F.col("ts"), F.col("tv"))
    changes = rows.agg(F.count_if(kind == "transition").alias("ts"), F.count_if(kind == "transversion").alias("tv"))
    warning = changes.select("ts", "tv", ratio.alias("ratio"), implausible_tstv(ratio).alias("warning"))
    materialize(spark, warning, job, "tstv_warning", out_dir, partition_by=None, cluster_by=("ts",))
    info = F.create_map(*[x for name in ("AC", "AN", "AF") for x in (F.lit(name), F.col(name.lower()).cast("string"))])
    lines = vcf.vcf_lines(rows.select("chr", "pos", "ref", F.array("alt").alias("alts"), "qual", info.alias("info")))
    path = f"{out_dir.rstrip('/')}/alleles.vcf" if out_dir else stage_path(spark, job, "alleles.vcf")
    vcf.write_vcf(spark, lines, path, info=["AC", "AN", "AF"])
    return rows


def site_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly called sites with the features the filters read."""
    called_sites, calls = _joint(spark, data_dir, "site_annotations")
    return genotyping.site_features(called_sites, calls)


def _recalibrated_modes(spark: SparkSession, labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sites with a score where their mode could be fitted, and per mode why it couldn't (NULL if it could)."""
    scored, reasons = [], []
    for mode in recalibration.FEATURES:
        try:
            rows, _ = recalibration.fit_and_score(labelled, mode)
            reason = None
        except recalibration.RecalibrationError as e:
            rows, reason = labelled.where(F.col("mode") == mode).withColumn("score", F.lit(None).cast("double")), str(e)
        scored.append(rows)
        reasons.append((mode, reason))
    return checkpointed(spark, scored[0].unionByName(scored[1])), spark.createDataFrame(reasons, "mode string, reason string")


def joint_calling_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, use_vqsr: bool = False) -> DataFrame:
    """Combine, genotype, annotate and filter; write sites, calls and the multi-sample VCF.

    Sites are hard-filtered by default. With ``use_vqsr`` (for cohorts large
    enough to train on), they are instead recalibrated against the
    ``resources`` table: mixture-model scores per mode and the 99.0%
    truth-sensitivity cut-off. A mode that can't be recalibrated keeps the
    hard filter, and the table ``recalibration`` says why. IDs come from ``resources`` when the data folder has it.
    Variant records left out are written with the reason. Returns the
    filtered sites.
    """
    job = "joint_calling_job"
    analysed = cohort.restrict_contigs(load(spark, data_dir, "gvcf"), DEFAULT_CONTIGS)
    gvcf, left_out = _checked_gvcf(analysed, load(spark, data_dir, "genome"))
    materialize(spark, left_out, job, "left_out", out_dir)
    require_min_rows(gvcf.select("sample_id"), 1, "gVCF records")
    genotyped = checkpointed(spark, genotyping.genotype_calls(genotyping.combine_gvcfs(gvcf)))
    called_sites, calls = genotyping.called_sites(genotyped)
    calls = materialize(spark, calls, job, "calls", out_dir)
    annotated = genotyping.site_features(called_sites, calls)
    info = F.create_map(
        F.lit("AC"), F.array_join(F.transform("ac", lambda x: x.cast("string")), ","),
        F.lit("AN"), F.col("an").cast("string"),
        F.lit("AF"), F.array_join(F.transform("af", lambda x: x.cast("string")), ","),
        F.lit("DP"), F.col("dp").cast("string"),
    )
    base_sites = annotated.withColumn("id", F.lit(".")).withColumn("info", info)
    if table_exists(spark, data_dir, "resources"):
        base_sites = sites.known_ids(base_sites, load(spark, data_dir, "resources"))
    if use_vqsr:
        labelled = checkpointed(spark, sites.training_labels(base_sites.withColumn("filter", F.lit(".")), load(spark, data_dir, "resources")))
        scored, report = _recalibrated_modes(spark, labelled)
        materialize(spark, report, job, "recalibration", out_dir, partition_by=None, cluster_by=("mode",))
        tranches = recalibration.sensitivity_tranches(scored)
        recalibrated = recalibration.apply_recalibration(scored, tranches).select(*base_sites.columns, "filter")
        # A mode without scores gets no cut-off; its sites keep the hard filter.
        hard = sites.hard_filter(recalibrated.withColumnRenamed("filter", "_vqsr")).withColumnRenamed("filter", "_hard")
        filtered = hard.withColumn("filter", F.when(F.col("_vqsr") == ".", F.col("_hard")).otherwise(F.col("_vqsr"))).select(*base_sites.columns, "filter")
    else:
        filtered = sites.hard_filter(base_sites)
    out = materialize(spark, filtered, job, "sites", out_dir)
    samples = sorted(r[0] for r in calls.select("sample_id").distinct().collect())
    path = f"{out_dir.rstrip('/')}/vcf" if out_dir else stage_path(spark, job, "vcf")
    filters = sorted(r[0] for r in out.select("filter").distinct().collect())
    lines = checkpointed(spark, vcf.vcf_lines(out, calls, samples))
    vcf.write_vcf(spark, lines, path, samples, list(vcf.INFO_FIELDS), list(vcf.FORMAT_FIELDS), filters)
    return out


def vcf_to_calls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Call rows flattened from a multi-sample VCF, reference calls kept.

    The VCF is the jointly genotyped cohort written as text (sites with
    genotypes, before site filtering); it is read back and flattened.
    """
    base = out_dir.rstrip("/") if out_dir else stage_path(spark, "vcf_to_calls", "")
    called_sites, calls = _joint(spark, data_dir, "vcf_to_calls", out_dir=out_dir)
    calls = checkpointed(spark, calls)
    samples = sorted(r[0] for r in calls.select("sample_id").distinct().collect())
    lines = checkpointed(spark, vcf.vcf_lines(called_sites.withColumn("filter", F.lit(".")), calls, samples))
    vcf.write_vcf(spark, lines, f"{base}/vcf", samples, formats=list(vcf.FORMAT_FIELDS))
    return vcf.vcf_to_calls(vcf.read_vcf(spark, f"{base}/vcf", header=f"{base}/vcf"))
