"""File listings: per-sample gVCF files under a folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_gvcfs(spark: SparkSession, root: str) -> DataFrame:
    """Every '*.g.vcf.gz' file at any depth under ``root``: sample_id, gvcf, gvcf_index.

    Spark lists the tree; only the ``path`` column is selected, so no file
    content is read. sample_id is the file name without '.gz' and with every
    '.g.vcf' removed; the index path is not checked. Repeated ids stay.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.g.vcf.gz")
        .load(root)
        .select(F.regexp_replace("path", "^file:", "").alias("gvcf"))
    )
    name = F.regexp_extract("gvcf", r"([^/]*)$", 1)
    sample = F.regexp_replace(F.regexp_replace(name, r"\.gz$", ""), r"\.g\.vcf", "")
    return files.select(sample.alias("sample_id"), "gvcf", F.concat("gvcf", F.lit(".tbi")).alias("gvcf_index"))


def cohort_manifest(files: DataFrame) -> DataFrame:
    """The manifest in sample order (text order), ties by path."""
    return files.orderBy("sample_id", "gvcf")
