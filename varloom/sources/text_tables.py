"""Text inputs: the headerless consequence export and SAM alignment text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators.alignments import read_length_from_cigar
from varloom.schemas import ANNOTATIONS, READS


def _missing(c: Column) -> Column:
    return F.nullif(F.nullif(c, F.lit("")), F.lit("."))


def read_annotation_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless 31-column tab-separated consequence table with its declared types.

    Lines are split on tabs (no quoting, so text fields may hold any other
    character); '.' and empty fields are NULL; numbers are parsed, and text
    that is not a number becomes NULL instead of failing the job.
    """
    parts = spark.read.text(path).where(F.length("value") > 0).select(F.split("value", "\t", -1).alias("f"))
    cols = []
    for i, field in enumerate(ANNOTATIONS.fields):
        raw = _missing(F.get(F.col("f"), i))
        cols.append((raw if field.dataType.typeName() == "string" else raw.try_cast(field.dataType)).alias(field.name))
    return parts.select(*cols)


def read_alignments(spark: SparkSession, path: str, pattern: str = "*.sam") -> DataFrame:
    """Load SAM text into the read table; the sample comes from each file's name ('{sample}.sam').

    Header lines ('@') are skipped. read_length is the read length the CIGAR
    implies (M, I, S, = and X lengths; hard clips excluded).
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(path)
        .select("value", F.col("_metadata.file_name").alias("file_name"))
        .where(~F.col("value").startswith("@") & (F.length("value") > 0))
    )
    f = F.split("value", "\t")
    sample = F.regexp_replace("file_name", r"\.sam$", "")
    out = lines.select(
        sample.alias("sample_id"),
        F.get(f, 0).alias("qname"),
        F.get(f, 1).try_cast("int").alias("flag"),
        F.get(f, 2).alias("chr"),
        F.get(f, 3).try_cast("long").alias("pos"),
        F.get(f, 4).try_cast("int").alias("mapq"),
        F.get(f, 5).alias("cigar"),
        F.get(f, 8).try_cast("int").alias("tlen"),
    )
    return out.withColumn("read_length", read_length_from_cigar(F.col("cigar"))).select(*READS.fieldNames())


def write_annotation_table(annotations: DataFrame, path: str) -> None:
    """Write consequence rows as the headerless 31-column tab-separated table, '.' for missing values."""
    fields = [F.coalesce(F.col(f.name).cast("string"), F.lit(".")) for f in ANNOTATIONS.fields]
    annotations.select(F.concat_ws("\t", *fields).alias("value")).write.mode("overwrite").text(path)
