"""Sinks: stage tables partitioned by contig, tab-separated reports, VCF text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = "chr",
    cluster_by: Sequence[str] = ("pos",),
    mode: str = "overwrite",
    block: int = 1_000_000,
) -> None:
    """Store a stage as Parquet, one folder per ``partition_by`` value, rows sorted inside each file.

    Rows are hash-partitioned on (partition column, ``block``-wide slice of
    the first cluster column) before writing. Each task then receives whole
    slices, so it writes into few partition folders, and one large contig
    still spreads over many tasks. Unlike a range partitioning this needs no
    sampling pass over the (possibly expensive) input plan. Sorting within
    files keeps Parquet min/max statistics tight for position lookups. A
    rerun replaces the output.
    """
    keys = ([partition_by] if partition_by else []) + list(cluster_by)
    out = df
    if keys:
        spread = [F.col(partition_by)] if partition_by else []
        if cluster_by and dict(df.dtypes).get(cluster_by[0]) in ("bigint", "int"):
            spread.append(F.floor(F.col(cluster_by[0]) / block))
        elif cluster_by:
            spread.append(F.col(cluster_by[0]))
        out = df.repartition(*spread).sortWithinPartitions(*keys)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """Read a stage written by :func:`write_table` back in its original column order.

    The schema is passed so partition values such as ``chr`` are never
    re-inferred as numbers, and columns are reselected because partition
    columns come back last.
    """
    return spark.read.schema(schema).parquet(path).select(*columns)


def write_tsv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write a tab-separated table with a header line.

    ``single_file`` is only for small, bounded reports such as a manifest;
    large outputs stay one file per task.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode(mode)
        .option("sep", "\t")
        .option("header", True)
        .option("nullValue", "")
        .option("quote", "\u0000")
        .csv(path)
    )


def array_text(col: str, sep: str = ",") -> F.Column:
    """Render an array column as delimited text for report files."""
    return F.array_join(F.col(col), sep)
