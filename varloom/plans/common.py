"""Helpers shared by the jobs: stage write-and-reload and input checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.session import stage_path, work_dir
from varloom.sources.writers import read_stage, write_table


def materialize(
    spark: SparkSession,
    df: DataFrame,
    job: str,
    stage: str,
    out_dir: str | None = None,
    partition_by: str | None = "chr",
    cluster_by: tuple[str, ...] = ("pos",),
) -> DataFrame:
    """Write a stage as Parquet (replacing any earlier run) and continue from the written copy.

    Reading the stage back cuts the lineage: a lost executor later in the
    job re-reads the stage instead of recomputing it from raw calls.
    """
    path = f"{out_dir.rstrip('/')}/{stage}" if out_dir else stage_path(spark, job, stage)
    schema, columns = df.schema, df.columns
    write_table(df, path, partition_by=partition_by, cluster_by=cluster_by)
    return read_stage(spark, path, schema, columns)


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared work folder, for a result read by several outputs."""
    work_dir(spark)
    return df.checkpoint()


def require_min_rows(df: DataFrame, n: int = 1, what: str = "input") -> None:
    """Fail when ``df`` has fewer than ``n`` rows; reads at most ``n`` rows."""
    found = df.limit(n).count()
    if found < n:
        raise ValueError(f"{what} has {found} rows, fewer than the required {n}")
