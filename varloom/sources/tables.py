"""Parquet table access with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from varloom.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with an explicit schema; filters and projections reach the scan."""
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a data folder with its declared schema."""
    return read_table(spark, table_path(data_dir, name), TABLES[name])


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether a data folder holds table ``name``, on any file system Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
