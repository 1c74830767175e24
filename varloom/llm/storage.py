"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from varloom.session import work_dir


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under a new name in the shared folder and go on from the copy.

    This cuts the lineage: after the loss of an executor, later steps read the
    copy again instead of repeating the work behind it.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/varloom-llm/{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
