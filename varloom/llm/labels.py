"""Labelled documents for fitting classifiers, and the fold that is kept for measuring them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """(order, label, text) of at most about ``size`` labelled documents, chosen by a hash of their ids.

    Ids, label and text keep no other column. Labels other than 0 and 1 and
    null ids are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("order"))
    chosen = known.orderBy("order").limit(size)
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The sample is bounded by ``size``, a few bytes a row.
    return texts.join(F.broadcast(chosen), "doc_id").select("order", "label", "text")
