"""Turn raw documents into packed training sequences: quality, near duplicates, repeated passages, secrets, packing.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm import near_dedup, packing, quality, secrets, substring_dedup
from varloom.llm.labels import held_out
from varloom.llm.storage import stored

#: Documents scored below this go.
LEAST_QUALITY = 0.3


def _with_length(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``; a count of characters follows the changed text."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(like.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of sufficient quality, by trees fitted on the labelled part of ``docs``."""
    forest = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id")))
    return docs.where(quality.score(forest) >= LEAST_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    return _with_length(substring_dedup.remove_repeats(docs, counts=False), docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys and passwords in the texts."""
    return _with_length(secrets.redact(docs), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in full training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
