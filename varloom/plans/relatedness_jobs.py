"""Jobs that compare samples by their genotypes: relatedness of pairs, ancestry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varloom.operators import relatedness
from varloom.plans.common import checkpointed
from varloom.sources.tables import load


def sample_relatedness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinship of every pair of samples next to what the registry says, to find swapped, duplicate and related samples."""
    genotypes = checkpointed(spark, relatedness.sample_genotypes(load(spark, data_dir, "calls")))
    return relatedness.kinship(spark, genotypes, load(spark, data_dir, "samples"))


def sample_ancestry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population group that fits each sample best, with its het/hom ratio next to the group's median."""
    genotypes = relatedness.sample_genotypes(load(spark, data_dir, "calls"))
    return checkpointed(spark, relatedness.ancestry(genotypes, load(spark, data_dir, "population")))
