"""Samples compared by their genotypes: kinship of every pair, and the population that fits each sample.

Kinship needs counts over the variants that two samples share, for every pair.
They are products of genotype matrices (samples x variants), so they are
computed as such: samples are numbered and cut into blocks, each variant is one
packed column per block, and a task multiplies the columns of one pair of
blocks. No row per variant and pair of samples ever exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.variants import DEFAULT_CONTIGS
from varloom.operators.cohort import KEY
from varloom.operators.ordering import global_rank

#: Samples in a block; a task holds six square tables of this size, 50 MB in all.
BLOCK = 1024
#: Variants multiplied at once.
COLUMNS = 2048

PAIR_COUNTS = ["n_shared", "n_same", "n_opposite", "both_het", "het_a", "het_b"]
GROUPS = ["afr", "amr", "eas", "nfe", "sas"]


def sample_genotypes(calls: DataFrame) -> DataFrame:
    """ALT copies (0, 1 or 2) per autosomal variant and sample: chr, pos, ref, alt, sample_id, copies.

    Only calls with filter exactly 'PASS' and two known alleles count. Equal
    repeated genotypes count once; a sample with different ones for a
    variant is left out there.
    """
    autosomes = [c for c in DEFAULT_CONTIGS if c != "chrX"]
    usable = calls.where((F.col("filter") == "PASS") & F.col("chr").isin(autosomes) & F.col("gt").rlike("^[01][/|][01]$"))
    copies = F.length(F.regexp_replace("gt", "[^1]", ""))
    per_sample = usable.groupBy(*KEY, "sample_id").agg(F.min(copies).alias("copies"), F.max(copies).alias("_most"))
    return per_sample.where(F.col("copies") == F.col("_most")).drop("_most")


def _packed_columns(genotypes: DataFrame, numbers: DataFrame, block: int) -> DataFrame:
    """One row per variant and pair of sample blocks that it is genotyped in: block_a, block_b, a, b.

    ``a`` and ``b`` hold 3 * (place in the block) + copies for each sample.
    A variant has as many entries as there are samples at most.
    """
    numbered = genotypes.join(numbers, "sample_id")
    place = F.floor(F.col("n") / block).cast("int")
    entry = ((F.col("n") % block) * 3 + F.col("copies")).cast("int")
    per_block = numbered.groupBy(*KEY, place.alias("block")).agg(F.collect_list(entry).alias("members"))
    per_variant = per_block.groupBy(*KEY).agg(F.collect_list(F.struct("block", "members")).alias("blocks"))
    first = per_variant.select(*KEY, "blocks", F.explode("blocks").alias("x"))
    later = F.filter("blocks", lambda y: y["block"] >= F.col("x.block"))
    return first.select(*KEY, "x", F.explode(later).alias("y")).select(
        *KEY, F.col("x.block").alias("block_a"), F.col("y.block").alias("block_b"), F.col("x.members").alias("a"), F.col("y.members").alias("b")
    )


def _indicators(members: pa.Array, block: int) -> np.ndarray:
    """Zeros and ones [copies, sample, variant] of packed columns."""
    entries = members.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(members.offsets.to_numpy())
    found = np.zeros((3, block, len(members)), dtype=np.float32)
    found[entries % 3, entries // 3, np.repeat(np.arange(len(members)), lengths)] = 1
    return found


def _multiply(block: int):
    """A function for ``mapInArrow`` that adds up the counts of each pair of blocks; equal pairs must follow one another."""

    def counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        any_a, any_b = a.sum(axis=0), b.sum(axis=0)
        same = [a[k] @ b[k].T for k in range(3)]
        return np.stack([any_a @ any_b.T, sum(same), a[0] @ b[2].T + a[2] @ b[0].T, same[1], a[1] @ any_b.T, any_a @ b[1].T])

    def rows(pair: tuple[int, int], total: np.ndarray) -> pa.RecordBatch:
        i, j = np.nonzero(total[0])
        a, b = i + pair[0] * block, j + pair[1] * block
        kept = a < b
        values = total[:, i[kept], j[kept]].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a[kept]), pa.array(b[kept]), *map(pa.array, values)], names=["a", "b", *PAIR_COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, total = None, None
        for batch in batches:
            pairs = np.stack([batch["block_a"].to_numpy(), batch["block_b"].to_numpy()], axis=1)
            edges = np.flatnonzero(np.any(pairs[1:] != pairs[:-1], axis=1)) + 1
            for start, stop in zip([0, *edges], [*edges, len(pairs)]):
                if stop == start:
                    continue
                if pair != tuple(pairs[start]):
                    if pair is not None:
                        yield rows(pair, total)
                    pair, total = tuple(pairs[start]), np.zeros((len(PAIR_COUNTS), block, block))
                for at in range(start, stop, COLUMNS):
                    part = batch.slice(at, min(COLUMNS, stop - at))
                    total += counts(_indicators(part["a"], block), _indicators(part["b"], block))
        if pair is not None:
            yield rows(pair, total)

    return run


def pair_counts(spark: SparkSession, genotypes: DataFrame, numbers: DataFrame, n_samples: int, block: int = BLOCK) -> DataFrame:
    """Counts over shared variants for each pair of sample numbers a < b that shares any.

    The columns of a pair of blocks are spread over several tasks while there
    are fewer pairs than shuffle partitions, and their partial counts add up.
    """
    block = min(block, max(n_samples, 1))
    n_blocks = -(-n_samples // block)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = max(1, tasks // max(1, n_blocks * (n_blocks + 1) // 2))
    columns = _packed_columns(genotypes, numbers, block)
    pair_number = F.col("block_b").cast("long") * (F.col("block_b") + 1) / 2 + F.col("block_a")
    task = F.pmod(pair_number.cast("long") * shares + F.pmod(F.xxhash64(*KEY), F.lit(shares)), F.lit(tasks)).cast("int")
    laid_out = columns.repartitionById(tasks, task).select("block_a", "block_b", "a", "b").sortWithinPartitions("block_a", "block_b")
    schema = "a long, b long, " + ", ".join(f"{c} long" for c in PAIR_COUNTS)
    partial = laid_out.mapInArrow(_multiply(block), schema)
    return partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in PAIR_COUNTS])


def kinship(spark: SparkSession, genotypes: DataFrame, samples: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of samples that shares a genotyped variant, with its kinship and whether the registry names one patient.

    kinship = (variants where both are heterozygous - 2 * opposite homozygotes)
    / (heterozygous variants of one + of the other), over shared variants: about
    0.5 for copies of one sample, 0.25 for parents and siblings, 0 or less for
    strangers. ``genotypes`` is read twice, so checkpoint an expensive one.
    """
    ids = genotypes.select("sample_id").distinct()
    numbers = global_rank(spark, ids, ["sample_id"], "n").select("sample_id", (F.col("n") - 1).alias("n"))
    counted = pair_counts(spark, genotypes, numbers, numbers.count(), block)
    patient = F.upper(F.regexp_replace("patient_id", r"^\s+|\s+$", ""))
    named = numbers.join(samples.select("sample_id", patient.alias("patient")).dropDuplicates(["sample_id"]), "sample_id", "left")

    def side(s: str) -> DataFrame:
        return named.select(F.col("n").alias(s), F.col("sample_id").alias(f"sample_{s}"), F.col("patient").alias(f"patient_{s}"))

    return counted.join(side("a"), "a").join(side("b"), "b").select(
        "sample_a", "sample_b", "n_shared", "n_same", "n_opposite",
        F.try_divide(F.col("both_het") - 2 * F.col("n_opposite"), F.col("het_a") + F.col("het_b")).alias("kinship"),
        (F.col("patient_a") == F.col("patient_b")).alias("same_patient"),
    )


def _agreed_frequencies(population: DataFrame) -> DataFrame:
    """Group frequencies of the variants whose population rows all state the same five numbers."""
    names = [f"af_{g}" for g in GROUPS]
    known = F.lit(True)
    for c in names:
        known = known & F.col(c).isNotNull() & ~F.isnan(c)
    stated = population.groupBy(*KEY).agg(
        F.bool_and(known).alias("_known"), *[F.min(c).alias(c) for c in names], *[F.max(c).alias(f"_{c}") for c in names]
    )
    agree = F.col("_known")
    for c in names:
        agree = agree & (F.col(c) == F.col(f"_{c}"))
    return stated.where(agree).select(*KEY, *names)


def ancestry(genotypes: DataFrame, population: DataFrame) -> DataFrame:
    """Per sample, the log-likelihood of its genotypes in each population group, the best group and het/hom ratios.

    Genotypes are taken as drawn independently from a group's allele
    frequencies, kept within 0.001 and 0.999. ``group_median`` is the median
    het/hom ratio of all samples of the same best group.
    """

    def log_chance(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(0.001)), F.lit(0.999))
        return F.when(F.col("copies") == 0, 2 * F.log(1 - p)).when(F.col("copies") == 1, F.log(2 * p * (1 - p))).otherwise(2 * F.log(p))

    per_sample = genotypes.join(_agreed_frequencies(population), KEY).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_variants"),
        *[F.sum(log_chance(F.col(f"af_{g}"))).alias(f"loglik_{g}") for g in GROUPS],
        F.try_divide(F.count_if(F.col("copies") == 1), F.count_if(F.col("copies") == 2)).alias("het_hom_ratio"),
    )
    best: Column = F.greatest(*[F.col(f"loglik_{g}") for g in GROUPS])
    named = per_sample.withColumn("ancestry", F.coalesce(*[F.when(F.col(f"loglik_{g}") == best, F.lit(g)) for g in GROUPS]))
    medians = named.groupBy("ancestry").agg(F.median("het_hom_ratio").alias("group_median"))
    return named.join(medians, "ancestry").select(
        "sample_id", "n_variants", *[f"loglik_{g}" for g in GROUPS], "ancestry", "het_hom_ratio", "group_median"
    )
