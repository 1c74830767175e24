"""Call-set comparison against a truth set: labels, precision and recall, genotype concordance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions.variants import genotype_has_alt, unphased_genotype
from varloom.operators.intervals import restrict_to_covered, restrict_to_regions

KEY = ["sample_id", "chr", "pos", "ref", "alt"]


def _entries(df: DataFrame) -> DataFrame:
    return df.select(*KEY, unphased_genotype("gt").alias("genotype")).distinct()


def query_calls(calls: DataFrame, truth: DataFrame) -> DataFrame:
    """PASS calls carrying allele 1, for the samples the truth set covers."""
    samples = truth.select("sample_id").distinct()
    return calls.where((F.col("filter") == "PASS") & genotype_has_alt("gt")).join(samples, "sample_id", "left_semi")


def label_calls(query: DataFrame, truth: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Label entries tp, fp or fn by a full outer join on key and unphased genotype.

    Identical entries count once. A key present on both sides with different
    genotypes leaves one query-only entry (fp) and one truth-only entry (fn).
    With ``regions`` (chr, start, end), both sides are first restricted to
    the confident regions by a binned semi-join.
    """
    if regions is not None:
        query, truth = restrict_to_regions(query, regions), restrict_to_regions(truth, regions)
    q = _entries(query).withColumn("_q", F.lit(True))
    t = _entries(truth).withColumn("_t", F.lit(True))
    j = q.join(t, KEY + ["genotype"], "full")
    label = F.when(F.col("_q") & F.col("_t"), "tp").when(F.col("_q"), "fp").otherwise("fn")
    vtype = F.when((F.length("ref") == 1) & (F.length("alt") == 1), "SNP").otherwise("INDEL")
    return j.select(*KEY, "genotype", vtype.alias("variant_type"), label.alias("label"))


def label_normalized_calls(query: DataFrame, truth: DataFrame, regions: DataFrame) -> DataFrame:
    """Label normalized calls tp, fp or fn against one truth set that holds for all query samples.

    Both sides have chr, pos, ref, alt (normalized), gt, and the call as it was
    written: called_pos, called_ref, called_alt. ``query`` also has sample_id and
    lists each sample, if only with a null chr. Only calls with allele 1 count, and only
    where every position of the normalized REF is covered by ``regions``.
    Identical calls count once; ``called`` and ``truth_called`` keep all their
    spellings, so no label loses track of the records behind it.
    """
    key = ["chr", "pos", "ref", "alt", "genotype"]
    samples = query.select("sample_id").distinct()

    def entries(df: DataFrame, by: list[str], name: str) -> DataFrame:
        inside = restrict_to_covered(df.where(genotype_has_alt("gt")), regions)
        spelling = F.concat_ws("-", "called_pos", "called_ref", "called_alt")
        return inside.withColumn("genotype", unphased_genotype("gt")).groupBy(*by, *key).agg(F.array_sort(F.collect_set(spelling)).alias(name))

    found = entries(query, ["sample_id"], "called")
    expected = entries(truth, [], "truth_called")
    # Truth entries that a sample lacks are found per entry: all samples but those that have it.
    holders = found.join(expected, key).groupBy(*key).agg(F.collect_set("sample_id").alias("_having"))
    everyone = samples.agg(F.array_sort(F.collect_set("sample_id"))).scalar()
    missed = (
        expected.join(holders, key, "left").withColumn("_all", everyone)
        .withColumn("sample_id", F.explode(F.array_except("_all", F.coalesce("_having", F.array().cast("array<string>")))))
        .select("sample_id", *key, F.lit(None).cast("array<string>").alias("called"), "truth_called", F.lit("fn").alias("label"))
    )
    called = found.join(expected, key, "left").withColumn("label", F.when(F.col("truth_called").isNotNull(), "tp").otherwise("fp"))
    vtype = F.when((F.length("ref") == 1) & (F.length("alt") == 1), "SNP").otherwise("INDEL")
    return called.select(missed.columns).unionByName(missed).withColumn("variant_type", vtype)


def accuracy_metrics(labels: DataFrame) -> DataFrame:
    """Per sample and variant type: tp, fp, fn, precision, recall and F1 (NULL when undefined)."""
    m = labels.groupBy("sample_id", "variant_type").agg(
        F.count_if(F.col("label") == "tp").alias("tp"),
        F.count_if(F.col("label") == "fp").alias("fp"),
        F.count_if(F.col("label") == "fn").alias("fn"),
    )
    p = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    r = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    m = m.withColumn("precision", p).withColumn("recall", r)
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return m.withColumn("f1", f1)


def genotype_concordance(calls: DataFrame, truth: DataFrame) -> DataFrame:
    """Per sample: keys called on both sides and the share whose unphased genotypes agree.

    Each side is reduced to one row per key with its set of genotypes
    (a handful at most), so the join is one-to-one per key.
    """
    samples = truth.select("sample_id").distinct()
    c = _entries(calls.join(samples, "sample_id", "left_semi")).groupBy(*KEY).agg(F.collect_set("genotype").alias("cg"))
    t = _entries(truth).groupBy(*KEY).agg(F.collect_set("genotype").alias("tg"))
    shared = c.join(t, KEY, "inner")
    return (
        shared.groupBy("sample_id")
        .agg(F.count(F.lit(1)).alias("n_shared"), F.count_if(F.arrays_overlap("cg", "tg")).alias("n_concordant"))
        .withColumn("concordance", F.try_divide(F.col("n_concordant"), F.col("n_shared")))
    )
