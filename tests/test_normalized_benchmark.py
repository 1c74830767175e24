"""Call sets compared with a truth set on normalized alleles, by hand-worked records and by plain counting."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from varloom.operators import intervals
from varloom.plans import normalize_jobs

GVCF = "sample_id string, chr string, pos long, `end` long, ref string, alts array<string>, gt string, ad array<int>, dp int, gq int, pl array<int>, sb array<int>, info map<string,string>"


def _record(sample, pos, ref, alts, gt="0/1", end=None):
    return (sample, "chr1", pos, end or pos + len(ref) - 1, ref, [*alts, "<NON_REF>"], gt, None, None, None, None, None, None)


def test_two_spellings_of_one_indel_are_one_true_positive(spark, tmp_path):
    # The genome is made up: GG, then CA six times, then T.
    sequence = "GG" + "CA" * 6 + "T" * 20
    rows = [
        _record("a", 1, "G", [], "0/0", end=1), _record("a", 2, "GCA", ["G"]), _record("a", 5, "C", [], "0/0", end=14), _record("a", 20, "T", ["A", "C"], "1/2"),
        _record("b", 12, "ACA", ["A"]), _record("b", 20, "T", ["C"], "1/1"), _record("b", 30, "T", ["G"]), _record("c", 15, "T", [], "0/0", end=30),
    ]
    spark.createDataFrame(rows, GVCF).write.parquet(f"{tmp_path}/gvcf.parquet")
    spark.createDataFrame([("chr1", 0, 1, sequence)], "chr string, tile long, start long, seq string").write.parquet(f"{tmp_path}/genome.parquet")
    found = {(r.sample_id, r.variant_type): (r.tp, r.fp, r.fn) for r in normalize_jobs.normalized_benchmark_job(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()}
    # The SNPs of b differ in genotype at 20 and lie outside the truth's records at 30.
    assert found == {("b", "INDEL"): (1, 0, 0), ("b", "SNP"): (0, 1, 2), ("c", "INDEL"): (0, 0, 1), ("c", "SNP"): (0, 0, 2)}
    labels = spark.read.parquet(f"{tmp_path}/out/labels").where("label = 'tp'").first()
    assert (labels.called, labels.truth_called, labels.pos) == (["12-ACA-A"], ["2-GCA-G"], 2)


def test_benchmark_equals_plain_counting(spark, sf0001):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf0001}/gvcf.parquet").select("sample_id", "chr", "pos", "end").collect()]
    truth = min(r["sample_id"] for r in rows)
    confident = {(r["chr"], p) for r in rows if r["sample_id"] == truth for p in range(r["pos"], r["end"] + 1)}
    entries = defaultdict(set)
    for r in normalize_jobs.normalize_callset(spark, spark.read.parquet(f"{sf0001}/gvcf.parquet"), spark.read.parquet(f"{sf0001}/genome.parquet")).collect():
        alleles = sorted(r.gt.replace("|", "/").split("/"))
        if "1" in alleles and all((r.chr, p) in confident for p in range(r.pos, r.pos + len(r.ref))):
            entries[r.sample_id].add((r.chr, r.pos, r.ref, r.alt, "/".join(alleles)))
    expected = {}
    for sample in {r["sample_id"] for r in rows} - {truth}:
        for name, found in (("tp", entries[sample] & entries[truth]), ("fp", entries[sample] - entries[truth]), ("fn", entries[truth] - entries[sample])):
            for kind, n in Counter("SNP" if len(e[2]) == len(e[3]) == 1 else "INDEL" for e in found).items():
                expected.setdefault((sample, kind), dict.fromkeys(("tp", "fp", "fn"), 0))[name] = n
    result = normalize_jobs.normalized_benchmark_job(spark, sf0001)
    assert {(r.sample_id, r.variant_type): {"tp": r.tp, "fp": r.fp, "fn": r.fn} for r in result.collect()} == expected
    assert result.columns == ["sample_id", "variant_type", "tp", "fp", "fn", "precision", "recall", "f1"]


def test_spans_must_be_covered_without_gaps(spark):
    regions = [("chr1", 10, 19), ("chr1", 20, 25), ("chr1", 12, 14), ("chr1", 27, 2_500_000), ("chr2", 999, 1002)]
    spans = [("chr1", 10, "A" * 16), ("chr1", 24, "A" * 4), ("chr1", 9, "A"), ("chr1", 1_999_999, "AAA"), ("chr2", 1000, "AA"), ("chr2", 1002, "AA"), ("chr3", 1, "A")]
    kept = intervals.restrict_to_covered(spark.createDataFrame(spans, "chr string, pos long, ref string"), spark.createDataFrame(regions, "chr string, start long, `end` long"))
    assert sorted((r.chr, r.pos) for r in kept.collect()) == [("chr1", 10), ("chr1", 1_999_999), ("chr2", 1000)]


def test_a_long_block_lies_in_few_bins(spark):
    rows = spark.createDataFrame([(1, 1_000_000), (31_000, 33_000), (5, 5), (1, 900)], "s long, e long").select(F.size(intervals.interval_bins(F.col("s"), F.col("e"))).alias("n"))
    assert [r.n for r in rows.collect()] == [1, 2, 1, 1]
