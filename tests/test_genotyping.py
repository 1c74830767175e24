import math
import time

import pytest
from pyspark.sql import functions as F

from varloom.operators import genotyping, intervals
from varloom.schemas import GVCF


def _gvcf(spark, rows):
    return spark.createDataFrame(rows, GVCF)


# A made-up trio of gVCF records: A calls a SNP at 105, B has a reference block over it, C has no record there.
TRIO = [
    ("A", "chr1", 100, 104, "A", ["<NON_REF>"], "0/0", None, 30, 60, [0, 60, 900], None, {"END": "104"}),
    ("A", "chr1", 105, 105, "G", ["T", "<NON_REF>"], "0/1", [10, 12, 0], 22, 40, [40, 0, 120, 90, 150, 300], [5, 5, 6, 6], {"RAW_MQandDP": "79200,22"}),
    ("B", "chr1", 100, 110, "A", ["<NON_REF>"], "0/0", None, 25, 45, [0, 45, 700], None, {"END": "110"}),
    ("C", "chr1", 200, 210, "C", ["<NON_REF>"], "0/0", None, 25, 45, [0, 45, 700], None, {"END": "210"}),
    ("A", "chr1", 300, 300, "GT", ["G", "<NON_REF>"], "1/1", [0, 20, 0], 20, 50, [300, 50, 0, 400, 90, 500], None, None),
    ("B", "chr1", 300, 300, "G", ["C", "<NON_REF>"], "0/1", [9, 9, 0], 18, 60, [60, 0, 80, 200, 120, 300], None, None),
    ("C", "chr1", 299, 301, "AGT", ["A", "<NON_REF>"], "0/1", [9, 9, 0], 18, 60, [60, 0, 80, 200, 120, 300], None, None),
]


def test_combine_worked_trio(spark, monkeypatch):
    # Narrow bins, so that the blocks lie in several of them.
    monkeypatch.setattr(intervals, "WIDTHS", (2, 7))
    combined = genotyping.combine_gvcfs(_gvcf(spark, TRIO))
    rows = {(r.pos, r.sample_id): r for r in combined.collect()}
    assert (105, "C") not in rows
    assert rows[(105, "A")].kind == "variant" and rows[(105, "A")].pl == [40, 0, 120]
    assert rows[(105, "B")].kind == "block" and rows[(105, "B")].pl == [0, 45, 700]
    site300 = rows[(300, "A")]
    assert site300.ref == "GT" and site300.alts == ["CT", "G"]
    # B's SNP G>C is padded to GT>CT; the site's deletion allele G takes B's <NON_REF> likelihoods.
    assert rows[(300, "B")].pl == [60, 0, 80, 200, 120, 300]
    # A's deletion GT>G is allele 2 of the site; CT, which A did not report, takes A's <NON_REF> entries.
    assert rows[(300, "A")].pl == [300, 400, 500, 50, 90, 0]
    assert rows[(300, "C")].kind == "spanned" and rows[(300, "C")].pl is None


def test_call_and_quality(spark):
    combined = genotyping.combine_gvcfs(_gvcf(spark, TRIO))
    calls = genotyping.genotype_calls(combined)
    got = {(r.pos, r.sample_id): (r.gt, r.gq) for r in calls.collect()}
    assert got[(105, "A")] == ("0/1", 40) and got[(105, "B")] == ("0/0", 45)
    assert got[(300, "C")] == ("./.", None)
    sites, _ = genotyping.joint_genotype(combined, min_qual=0.0)
    s105 = [r for r in sites.collect() if r.pos == 105][0]
    assert s105.ac == [1] and s105.an == 4 and abs(s105.af[0] - 0.25) < 1e-12
    # QUAL is the Phred-scaled probability that every sample is homozygous reference.
    theta = genotyping.HETEROZYGOSITY
    prior = [1 - 1.5 * theta, theta, theta / 2]

    def log_p_ref(pl):
        w = [10 ** (-p / 10) * q for p, q in zip(pl, prior)]
        return math.log10(w[0] / sum(w))

    expected = -10 * (log_p_ref([40, 0, 120]) + log_p_ref([0, 45, 700]))
    assert abs(s105.qual - expected) < 1e-9
    kept, _ = genotyping.joint_genotype(combined)
    assert 105 not in [r.pos for r in kept.collect()]


def test_all_equal_likelihoods_are_no_call(spark):
    rows = [("S", "chr1", 10, 10, "A", ["C", "<NON_REF>"], "./.", None, 0, 0, [0, 0, 0, 0, 0, 0], None, None)]
    calls = genotyping.genotype_calls(genotyping.combine_gvcfs(_gvcf(spark, rows))).collect()
    assert calls[0].gt == "./." and calls[0].gq == 0


def test_fisher_strand_matches_direct_sum(spark):
    def fisher(a, b, c, d):
        lf = math.lgamma
        r1, r2, c1, n = a + b, c + d, a + c, a + b + c + d

        def p(x):
            return math.exp(lf(r1 + 1) + lf(r2 + 1) + lf(c1 + 1) + lf(n - c1 + 1) - lf(n + 1) - lf(x + 1) - lf(r1 - x + 1) - lf(c1 - x + 1) - lf(r2 - c1 + x + 1))

        po = p(a)
        tot = sum(p(x) for x in range(max(0, r1 + c1 - n), min(r1, c1) + 1) if p(x) <= po * (1 + 1e-7))
        return -10 * math.log10(min(1.0, tot))

    tables = [(5, 5, 6, 6), (20, 1, 2, 25), (0, 0, 3, 0), (10, 0, 0, 10)]
    df = spark.createDataFrame(tables, "a int, b int, c int, d int")
    got = [r[0] for r in df.select(genotyping._fisher_phred(*[F.col(x).cast("double") for x in "abcd"])).collect()]
    for (a, b, c, d), g in zip(tables, got):
        assert abs(g - fisher(a, b, c, d)) < 1e-6


def test_fisher_strand_grows_with_depth(spark):
    tables = [(100, 50, 100, 25), (1000, 500, 1000, 250), (10000, 5000, 10000, 2500)]
    df = spark.createDataFrame(tables, "a int, b int, c int, d int")
    got = [r[0] for r in df.select(genotyping._fisher_phred(*[F.col(x).cast("double") for x in "abcd"])).collect()]
    assert [round(x) for x in got] == [18, 144, 1364]


def test_joint_calling_with_recalibration(spark, sf001, tmp_path):
    from varloom.plans import joint_calling

    out = joint_calling.joint_calling_job(spark, sf001, out_dir=str(tmp_path), use_vqsr=True)
    filters = {r.filter for r in out.collect()}
    assert filters <= {"PASS", "HARD_FILTER", "VQSRTrancheSNP99.00to100.00", "VQSRTrancheINDEL99.00to100.00"}
    assert "PASS" in filters


def test_several_records_of_a_sample_are_merged(spark):
    """Made-up records: one sample has two single-ALT records at a position, in either order."""
    rows = [
        ("A", "chr1", 105, 105, "A", ["C", "<NON_REF>"], "0/1", [10, 12, 0], 22, 40, [400, 0, 420, 450, 460, 800], None, None),
        ("A", "chr1", 105, 105, "A", ["G", "<NON_REF>"], "0/1", [10, 11, 0], 21, 40, [390, 0, 410, 450, 460, 800], None, None),
        ("B", "chr1", 100, 110, "A", ["<NON_REF>"], "0/0", None, 25, 45, [0, 45, 700], None, {"END": "110"}),
    ]
    for order in (rows, rows[::-1]):
        sites, calls = genotyping.joint_genotype(genotyping.combine_gvcfs(_gvcf(spark, order)))
        assert [(r.alts, r.ac, r.an) for r in sites.collect()] == [(["C", "G"], [1, 1], 4)]
        assert {r.sample_id: (r.gt, r.ad) for r in calls.collect()} == {"A": ("1/2", [10, 12, 11]), "B": ("0/0", None)}
        counted = genotyping.allele_counts_from_calls(_gvcf(spark, order)).collect()
        assert [(r.ref, r.alts, r.ac, r.an, r.af) for r in counted] == [("A", ["C", "G"], [1, 1], 4, [0.25, 0.25])]
        b = 10 * math.log10(1 + 10 ** -4.5 + 10 ** -70)
        assert abs(counted[0].qual - 400 - b) < 1e-6


def test_records_with_conflicting_ref_are_reported(spark):
    rows = [
        ("A", "chr1", 5, 6, "GT", ["G"], "1/1", None, 20, 50, [300, 50, 0], None, None),
        ("B", "chr1", 5, 5, "C", ["T"], "1/1", None, 20, 50, [300, 50, 0], None, None),
    ]
    df = _gvcf(spark, rows)
    assert [r.sample_id for r in genotyping.conflicting_records(df).collect()] == ["B"]
    assert [(r.ref, r.ac, r.an) for r in genotyping.allele_counts_from_calls(df).collect()] == [("GT", [2], 2)]


def _fisher(a, b, c, d):
    """Phred-scaled two-sided p-value from log factorials over the whole support."""
    def log_choose(n, k):
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    weights = {x: log_choose(a + b, x) + log_choose(c + d, a + c - x) for x in range(max(0, a - d), min(a + b, a + c) + 1)}
    top = max(weights.values())
    tail = sum(math.exp(w - weights[a]) for w in weights.values() if w <= weights[a] + 1e-6)
    return max(0.0, -10 * (weights[a] - top + math.log(tail) - math.log(sum(math.exp(w - top) for w in weights.values()))) / math.log(10))


def test_strand_bias_of_deep_and_skewed_tables(spark):
    tables = [(0, 0, 0, 0), (3, 0, 0, 3), (10, 200, 1, 0), (25_000, 25_100, 24_900, 25_000), (26_000, 24_000, 24_500, 25_500), (90_000, 5_000, 4_900, 100), (5, 60_000, 9, 40_000), (400, 0, 0, 300)]
    rows = spark.createDataFrame(tables, "a long, b long, c long, d long")
    found = rows.select(genotyping._fisher_phred(*[F.col(x).cast("double") for x in "abcd"]).alias("fs")).collect()
    assert [r.fs for r in found] == pytest.approx([_fisher(*t) for t in tables], rel=1e-6, abs=1e-6)


def test_recalibration_labels_and_reasons(spark, sf001, tmp_path):
    """Sites of the cohort itself serve as training and truth sites for SNPs; indels have none and keep the hard filter."""
    from pathlib import Path

    from varloom.plans import joint_calling

    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("gvcf", "genome"):
        (folder / f"{name}.parquet").symlink_to(Path(sf001) / f"{name}.parquet")
    called = joint_calling.joint_genotype(spark, sf001).where("length(ref) = 1 and forall(alts, a -> length(a) = 1)")
    known = called.orderBy(F.desc("qual")).limit(120).select(
        F.lit("hapmap").alias("name"), F.lit("SNP").alias("mode"), "chr", "pos", "ref", F.get("alts", 0).alias("alt"), F.lit("rs1").alias("id"),
        F.lit(True).alias("known"), F.lit(True).alias("training"), F.lit(True).alias("truth"), F.lit(15.0).alias("prior"),
    )
    known.write.parquet(str(folder / "resources.parquet"))
    out = joint_calling.joint_calling_job(spark, str(folder), out_dir=str(tmp_path / "out"), use_vqsr=True)
    snp = F.forall("alts", lambda a: F.length(a) == 1) & (F.length("ref") == 1)
    assert {r.filter for r in out.where(snp).select("filter").distinct().collect()} == {"PASS", "VQSRTrancheSNP99.00to100.00"}
    assert {r.filter for r in out.where(~snp).select("filter").distinct().collect()} <= {"PASS", "HARD_FILTER"}
    reasons = {r.mode: r.reason for r in spark.read.parquet(str(tmp_path / "out" / "recalibration")).collect()}
    assert reasons["SNP"] is None and "training sites" in reasons["INDEL"]


def test_time_to_genotype_follows_the_number_of_likelihoods(spark):
    """A site of 120 alleles has 7,381 likelihoods per sample; they are made up for the test."""
    started = time.monotonic()
    combined = spark.range(64).select(
        F.lit("chr1").alias("chr"), F.lit(5).cast("long").alias("pos"), F.lit("A").alias("ref"),
        F.expr("transform(sequence(1, 120), i -> repeat('C', i + 1))").alias("alts"), F.concat(F.lit("S"), "id").alias("sample_id"),
        F.expr("transform(sequence(0, 7380), i -> if(i = id, 0, 400))").alias("pl"),
    )
    rows = genotyping.genotype_calls(combined).select("sample_id", "gt", "_log_p_ref").collect()
    assert {r.sample_id: r.gt for r in rows if r.sample_id in ("S0", "S1", "S2", "S3")} == {"S0": "0/0", "S1": "0/1", "S2": "1/1", "S3": "0/2"}
    assert all((r._log_p_ref > -1e-9) == (r.sample_id == "S0") for r in rows)
    assert time.monotonic() - started < 20
