import os

import pytest

from tests.compare import assert_same, sql_file
from varloom.operators import intervals
from varloom.plans import report_jobs

JOBS = [
    "distinct_sites", "variant_class", "locus_sort", "restrict_contigs", "het_hom_ratio", "pick_transcript",
    "annotation_summary", "callset_benchmark_job", "genotype_concordance", "restrict_to_exons", "transcript_overlap",
]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tmp_path, job, scale):
    data_dir = os.path.join(data_root, scale)
    fn = getattr(report_jobs, job)
    kwargs = {"out_dir": str(tmp_path)} if "out_dir" in fn.__code__.co_varnames else {}
    assert_same(fn(spark, data_dir, **kwargs), data_dir, sql_file(job))


@pytest.mark.parametrize("bin_size", [1, 10, 1000])
def test_binned_restriction_matches_naive(spark, bin_size):
    calls = spark.createDataFrame(
        [("chr1", 5), ("chr1", 5), ("chr1", 10), ("chr1", 11), ("chr2", 7), ("chr1", 100)], "chr string, pos bigint"
    )
    regions = spark.createDataFrame([("chr1", 1, 10), ("chr1", 5, 12), ("chr1", 99, 99), ("chr3", 1, 50)], "chr string, start bigint, end bigint")
    got = sorted(tuple(r) for r in intervals.restrict_to_regions(calls, regions, bin_size).collect())
    assert got == [("chr1", 5), ("chr1", 5), ("chr1", 10), ("chr1", 11)]


def test_benchmark_inside_regions(spark):
    from varloom.operators import validation

    schema = "sample_id string, chr string, pos bigint, ref string, alt string, gt string"
    # Made-up calls and truth genotypes for the test.
    truth = spark.createDataFrame([("S", "chr1", 10, "A", "C", "0|1"), ("S", "chr1", 20, "A", "G", "1/1"), ("S", "chr1", 500, "A", "T", "0/1")], schema)
    query = spark.createDataFrame([("S", "chr1", 10, "A", "C", "1/0"), ("S", "chr1", 20, "A", "G", "0/1"), ("S", "chr1", 30, "AT", "A", "0/1")], schema)
    regions = spark.createDataFrame([("chr1", 1, 100)], "chr string, start bigint, end bigint")
    labels = validation.label_calls(query, truth, regions)
    got = sorted((r.pos, r.label) for r in labels.collect())
    assert got == [(10, "tp"), (20, "fn"), (20, "fp"), (30, "fp")]
    m = {r.variant_type: r for r in validation.accuracy_metrics(labels).collect()}
    assert (m["SNP"].tp, m["SNP"].fp, m["SNP"].fn) == (1, 1, 1) and m["INDEL"].precision == 0.0 and m["INDEL"].recall is None


def test_pick_transcript_prefers_canonical(spark):
    from varloom.operators.annotation import pick_transcript
    from varloom.schemas import ANNOTATIONS, TRANSCRIPTS

    def ann(feature, consequence):
        row = {f.name: None for f in ANNOTATIONS.fields}
        row.update(chrom="chr1", pos=5, ref="A", alt="C", feature=feature, consequence=consequence)
        return tuple(row[f.name] for f in ANNOTATIONS.fields)

    annotations = spark.createDataFrame([ann("T2", "stop_gained"), ann("T1", "intron_variant"), ann(None, "missense_variant")], ANNOTATIONS)
    tx = spark.createDataFrame([("T1", "G", "S", "protein_coding", "chr1", 1, 9, "+", True, None, None, [])], TRANSCRIPTS)
    assert [tuple(r) for r in pick_transcript(annotations).collect()] == [("chr1-5-A-C", "T2", "stop_gained", "high_impact")]
    assert [tuple(r) for r in pick_transcript(annotations, tx).collect()] == [("chr1-5-A-C", "T1", "intron_variant", "low_impact")]


@pytest.mark.parametrize("bin_size", [7, 100, 100_000])
def test_binned_transcript_overlap_matches_naive(spark, bin_size):
    import random

    from varloom.schemas import TRANSCRIPTS

    rnd = random.Random(bin_size)
    # Made-up transcripts and variants on one contig, with flanks crossing bin edges.
    txs = []
    for i in range(12):
        start = rnd.randint(1, 3000)
        exons, pos = [], start
        for _ in range(rnd.randint(1, 4)):
            end = pos + rnd.randint(5, 60)
            exons.append(dict(start=pos, end=end))
            pos = end + rnd.randint(20, 200)
        txs.append((f"T{i}", "G", "S", "protein_coding", "chr1", start, exons[-1]["end"], rnd.choice("+-"), True, None, None, exons))
    variants = [("chr1", rnd.randint(1, 4000), rnd.choice(["A", "AT", "ATGC"]), "C") for _ in range(80)]
    tdf = spark.createDataFrame(txs, TRANSCRIPTS)
    vdf = spark.createDataFrame(variants, "chr string, pos bigint, ref string, alt string").distinct()
    got = sorted((r.pos, r.ref, r.transcript_id) for r in intervals.overlap_transcripts(vdf, tdf, flank=50, bin_size=bin_size).collect())
    want = sorted(
        {(p, ref, t[0]) for _, p, ref, _ in variants for t in txs if p <= t[6] + 50 and p + len(ref) - 1 >= t[5] - 50}
    )
    assert got == want
