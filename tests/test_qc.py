import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row
from varloom.operators import alignments
from varloom.plans import qc_jobs
from varloom.schemas import READS

SQL_CASES = [
    ("qc_report_import", "qc_report_import"),
    ("sample_qc_gate", "sample_qc_gate"),
    ("assay_aware_qc_gate", "assay_aware_qc_gate"),
    ("qc_failure_breakdown", "qc_failure_breakdown"),
    ("pass_manifest", "pass_manifest"),
    ("cohort_qc_job", "cohort_qc_job"),
    ("flagstat", "flagstat"),
    ("alignment_stats", "alignment_stats"),
    ("variant_stats", "variant_stats"),
    ("tstv_warning", "tstv_warning"),
    ("drop_reference_blocks", "drop_reference_blocks"),
    ("transform_counts", "transform_counts"),
    ("cohort_size_check", "cohort_size_check"),
    ("mean_coverage", "mean_coverage"),
    ("read_depth_runs", "read_depth_runs"),
    ("sample_qc_job", "sample_qc_job"),
]


def _walk(pos, cigar):
    import re

    covered, off = [], 0
    for n, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar):
        n = int(n)
        if op in "M=X":
            covered.extend(range(pos + off, pos + off + n))
        if op in "M=XDN":
            off += n
    return covered


def _brute_depth(rows):
    depth = defaultdict(Counter)
    for r in rows:
        if r.flag & (4 | 256 | 512 | 1024) or r.chr == "*":
            continue
        for p in _walk(r.pos, r.cigar):
            depth[(r.sample_id, r.chr)][p] += 1
    return depth


def _brute_runs(depth):
    runs = []
    for (s, c), d in depth.items():
        cur = None
        for p in sorted(d):
            if cur and p == cur[3] + 1 and d[p] == cur[4]:
                cur[3] = p
            else:
                if cur:
                    runs.append(tuple(cur))
                cur = [s, c, p, p, d[p]]
        if cur:
            runs.append(tuple(cur))
    return sorted(runs)


def _reads(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], READS)


# Reads made up for the test: overlaps, bin edges, every CIGAR operation and the excluded flags.
HAND_READS = [
    ("A", "r1", 0, "chr1", 1, 60, "4M", 0, 4),
    ("A", "r2", 0, "chr1", 3, 60, "4M", 0, 4),
    ("A", "r3", 0, "chr1", 95, 60, "3M2D3M1I2M4S", 0, 13),
    ("A", "r4", 1024, "chr1", 1, 60, "4M", 0, 4),
    ("A", "r5", 256, "chr1", 1, 60, "4M", 0, 4),
    ("A", "r6", 4, "*", 0, 0, "*", 0, 4),
    ("A", "r7", 0, "chr1", 98, 60, "2S5M100N5M", 0, 12),
    ("A", "r7", 0, "chr1", 98, 60, "2S5M100N5M", 0, 12),
    ("B", "r8", 512, "chr2", 10, 60, "5M", 0, 5),
    ("B", "r9", 0, "chr2", 10, 60, "5=2X3H", 0, 7),
    ("B", "r10", 0, "chr2", 17, 60, "3M", 0, 3),
]


@pytest.mark.parametrize("bin_size", [1, 7, 100, 100_000])
def test_depth_runs_match_brute_force(spark, bin_size):
    reads = _reads(spark, HAND_READS)
    rows = reads.collect()
    got = sorted(tuple(r) for r in alignments.read_depth_runs(reads, bin_size).collect())
    assert got == _brute_runs(_brute_depth(rows))


def test_worked_depth_example(spark):
    reads = [("S", "a", 0, "chr1", 1, 60, "4M", 0, 4), ("S", "b", 0, "chr1", 3, 60, "4M", 0, 4)]
    runs = sorted(tuple(r) for r in alignments.read_depth_runs(_reads(spark, reads), 2).collect())
    assert runs == [("S", "chr1", 1, 2, 1), ("S", "chr1", 3, 4, 2), ("S", "chr1", 5, 6, 1)]
    cov = alignments.mean_coverage(_reads(spark, reads)).collect()[0]
    assert cov.covered_bases == 6 and abs(cov.mean_coverage - 8 / 6) < 1e-12


def test_depth_on_table_matches_brute_force(spark, sf0001):
    reads = spark.read.schema(READS).parquet(os.path.join(sf0001, "reads.parquet"))
    rows = reads.collect()
    depth = _brute_depth(rows)
    got = sorted(tuple(r) for r in alignments.read_depth_runs(reads).collect())
    assert got == _brute_runs(depth)
    cov = {r.sample_id: (r.covered_bases, r.mean_coverage) for r in alignments.mean_coverage(reads).collect()}
    for s in {k[0] for k in depth}:
        n = sum(len(d) for (s2, _), d in depth.items() if s2 == s)
        tot = sum(sum(d.values()) for (s2, _), d in depth.items() if s2 == s)
        assert cov[s][0] == n and abs(cov[s][1] - tot / n) < 1e-9


def test_sample_qc_job(spark, sf0001, tmp_path):
    out = qc_jobs.sample_qc_job(spark, sf0001, out_dir=str(tmp_path))
    rows = {r.sample_id: r for r in out.collect()}
    flag = {r.sample_id: r.mapping_rate for r in qc_jobs.flagstat(spark, sf0001).collect()}
    cov = {r.sample_id: r.mean_coverage for r in qc_jobs.mean_coverage(spark, sf0001).collect()}
    assert set(rows) == set(flag) | {r.sample_id for r in qc_jobs.variant_stats(spark, sf0001).collect()}
    for s, r in rows.items():
        assert r.mapping_rate == flag.get(s) and r.mean_coverage == cov.get(s)
        assert r.qc_status == (len(r.fail_reasons) == 0)
    assert len(os.listdir(tmp_path / "reports")) >= len(rows)
