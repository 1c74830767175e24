import os
from collections import Counter

import pytest
from varloom.operators import alignments
from varloom.schemas import READS


def _read(sample, pos, cigar, flag=0, chr_="chr1"):
    row = {f.name: None for f in READS.fields}
    row.update(sample_id=sample, qname="q", flag=flag, chr=chr_, pos=pos, mapq=60, cigar=cigar, tlen=0, read_length=10)
    return tuple(row[f.name] for f in READS.fields)


@pytest.mark.parametrize("bin_size", [3, 10, 100_000])
def test_uncovered_runs_match_brute_force(spark, bin_size):
    # Made-up reads: S2 has none on the territory, S3 only one that doesn't count.
    reads = [_read("S1", 5, "4M2D3M"), _read("S1", 5, "2M"), _read("S1", 28, "6M"), _read("S2", 500, "5M"), _read("S3", 5, "9M", flag=1024)]
    pieces = {
        "whole": [("chr1", 1, 20), ("chr1", 30, 34), ("chr2", 1, 4)],
        "cut": [("chr1", 8, 20), ("chr1", 1, 7), ("chr1", 3, 9), ("chr1", 30, 34), ("chr1", 30, 34), ("chr2", 1, 4), ("chr2", 9, 8)],
    }
    depth = Counter([*range(5, 9), *range(11, 14), 5, 6, *range(28, 34)])
    places = [("chr1", p) for p in [*range(1, 21), *range(30, 35)]] + [("chr2", p) for p in range(1, 5)]
    for regions in pieces.values():
        territory = alignments.merged_territory(spark.createDataFrame(regions, "chr string, start long, end long"))
        df = spark.createDataFrame(reads, READS)
        samples = df.select("sample_id").distinct()
        covered = alignments.depth_in_territory(df, territory, bin_size)
        got = {r.sample_id: r for r in alignments.territory_coverage(samples, covered, territory).collect()}
        inside = [depth[p] for c, p in places if c == "chr1"]
        assert (got["S1"].territory_bases, got["S1"].covered_bases) == (29, sum(d > 0 for d in inside))
        assert abs(got["S1"].mean_coverage - sum(inside) / 29) < 1e-12
        assert (got["S2"].covered_bases, got["S2"].mean_coverage, got["S3"].covered_bases) == (0, 0.0, 0)
        runs = sorted(tuple(r) for r in alignments.uncovered_runs(samples, covered, territory).collect())
        empty = [("chr1", 1, 20), ("chr1", 30, 34), ("chr2", 1, 4)]
        partly = [("chr1", 1, 4), ("chr1", 9, 10), ("chr1", 14, 20), ("chr1", 34, 34), ("chr2", 1, 4)]
        assert runs == [("S1", *r) for r in partly] + [(s, *r) for s in ("S2", "S3") for r in empty]


def test_empty_territory_has_no_shares(spark):
    none = alignments.merged_territory(spark.createDataFrame([], "chr string, start long, end long"))
    reads = spark.createDataFrame([_read("S1", 5, "4M")], READS)
    row = alignments.territory_coverage(reads.select("sample_id"), alignments.depth_in_territory(reads, none), none).first()
    assert tuple(row) == ("S1", 0, 0, None, None, None)
