import os
import random

import pytest

from tests.compare import assert_same, sql_file
from varloom.operators import genome
from varloom.plans import normalize_jobs
from varloom.schemas import GENOME


@pytest.mark.parametrize("job", ["decompose_records", "genome_tiles_flank", "genotype_from_likelihoods", "reference_check"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same(getattr(normalize_jobs, job)(spark, data_dir), data_dir, sql_file(job))


def _genome_map(rows):
    g = {}
    for r in rows:
        d = g.setdefault(r.chr, {})
        for i, b in enumerate(r.seq):
            d[r.start + i] = b
    return g


def _brute_normalize(g, chr_, pos, ref, alt):
    import re

    bases = g.get(chr_, {})
    plain = re.fullmatch("[ACGTN]+", ref) and re.fullmatch("[ACGTN]+", alt) and ref != alt
    ok = all(bases.get(pos + i) == b for i, b in enumerate(ref))
    if not ok:
        return pos, ref, alt, True
    if not plain:
        return pos, ref, alt, False
    while ref[-1] == alt[-1]:
        if min(len(ref), len(alt)) >= 2:
            ref, alt = ref[:-1], alt[:-1]
        elif (pos - 1) in bases:
            b = bases[pos - 1]
            ref, alt, pos = b + ref, b + alt, pos - 1
        else:
            break
    while len(ref) >= 2 and len(alt) >= 2 and ref[0] == alt[0]:
        ref, alt, pos = ref[1:], alt[1:], pos + 1
    return pos, ref, alt, False


def _genome_df(spark, tiles):
    return spark.createDataFrame([(c, (s - 1) // 1000, s, q) for c, s, q in tiles], GENOME)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_left_align_on_tables(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    out = normalize_jobs.left_align_variants(spark, data_dir).collect()
    gmap = _genome_map(spark.read.parquet(os.path.join(data_dir, "genome.parquet")).collect())
    dec = normalize_jobs.decompose_records(spark, data_dir).count()
    assert len(out) == dec
    for r in out:
        p, rf, al, _ = _brute_normalize(gmap, r.chr, r.pos, r.ref, r.alt)
        assert (r.norm_pos, r.norm_ref, r.norm_alt) == (p, rf, al), r


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reference_check_on_tables(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = spark.read.parquet(os.path.join(data_dir, "gvcf.parquet")).select("sample_id", "chr", "pos", "ref").collect()
    gmap = _genome_map(spark.read.parquet(os.path.join(data_dir, "genome.parquet")).collect())
    got = sorted(tuple(r) for r in normalize_jobs.reference_check(spark, data_dir).collect())

    def status(r):
        if r.chr not in gmap:
            return "unknown_contig"
        bases = [gmap[r.chr].get(r.pos + i) for i in range(len(r.ref))]
        if any(b is None for b in bases):
            return "not_covered"
        return "ok" if "".join(bases) == r.ref else "ref_mismatch"

    assert got == sorted((r.sample_id, r.chr, r.pos, r.ref, status(r)) for r in rows)


def test_reference_check_edges(spark):
    g = _genome_df(spark, [("chr1", 1, "ACGT" * 250), ("chr1", 1001, "TTTT" * 250)])
    recs = spark.createDataFrame(
        [("s", "chr1", 999, "GTT"), ("s", "chr1", 999, "GTA"), ("s", "chr1", 1999, "TTG"), ("s", "chr5", 1, "A"), ("s", "chr1", 1, "a")],
        "sample_id string, chr string, pos bigint, ref string",
    )
    got = {(r.pos, r.ref, r.chr): r.status for r in genome.reference_check(recs, g).collect()}
    assert got == {
        (999, "GTT", "chr1"): "ok", (999, "GTA", "chr1"): "ref_mismatch", (1999, "TTG", "chr1"): "not_covered",
        (1, "A", "chr5"): "unknown_contig", (1, "a", "chr1"): "ref_mismatch",
    }


def test_normalize_callset_job(spark, sf001, tmp_path):
    out = normalize_jobs.normalize_callset_job(spark, sf001, out_dir=str(tmp_path))
    assert out.columns == ["sample_id", "chr", "pos", "ref", "alt", "gt", "ref_mismatch"]
    assert out.count() == normalize_jobs.decompose_records(spark, sf001).count()
    counts = {r.step: r.n_records for r in spark.read.parquet(str(tmp_path / "transform_counts")).collect()}
    assert counts["after_split"] == counts["after_normalize"] >= counts["before_split"]
