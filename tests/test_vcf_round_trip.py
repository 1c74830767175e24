import time
from collections import Counter

from pyspark.sql import functions as F

from varloom.plans import joint_calling


def test_joint_calls_survive_vcf_text(spark, sf001, tmp_path):
    """Calls read back from the written multi-sample VCF equal the genotyped calls, split per ALT."""
    out = joint_calling.vcf_to_calls(spark, sf001, out_dir=str(tmp_path)).collect()
    sites, calls = joint_calling._joint(spark, sf001)
    n_alts = {(r.chr, r.pos, r.ref): len(r.alts) for r in sites.collect()}
    gts = {(r.chr, r.pos, r.ref, r.sample_id): r.gt for r in calls.select("chr", "pos", "ref", "sample_id", F.col("gt")).collect()}
    samples = {k[3] for k in gts}
    # Every sample appears at every site of a multi-sample VCF; one without a record there is './.'.
    expected = Counter({(c, p, rf, s): n for (c, p, rf), n in n_alts.items() for s in samples})
    got = Counter((r.chr, r.pos, r.ref, r.sample_id) for r in out)
    assert got == expected
    for r in out:
        if n_alts[(r.chr, r.pos, r.ref)] == 1:
            assert r.gt == gts.get((r.chr, r.pos, r.ref, r.sample_id), "./.")
