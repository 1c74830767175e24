import os

import pytest

from tests.compare import assert_same, sql_file
from varloom.operators import relatedness
from varloom.plans import relatedness_jobs
from varloom.plans.common import checkpointed
from varloom.sources.tables import load

JOBS = {"sample_relatedness": relatedness_jobs.sample_relatedness_job, "sample_ancestry": relatedness_jobs.sample_ancestry_job}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(JOBS[name](spark, data_dir), data_dir, sql_file(name))


@pytest.mark.parametrize("block", [1, 7, 16])
def test_blocks_of_samples_change_nothing(spark, sf0001, block):
    genotypes = checkpointed(spark, relatedness.sample_genotypes(load(spark, sf0001, "calls")))
    got = relatedness.kinship(spark, genotypes, load(spark, sf0001, "samples"), block)
    assert_same(got, sf0001, sql_file("sample_relatedness"))


def test_copy_of_a_sample_and_differing_genotypes(spark):
    schema = "chr string, pos long, ref string, alt string, filter string, sample_id string, gt string"
    # Made-up genotypes; S2 is S1 under another name, S3 is called in two ways at one place.
    first = [(10, "0/1"), (20, "1|0"), (30, "1/1"), (40, "0/0")]
    rows = [("chr1", p, "A", "C", "PASS", s, gt) for s in ("S1", "S2") for p, gt in first]
    rows += [("chr1", 10, "A", "C", "PASS", "S3", "0/1"), ("chr1", 10, "A", "C", "PASS", "S3", "1/1"), ("chr1", 40, "A", "C", "PASS", "S3", "1|1")]
    rows += [("chrX", 50, "A", "C", "PASS", "S4", "0/1"), ("chr1", 10, "A", "C", "pass", "S4", "0/1"), ("chr1", 10, "A", "C", "PASS", "S4", "0/.")]
    samples = spark.createDataFrame([("S1", "p1 "), ("S2", "P1"), ("S3", None)], "sample_id string, patient_id string")
    genotypes = relatedness.sample_genotypes(spark.createDataFrame(rows, schema))
    got = {(r.sample_a, r.sample_b): tuple(r)[2:] for r in relatedness.kinship(spark, genotypes, samples).collect()}
    assert got == {("S1", "S2"): (4, 4, 0, 0.5, True), ("S1", "S3"): (1, 0, 1, None, None), ("S2", "S3"): (1, 0, 1, None, None)}
    assert relatedness.kinship(spark, genotypes.limit(0), samples).collect() == []
