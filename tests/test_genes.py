import os

import pytest

from tests.compare import assert_same, sql_file
from varloom.operators import cohort, genes
from varloom.plans import flagship, gene_jobs

JOBS = {
    "disease_candidates": gene_jobs.disease_candidates_job,
    "gene_burden": gene_jobs.gene_burden_job,
    "cohort_summary_by_sex": flagship.cohort_summary_by_sex,
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(JOBS[name](spark, data_dir), data_dir, sql_file(name))


def test_inheritance_decides_what_is_a_candidate(spark):
    carried = spark.createDataFrame(
        [("S1", "v1", "REC", False), ("S2", "v1", "REC", True), ("S3", "v1", "REC", False), ("S3", "v2", "REC", False),
         ("S1", "v3", "XG", False), ("S2", "v3", "XG", False), ("S1", "v4", "DOM", False), ("S1", "v5", "OTHER", True)],
        "sample_id string, variant_id string, gene_symbol string, homozygous boolean",
    )
    diseases = spark.createDataFrame(
        [("REC", "a", "AR"), ("REC", "a", "AR"), ("XG", "b", "XL"), ("DOM", None, None), (None, "c", "AD")],
        "gene_symbol string, phenotype string, inheritance string",
    )
    samples = spark.createDataFrame([("S1", "P1", "M"), ("S2", "P2", "F")], "sample_id string, patient_id string, sex string")
    got = {(r.sample_id, r.variant_id, r.patient_id) for r in genes.disease_candidates(carried, diseases, samples).collect()}
    assert got == {("S2", "v1", "P2"), ("S3", "v1", None), ("S3", "v2", None), ("S1", "v3", "P1"), ("S1", "v4", "P1")}


def test_males_have_one_copy_of_chrx(spark):
    calls = spark.createDataFrame(
        [("chrX", 5, "A", "C", "PASS", s, gt, 30, 30, 50) for s, gt in [("M1", "1"), ("M2", "0/1"), ("F1", "1/1"), ("U1", "0/1")]],
        "chr string, pos long, ref string, alt string, filter string, sample_id string, gt string, dp int, lad int, gq int",
    )
    samples = spark.createDataFrame([("M1", "M"), ("M2", "M"), ("F1", "F")], "sample_id string, sex string")
    got = {r.sex: (r.no_of_homs, r.no_of_hets, r.no_of_hemis, r.allele_count, r.allele_number) for r in cohort.summary_by_sex(calls, samples).collect()}
    assert got == {"M": (0, 0, 2, 2, 2), "F": (1, 0, 0, 2, 2), None: (0, 1, 0, 1, 2)}
