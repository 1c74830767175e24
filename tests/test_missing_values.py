"""Missing and malformed values: they keep their own groups and fail their own checks."""
from varloom.operators.annotation import annotation_summary


def test_null_values_are_groups_of_their_own(spark):
    rows = [("chr1", 5, "A", "C", None, None), ("chr1", 5, "A", "C", "stop_gained&intron_variant", "protein_coding")]
    table = spark.createDataFrame(rows, "chrom string, pos long, ref string, alt string, consequence string, biotype string")
    counts = {(r.dimension, r.value): (r.n_rows, r.n_variants) for r in annotation_summary(table).collect()}
    assert counts == {
        ("consequence", None): (1, 1), ("consequence", "stop_gained"): (1, 1), ("consequence", "intron_variant"): (1, 1),
        ("chrom", "chr1"): (2, 1), ("biotype", None): (1, 1), ("biotype", "protein_coding"): (1, 1),
    }
