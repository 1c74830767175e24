import os

from varloom.streaming.qc_reports import start_gate


def _write(folder, name, rows):
    with open(os.path.join(folder, name), "w") as f:
        f.write("sample_id\tmean_coverage\tmapping_rate\ttstv_ratio\tn_variants\treport_path\n")
        for r in rows:
            f.write("\t".join(r) + "\n")


def test_reports_are_gated_once_across_restarts(spark, tmp_path):
    incoming, out, ckpt = tmp_path / "in", tmp_path / "out", tmp_path / "ckpt"
    incoming.mkdir()
    # Made-up QC reports for the test.
    _write(incoming, "a.tsv", [("S1", "30.0", "95.00%", "1.8", "10", "qc/S1.tsv"), ("S2", "29.9", "97%", "2.0", "10", "qc/S2.tsv")])
    start_gate(spark, str(incoming), str(out), str(ckpt), available_now=True).awaitTermination()
    _write(incoming, "b.tsv", [("S3", "40", " 94.9% ", "2.6", "10", "qc/S3.tsv")])
    start_gate(spark, str(incoming), str(out), str(ckpt), available_now=True).awaitTermination()
    rows = {r.sample_id: (r.qc_status, r.fail_reasons) for r in spark.read.parquet(str(out)).collect()}
    assert rows == {
        "S1": (True, []),
        "S2": (False, ["LOW_COVERAGE"]),
        "S3": (False, ["LOW_MAPPING_RATE", "ABNORMAL_TSTV"]),
    }
