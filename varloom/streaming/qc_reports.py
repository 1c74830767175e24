"""Gate per-sample QC reports as their files land in a folder.

A file-source stream reads each new tab-separated report with the declared
schema, parses the mapping rate, applies the gate and appends the verdicts
to a Parquet table. The checkpoint folder records which files were
processed, so a restarted query continues where it stopped and no report
is gated twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from varloom.functions.qc import WGS, QcThresholds
from varloom.operators.qc import apply_gate, import_qc_reports
from varloom.schemas import QC_METRICS


def report_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Streaming DataFrame of QC report rows from '*.tsv' files with a header line."""
    return (
        spark.readStream.schema(QC_METRICS)
        .option("sep", "\t")
        .option("header", True)
        .option("pathGlobFilter", "*.tsv")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(folder)
    )


def gated_reports(reports: DataFrame, limits: QcThresholds = WGS) -> DataFrame:
    """Verdict per report row: sample_id, report_path, metrics, qc_status, fail_reasons."""
    return apply_gate(import_qc_reports(reports), limits)


def gate_report_table(spark: SparkSession, table: str, out_path: str, checkpoint: str) -> DataFrame:
    """Gate the report rows that reached a Parquet table since the last run; returns all decisions so far.

    Rows with the same report path are copies of one report and give one
    decision, however late a copy arrives, so the paths seen stay in the
    query's state. Each decision is appended when its report arrives. The
    checkpoint lets a restarted run go on where the last one stopped.
    """
    # A table of one file can only be watched through a pattern, so the name becomes one.
    folder, name = table.rstrip("/").rsplit("/", 1)
    reports = spark.readStream.schema(QC_METRICS).parquet(f"{folder}/{{{name}}}").dropDuplicates(["report_path"])
    decisions = gated_reports(reports).select("sample_id", "report_path", "qc_status", "fail_reasons")
    query = (
        decisions.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(decisions.schema).parquet(out_path)


def start_gate(
    spark: SparkSession, folder: str, out_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Start the gating query; ``available_now`` processes what is there and stops."""
    writer = (
        gated_reports(report_stream(spark, folder)).writeStream.format("parquet")
        .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
