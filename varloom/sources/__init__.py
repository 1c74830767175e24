"""Readers and writers: Parquet tables, VCF, SAM and annotation text, QC reports, file listings."""
