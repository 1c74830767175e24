"""Order-insensitive comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

import varloom.plans as plans_pkg

TABLE_NAMES = [
    "calls", "population", "annotations", "samples", "qc_metrics", "gvcf", "genome", "reads",
    "transcripts", "sites", "resources", "curated_calls", "clinical_genes", "scores",
]


def sql_file(name: str) -> str:
    return plans_pkg.sql_text(name)


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
