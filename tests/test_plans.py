"""Physical plans stay scalable: no cartesian or nested-loop joins, no Python in the data path."""

import pytest

from varloom.plans import flagship


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_pushes_filters_and_prunes_columns(spark, sf0001):
    plan = _plan(flagship.variant_summary_partial_calls(spark, sf0001))
    assert "PushedFilters: [IsNotNull(filter), IsNotNull(lad), EqualTo(filter,PASS), GreaterThanOrEqual(lad,20)]" in plan
    assert "ad:array" not in plan
