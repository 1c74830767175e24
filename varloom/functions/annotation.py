"""Consequence impact classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Impact classes and the consequence substrings that select them, checked in this order;
# the first class with a matching pattern wins. '_' is a one-character wildcard (LIKE).
IMPACT_PATTERNS = [
    ("high_impact", ["stop_gained", "frameshift", "splice_acceptor", "splice_donor"]),
    ("moderate_impact", ["missense", "inframe"]),
    ("low_impact", ["synonymous", "intron"]),
]
DEFAULT_IMPACT = "modifier"
# Severity order used when picking one transcript per variant: higher is more severe.
IMPACT_RANK = {"high_impact": 4, "moderate_impact": 3, "low_impact": 2, "modifier": 1}


def consequence_impact(consequence: str | Column = "consequence") -> Column:
    """Impact class of a consequence string; NULL and unmatched terms are 'modifier'."""
    c = F.col(consequence) if isinstance(consequence, str) else consequence
    expr = None
    for label, patterns in IMPACT_PATTERNS:
        test = None
        for p in patterns:
            t = c.like(f"%{p}%")
            test = t if test is None else (test | t)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(DEFAULT_IMPACT)


def impact_rank(impact: str | Column = "consequence_impact") -> Column:
    c = F.col(impact) if isinstance(impact, str) else impact
    expr = None
    for label, rank in IMPACT_RANK.items():
        expr = F.when(c == label, rank) if expr is None else expr.when(c == label, rank)
    return expr.otherwise(0)
