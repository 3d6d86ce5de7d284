"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(*aliased_cols: Column) -> Column:
    """Project ``aliased_cols`` so that downstream filters and expressions reuse their results.

    Spark otherwise inlines a column's expression at every reference during predicate pushdown
    and projection collapsing. This single-row generator acts as a barrier to both.
    """
    return F.inline(F.array(F.struct(*aliased_cols)))
