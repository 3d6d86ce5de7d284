"""Helpers for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(array_col: Column | str) -> Column:
    """Replace a null array (e.g. from an outer join) with an empty array."""
    return F.coalesce(array_col, F.array())


def empty_if_null(value_col: str, by: str, where: Column | None = None) -> Column:
    """Collect a group's ``value_col`` into an array in ascending order of ``by``."""
    entry = F.struct(by, value_col)
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )[value_col]
