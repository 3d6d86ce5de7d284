"""Helpers for operators implemented purely as column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation at each use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indexes(values: Column) -> Column:
    """Return the zero-based indexes of an array."""
    return F.transform(values, lambda _, i: i)


def split_into_runs(values: Column, is_run_start: Callable[[Column], Column]) -> Column:
    """Split an array into runs, starting a new one at index 0 and where ``is_run_start`` holds."""
    starts = F.filter(
        indexes(values), lambda i: F.when(i == 0, True).otherwise(is_run_start(i))
    )

    def slice_runs(run_starts: Column) -> Column:
        def slice_run(start: Column, run_idx: Column) -> Column:
            end = F.coalesce(F.get(run_starts, run_idx + 1), F.size(values))
            return F.slice(values, start + 1, end - start)

        return F.transform(run_starts, slice_run)

    return let(starts, slice_runs)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], fields: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so no Python worker is needed."""
    values = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{fields}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(values))
