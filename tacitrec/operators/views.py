"""Deduplicate and aggregate player view reports, which may be incomplete, late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.operators.interactions import PAIR_KEY, has


def deduplicate_reports(views: DataFrame, *required_cols: str) -> DataFrame:
    """Drop reports missing ``log_id`` or any required column, then deduplicate by ``log_id``."""
    return views.filter(has("log_id", *required_cols)).dropDuplicates(["log_id"])


def view_strengths(reports: DataFrame) -> DataFrame:
    """Sum the positive view counts of deduplicated reports into a ``strength`` per user and item."""
    valid_reports = reports.filter(has(*PAIR_KEY) & (F.col("view_count") > 0))
    return valid_reports.groupBy(*PAIR_KEY).agg(F.sum("view_count").alias("strength"))


def view_totals(reports: DataFrame) -> DataFrame:
    """Aggregate deduplicated reports per user-item pair.

    Null counts are treated as 0 and null timestamps are ignored.
    """
    return (
        reports.filter(has(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("reports"),
            F.sum(F.coalesce("view_count", F.lit(0))).alias("view_count"),
            F.sum(F.coalesce("watch_seconds", F.lit(0))).alias("watch_seconds"),
            F.min("viewed_at").alias("first_viewed_at"),
            F.max("viewed_at").alias("last_viewed_at"),
        )
    )
