"""Profiling of interactions before training: size, sparsity, skew, quantiles and audiences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacitrec.operators.interactions import PAIR_KEY

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches use 2 ** 13 registers, for a standard error near 1%; small counts are exact.
_SKETCH_BITS = 13


def matrix_profile(interactions: DataFrame) -> DataFrame:
    """Compute one row of summary statistics for the user-item matrix in a single scan."""
    per_pair = interactions.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("strength") <= 0).alias("nonpositive"),
    )
    per_id = (
        per_pair.unpivot(["lines", "nonpositive"], PAIR_KEY, "side", "id")
        .groupBy("side", "id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("nonpositive").alias("nonpositive"),
            F.count("*").alias("pairs"),
            F.count_if(F.col("lines") > 1).alias("repeated"),
        )
    )

    def when_side(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    profile = per_id.agg(
        F.sum(when_side("user_id", "lines")).alias("lines"),
        F.count(when_side("user_id", "id")).alias("user_count"),
        F.count(when_side("item_id", "id")).alias("item_count"),
        F.sum(when_side("user_id", "pairs")).alias("pair_count"),
        F.sum(when_side("user_id", "repeated")).alias("repeated_pairs"),
        F.sum(when_side("user_id", "nonpositive")).alias("nonpositive_lines"),
        F.max(when_side("user_id", "lines")).alias("max_user_lines"),
        F.max(when_side("item_id", "lines")).alias("max_item_lines"),
    ).fillna(0)
    matrix_size = F.col("user_count").cast("double") * F.col("item_count")
    return profile.withColumn("density", F.try_divide("pair_count", matrix_size))


def strength_quantiles(
    interactions: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return approximate quantiles as ``(quantile, lines, strength)``; no rows for empty input."""
    estimates = F.percentile_approx(
        F.col("strength").cast("double"), quantiles, _QUANTILE_ACCURACY
    )
    summary = interactions.agg(
        F.count("*").alias("lines"), estimates.alias("strengths")
    )
    return summary.select(
        "lines", F.posexplode("strengths").alias("place", "strength")
    ).select(
        F.lit(list(quantiles))[F.col("place")].alias("quantile"), "lines", "strength"
    )


def item_totals(interactions: DataFrame) -> DataFrame:
    """Return each item's row count (``lines``), distinct ``users`` and total ``strength``."""
    return interactions.groupBy("item_id").agg(
        F.count("*").alias("lines"),
        F.count_distinct("user_id").alias("users"),
        F.sum("strength").alias("strength"),
    )


def estimated_audiences(interactions: DataFrame) -> DataFrame:
    """Return each item's ``lines`` and approximate distinct ``users``, shuffling only sketches."""
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_BITS))
    return interactions.groupBy("item_id").agg(
        F.count("*").alias("lines"), users.alias("users")
    )


def top_items(interactions: DataFrame, catalog: DataFrame, how_many: int) -> DataFrame:
    """Return the top :func:`item_totals` by strength, with ``position`` and latest ``title``."""
    order = [F.desc("strength"), "item_id"]
    top = item_totals(interactions).orderBy(*order).limit(how_many)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    titles = catalog.groupBy("item_id").agg(
        F.max_by("title", "title_line").alias("title")
    )
    return ranked.join(titles, "item_id", "left")


def table_counts(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row counting valid catalog rows (``name_lines``) and distinct ``aliases``."""
    distinct_aliases = aliases.agg(F.count_distinct("alias_id")).scalar()
    return catalog.agg(F.count("*").alias("name_lines")).withColumn(
        "aliases", distinct_aliases
    )


def with_partition_id(df: DataFrame) -> DataFrame:
    """Add each row's physical ``partition_id``, for inspecting partition skew."""
    return df.withColumn("partition_id", F.spark_partition_id())
