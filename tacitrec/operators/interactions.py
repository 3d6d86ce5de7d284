"""Convert feedback to the interactions schema, and apply basic filters and aggregations."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.operators.joins import join_skewed

PAIR_KEY = ["user_id", "item_id"]


def as_interactions(
    df: DataFrame, *, item: str, strength: Column | str, user: str = "user_id"
) -> DataFrame:
    """Map columns to ``(user_id, item_id, strength)``, preserving ``line_no`` if present.

    ``strength`` may be any expression, such as a scaled watch time.
    """
    line_columns = ["line_no"] if "line_no" in df.columns else []
    return df.select(
        *line_columns,
        F.col(user).cast("bigint").alias("user_id"),
        F.col(item).cast("bigint").alias("item_id"),
        (F.col(strength) if isinstance(strength, str) else strength).alias("strength"),
    )


def pairs(df: DataFrame) -> DataFrame:
    """Select the user-item pairs where both IDs are non-null, keeping duplicates."""
    return df.select(*PAIR_KEY).filter(has(*PAIR_KEY))


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct non-null user-item pairs."""
    return pairs(df).distinct()


def has(column: str, *other_columns: str) -> Column:
    """Build a predicate that all columns are non-null, suitable for Parquet predicate pushdown."""
    is_not_null = F.col(column).isNotNull()
    return is_not_null & has(*other_columns) if other_columns else is_not_null


def user_table(spark: SparkSession, user_ids: Iterable[int]) -> DataFrame:
    """Create a ``user_id`` DataFrame from IDs, such as those passed on the command line."""
    return spark.createDataFrame(
        pa.table({"user_id": pa.array(list(user_ids), pa.int64())})
    )


def filter_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    """Filter ``df`` to the given users, or return it unchanged if ``users`` is None."""
    if users is None:
        return df
    return join_skewed(df, users.select("user_id").distinct(), "user_id", "left_semi")


def exclude_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Drop the rows of the given users. ``users`` is expected to be deduplicated."""
    return join_skewed(df, users.select("user_id"), "user_id", "left_anti")


def item_sets(df: DataFrame) -> DataFrame:
    """Collect each user's distinct items into an ascending ``item_ids`` array.

    Pairs are deduplicated first, so the task aggregating a user receives only distinct items.
    """
    item_ids = F.sort_array(F.collect_list("item_id"))
    return distinct_pairs(df).groupBy("user_id").agg(item_ids.alias("item_ids"))


def audiences(df: DataFrame) -> DataFrame:
    """Count each item's distinct users as ``audience``."""
    return distinct_pairs(df).groupBy("item_id").agg(F.count("*").alias("audience"))


def preview(df: DataFrame, how_many: int = 20) -> DataFrame:
    """Return the first ``how_many`` rows of a typed export by line number, for inspection."""
    return df.orderBy("line_no").limit(how_many)
