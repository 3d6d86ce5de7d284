"""Item title lookups. A catalog has no unique key: an item may have zero or multiple rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.lists import empty_if_null, or_empty
from tacitrec.operators.interactions import distinct_pairs
from tacitrec.operators.joins import join_skewed


def as_catalog(typed_df: DataFrame, *, item: str, title: str) -> DataFrame:
    """Convert a typed title or name export to ``(title_line, item_id, title)``."""
    return typed_df.select("line_no", item, title).toDF(
        "title_line", "item_id", "title"
    )


def look_up(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Filter the catalog to the items present in ``items``."""
    return join_skewed(
        catalog, items.select("item_id").distinct(), "item_id", "left_semi"
    )


def with_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join ``df`` to the catalog, returning one row per match and dropping unmatched rows."""
    return join_skewed(df, catalog, "item_id")


def with_title_lists(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a ``titles`` array of the item's titles ordered by line number, empty if it has none.

    ``df`` is read twice so that titles are aggregated only for the items it contains.
    """
    titles = empty_if_null("title", by="title_line")
    title_lists = look_up(catalog, df).groupBy("item_id").agg(titles.alias("titles"))
    return join_skewed(df, title_lists, "item_id", "left").withColumn(
        "titles", or_empty("titles")
    )


def titled_history(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(user_id, title_line, item_id, title)`` per catalog row of each user's items."""
    history_with_titles = with_titles(distinct_pairs(history), catalog)
    return history_with_titles.select("user_id", "title_line", "item_id", "title")


def gaps(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return items with interactions but no usable title, with ``lines`` and ``users`` counts.

    ``gap`` is 'missing' if the item is not in the catalog, or 'empty' if all its titles are empty.
    """
    title_status = catalog.groupBy("item_id").agg(
        F.bool_or(F.col("title") != "").alias("usable")
    )
    gap_type = F.when(F.col("usable").isNull(), "missing").when(
        ~F.col("usable"), "empty"
    )
    return (
        join_skewed(interactions, title_status, "item_id", "left")
        .withColumn("gap", gap_type)
        .filter(F.col("gap").isNotNull())
        .groupBy("item_id", "gap")
        .agg(F.count("*").alias("lines"), F.count_distinct("user_id").alias("users"))
    )
