"""Consecutive views and item-to-item transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.operators.interactions import PAIR_KEY, has
from tacitrec.operators.windows import top_n_per_group, with_adjacent_row
from tacitrec.runtime.scratch import materialize

VIEWING_ORDER = ["viewed_at", "log_id"]


def adjacent_views(views: DataFrame) -> DataFrame:
    """Pair each timestamped report with its user's ``previous_log_id`` and ``previous_item_id``."""
    valid_views = views.select(*VIEWING_ORDER, *PAIR_KEY).filter(
        has(*PAIR_KEY, "viewed_at")
    )
    with_previous = with_adjacent_row(
        valid_views, "user_id", VIEWING_ORDER, ["log_id", "item_id"]
    )
    # Duplicate reports sort next to each other, so deduplication needs no extra sort.
    return with_previous.filter(F.col("neighbour.log_id") != F.col("log_id")).select(
        "log_id",
        *PAIR_KEY,
        F.col("neighbour.log_id").alias("previous_log_id"),
        F.col("neighbour.item_id").alias("previous_item_id"),
    )


def top_successors(view_pairs: DataFrame, how_many: int) -> DataFrame:
    """Return the most frequent next items for each item, excluding self-transitions.

    Returns ``(item_id, position, next_id, transitions, share)``, where ``share`` is the fraction of
    all transitions from the item to a different one.
    """
    transitions = view_pairs.select("previous_item_id", "item_id").toDF(
        "item_id", "next_id"
    )
    counts = materialize(
        transitions.filter(F.col("item_id") != F.col("next_id"))
        .groupBy("item_id", "next_id")
        .agg(F.count("*").alias("transitions"))
    )
    totals = counts.groupBy("item_id").agg(F.sum("transitions").alias("total"))
    top_transitions = top_n_per_group(
        counts, ["item_id"], [F.desc("transitions"), "next_id"], how_many
    )
    share = F.col("transitions") / F.col("total")
    return top_transitions.join(totals, "item_id").select(
        "item_id", "position", "next_id", "transitions", share.alias("share")
    )
