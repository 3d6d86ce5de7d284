"""Artist alias resolution and play count statistics for the music service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.operators import aliases, profiles
from tacitrec.sources.dataset import Dataset


def resolved_plays(data: Dataset) -> DataFrame:
    """Return the play counts as interactions with canonical artist IDs."""
    return aliases.resolve(data.interactions("play_count_lines"), data.aliases())


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each play record to its canonical artist, keeping the original ID as ``played_id``."""
    plays = resolved_plays(Dataset(spark, data_dir))
    return plays.select(
        "line_no", "user_id", "original_id", "item_id", "strength"
    ).toDF("line_no", "user_id", "played_id", "artist_id", "play_count")


def alias_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who played the same canonical artist under multiple IDs."""
    data = Dataset(spark, data_dir)
    collisions = aliases.find_collisions(
        aliases.collision_candidates(resolved_plays(data), data.aliases())
    )
    return collisions.toDF("user_id", "artist_id", "played_ids", "lines", "play_count")


def alias_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve alias chains to their roots and flag cycles, showing what a single hop misses."""
    return aliases.find_chain_roots(Dataset(spark, data_dir).aliases())


def artist_play_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 artists by play count, with their latest names."""
    data = Dataset(spark, data_dir)
    top_artists = profiles.top_items(
        resolved_plays(data), data.catalog("artist_name_lines"), 100
    )
    return top_artists.select("position", "item_id", "title", "strength", "users").toDF(
        "position", "artist_id", "name", "play_count", "listeners"
    )


def approx_artist_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist to show which have enough feedback for training."""
    estimates = profiles.estimated_audiences(resolved_plays(Dataset(spark, data_dir)))
    return estimates.toDF("artist_id", "lines", "listeners")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid artist name lines and the distinct aliases."""
    data = Dataset(spark, data_dir)
    return profiles.table_counts(data.catalog("artist_name_lines"), data.aliases())
