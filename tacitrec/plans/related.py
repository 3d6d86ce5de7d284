"""Related videos and users, based on factor similarity, audience overlap and view sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.operators import overlap, sequences, similarity
from tacitrec.sources.dataset import Dataset, with_video_column_names


def similar_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each video in the saved model by cosine similarity."""
    neighbours = similarity.find_exact_neighbours(
        Dataset(spark, data_dir).video_factors(), 10
    )
    return neighbours.withColumnRenamed("id", "video_id")


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours of each user in the saved model."""
    neighbours = similarity.find_approximate_neighbours(
        Dataset(spark, data_dir).user_factors(), 10
    )
    return neighbours.withColumnRenamed("id", "user_id")


def also_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's top 10 co-viewed videos by Jaccard similarity of their audiences."""
    overlaps = overlap.overlapping_items(Dataset(spark, data_dir).views(), 10)
    return with_video_column_names(overlaps).withColumnRenamed(
        "shared", "shared_viewers"
    )


def adjacent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each view with the same user's previous view."""
    return with_video_column_names(
        sequences.adjacent_views(Dataset(spark, data_dir).views())
    )


def next_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five videos most often watched right after each video, excluding self-transitions."""
    transitions = sequences.adjacent_views(Dataset(spark, data_dir).views())
    return with_video_column_names(sequences.top_successors(transitions, 5))
