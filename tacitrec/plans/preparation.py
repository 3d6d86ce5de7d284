"""Profiling and preparation of feedback data for training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.jobs.evaluation import write_split
from tacitrec.jobs.upkeep import ViewTotals
from tacitrec.operators import catalog, profiles, sampling
from tacitrec.operators.interactions import distinct_pairs, item_sets, filter_users
from tacitrec.operators.stacking import union_with_label
from tacitrec.runtime.scratch import materialize, scratch_path
from tacitrec.sources.dataset import CATALOG_BY_EXPORT, Dataset, with_video_column_names


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, sparsity, duplicate pairs and skew of each interaction matrix."""
    data = Dataset(spark, data_dir)
    stats = {
        name: profiles.matrix_profile(data.interactions(name))
        for name in CATALOG_BY_EXPORT
    }
    return union_with_label("feed", stats)


def approx_strength_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each feed's strengths to help tune ALS alpha."""
    data = Dataset(spark, data_dir)
    probabilities = [0.5, 0.9, 0.99, 0.999]
    quantiles = {
        name: profiles.strength_quantiles(data.interactions(name), probabilities)
        for name in CATALOG_BY_EXPORT
    }
    return union_with_label("feed", quantiles)


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's items with missing or empty titles, which a title join drops or leaves blank."""
    data = Dataset(spark, data_dir)
    gaps = {
        name: catalog.gaps(data.interactions(name), data.catalog(catalog_table))
        for name, catalog_table in CATALOG_BY_EXPORT.items()
    }
    return union_with_label("feed", gaps)


def tag_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the Spark input partition ID to each row of the view log."""
    return profiles.with_partition_id(Dataset(spark, data_dir).table("view_log"))


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct watched video IDs in ascending order, with their count."""
    watched_sets = item_sets(Dataset(spark, data_dir).views()).toDF(
        "user_id", "video_ids"
    )
    return watched_sets.withColumn("videos", F.size("video_ids").cast("bigint"))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the exported view counts to users who requested recommendations."""
    data = Dataset(spark, data_dir)
    return filter_users(
        data.accepted("view_count_lines"), data.table("recommendation_requests")
    )


def history_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles watched by users who requested recommendations."""
    data = Dataset(spark, data_dir)
    history = filter_users(data.views(), data.table("recommendation_requests"))
    return with_video_column_names(
        catalog.titled_history(history, data.catalog("video_title_lines"))
    )


def item_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indices to the played artists to build the negative sampling pool."""
    pool = sampling.build_item_pool(
        Dataset(spark, data_dir).interactions("play_count_lines")
    )
    return pool.rows.toDF("artist_id", "idx")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the view counts deterministically into 90% training and 10% holdout sets."""
    view_counts = (
        Dataset(spark, data_dir).accepted("view_count_lines").drop("watch_seconds")
    )
    return write_split(view_counts, scratch_path(spark, "split"))


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one unplayed artist as a negative for each distinct artist a user has played."""
    positives = materialize(
        distinct_pairs(Dataset(spark, data_dir).interactions("play_count_lines"))
    )
    negatives = sampling.sample_negative_items(
        positives, sampling.build_item_pool(positives)
    )
    return negatives.toDF("user_id", "draw", "artist_id")


def merge_view_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the exported totals per user and video, then upsert the view log into them.

    If ``output`` is the directory of a previous run, only reports added since that run are merged.
    """
    data = Dataset(spark, data_dir)
    totals = ViewTotals(spark, output or scratch_path(spark, "view-totals"))
    totals.create(data.accepted("view_count_lines"))
    totals.merge(data.views())
    return with_video_column_names(totals.read())
