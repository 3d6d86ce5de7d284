"""Ingestion and validation of the exported feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.jobs.loading import load_aliases, load_export
from tacitrec.operators import interactions
from tacitrec.operators.stacking import union_with_label
from tacitrec.runtime.scratch import scratch_path
from tacitrec.sources import feeds
from tacitrec.sources.dataset import EXPORTS, Dataset
from tacitrec.sources.ingest import count_validation_results


def ingest_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tab-separated view counts, which have four integer fields per line."""
    return _load(spark, data_dir, "view_count_lines", feeds.VIEW_COUNTS)


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the view counts as ratings, allowing decimals and leaving the last field unvalidated."""
    return _load(spark, data_dir, "view_count_lines", feeds.VIEW_RATINGS)


def ingest_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the watch times, truncating decimal IDs and scaling minutes to interaction strength."""
    return _load(spark, data_dir, "watch_time_lines", feeds.WATCH_TIME)


def ingest_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the space-separated play counts without resolving aliases."""
    return _load(spark, data_dir, "play_count_lines", feeds.PLAY_COUNTS)


def ingest_clip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comma-separated clip counts, skipping lines with no user ID or an invalid number."""
    return _load(spark, data_dir, "clip_count_lines", feeds.CLIP_COUNTS)


def ingest_video_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the video titles, flagging lines with exactly two fields in ``exact_fields``."""
    return _load(spark, data_dir, "video_title_lines", feeds.VIDEO_TITLES)


def ingest_catalog_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the title lines with exactly two fields, as the clip job does."""
    return _load(spark, data_dir, "video_title_lines", feeds.CLIP_TITLES)


def ingest_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artist names, which extend to the end of the line and may contain tabs."""
    return _load(spark, data_dir, "artist_name_lines", feeds.ARTIST_NAMES)


def ingest_artist_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the aliases into a table, keeping the latest mapping for each alias by line number."""
    export_path = Dataset(spark, data_dir).path("artist_alias_lines")
    return load_aliases(spark, export_path, scratch_path(spark, "aliases"))


def ingest_aliases_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the alias lines with exactly two fields, as the artist recommender does."""
    return _load(spark, data_dir, "artist_alias_lines", feeds.TWO_FIELD_ARTIST_ALIASES)


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each export that would be accepted, be dropped, or fail a strict load."""
    data = Dataset(spark, data_dir)
    counts = {
        name: count_validation_results(feed, data.table(name))
        for name, feed in EXPORTS.items()
    }
    return union_with_label("feed", counts)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 valid clip count records."""
    return interactions.preview(Dataset(spark, data_dir).accepted("clip_count_lines"))


def _load(
    spark: SparkSession, data_dir: str, table: str, feed: feeds.Feed
) -> DataFrame:
    export_path = Dataset(spark, data_dir).path(table)
    return load_export(spark, feed, export_path, scratch_path(spark, feed.name))
