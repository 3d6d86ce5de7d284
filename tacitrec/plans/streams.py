"""Run the streams in :mod:`tacitrec.streaming` until all available input has been processed.

Given a previous run's ``output`` directory, each stream resumes and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.jobs.settings import VIDEO_MODEL
from tacitrec.operators.factors import by_dimension
from tacitrec.operators.interactions import as_interactions
from tacitrec.operators.profiles import item_totals
from tacitrec.runtime.scratch import scratch_path
from tacitrec.sources import feeds
from tacitrec.sources.dataset import Dataset, with_video_column_names
from tacitrec.streaming import exports, requests, transitions, views


def stream_ingest_clip_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest clip count files incrementally, then aggregate the typed table by clip."""
    lines = Dataset(spark, data_dir).stream("clip_count_lines")
    parsed = exports.start_ingest(
        lines, feeds.CLIP_COUNTS, _folder(spark, output)
    ).wait()
    totals = item_totals(as_interactions(parsed, item="clip_id", strength="play_count"))
    return totals.toDF("clip_id", "lines", "users", "play_count")


def stream_artist_plays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running play totals per canonical artist."""
    dataset = Dataset(spark, data_dir)
    lines = dataset.stream("play_count_lines")
    return exports.start_artist_plays(
        lines, dataset.aliases(), _folder(spark, output)
    ).wait()


def stream_view_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the user-video training matrix."""
    events = Dataset(spark, data_dir).view_stream()
    return with_video_column_names(
        views.start_view_totals(events, _folder(spark, output)).wait()
    )


def stream_daily_model_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the saved model's daily mean score and RMSE."""
    dataset = Dataset(spark, data_dir)
    return views.start_daily_error(
        dataset.view_stream(), dataset.model(), _folder(spark, output)
    ).wait()


def stream_daily_top_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the daily top 10 videos by view count, the fallback for cold-start users."""
    events = Dataset(spark, data_dir).view_stream()
    return with_video_column_names(
        views.start_daily_top(events, 10, _folder(spark, output)).wait()
    )


def stream_user_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update user factors, holding the saved video factors fixed."""
    dataset = Dataset(spark, data_dir)
    events = dataset.view_stream()
    video_factors = dataset.video_factors()
    stream = views.start_user_vectors(
        events, video_factors, VIDEO_MODEL, _folder(spark, output)
    )
    return by_dimension(stream.wait())


def stream_video_transitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain transition counts between consecutively viewed videos."""
    events = Dataset(spark, data_dir).view_stream()
    return with_video_column_names(
        transitions.start_transitions(events, _folder(spark, output)).wait()
    )


def stream_recommendation_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve each request exactly once, excluding videos the user watched before the request."""
    dataset = Dataset(spark, data_dir)
    events = dataset.stream("recommendation_requests")
    stream = requests.start_answers(
        events, dataset.views(), dataset.model(), _folder(spark, output)
    )
    return with_video_column_names(stream.wait())


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or scratch_path(spark, "stream")
