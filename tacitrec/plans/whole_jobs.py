"""Run the jobs in :mod:`tacitrec.jobs` end to end for all users in a dataset's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.jobs import evaluation, recommendations, training
from tacitrec.runtime.scratch import scratch_path
from tacitrec.sources.dataset import Dataset

_MUSIC_EXPORTS = ("play_count_lines", "artist_name_lines", "artist_alias_lines")


def job_video_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 5 videos per user from the view count and title exports."""
    inputs = _paths(spark, data_dir, "view_count_lines", "video_title_lines")
    return recommendations.recommend_videos(
        spark, *inputs, scratch_path(spark, "videos")
    )


def job_clip_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 clips per user from the clip count and title exports."""
    inputs = _paths(spark, data_dir, "clip_count_lines", "video_title_lines")
    return recommendations.recommend_clips(spark, *inputs, scratch_path(spark, "clips"))


def job_music_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 artists per user from the play count, name and alias exports."""
    inputs = _paths(spark, data_dir, *_MUSIC_EXPORTS)
    outputs = scratch_path(spark, "model"), scratch_path(spark, "artists")
    return recommendations.recommend_artists(spark, *inputs, *outputs)


def job_music_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's listening history, with artist names, from the music exports."""
    inputs = _paths(spark, data_dir, *_MUSIC_EXPORTS)
    return recommendations.list_music_history(
        spark, *inputs, scratch_path(spark, "history")
    )


def job_video_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank eight hyperparameter combinations on view counts."""
    inputs = _paths(spark, data_dir, "view_count_lines")
    return evaluation.tune_video_model(spark, *inputs, scratch_path(spark, "tuning"))


def job_watch_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a watch time model and return its held-out AUC and overall RMSE."""
    inputs = _paths(spark, data_dir, "watch_time_lines")
    output = scratch_path(spark, "evaluation")
    return evaluation.evaluate_watch_time_model(spark, *inputs, output).drop("place")


def job_train_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rank-50 model on view counts, save it, and return its training error."""
    inputs = _paths(spark, data_dir, "view_count_lines")
    return training.train_and_save(spark, *inputs, scratch_path(spark, "model"))


def tune_refit_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the better of two watch time model configurations and recommend 10 videos per user."""
    inputs = _paths(spark, data_dir, "watch_time_lines")
    return evaluation.tune_refit_recommend(spark, *inputs, scratch_path(spark, "refit"))


def _paths(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    return [Dataset(spark, data_dir).path(table) for table in tables]
