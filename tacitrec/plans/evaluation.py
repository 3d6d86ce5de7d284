"""Evaluation of the saved model on the view log, and of new models on held-out feedback."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.functions.lists import or_empty
from tacitrec.jobs.settings import CLIP_MODEL, VIDEO_MODEL
from tacitrec.operators import auc, list_quality, monitoring, scoring, tuning
from tacitrec.operators.interactions import PAIR_KEY
from tacitrec.operators.recommend import recommend
from tacitrec.operators.sampling import build_item_pool
from tacitrec.operators.stacking import union_with_label
from tacitrec.operators.views import deduplicate_reports
from tacitrec.runtime.parallel import run_concurrently
from tacitrec.runtime.scratch import materialize
from tacitrec.sources.dataset import Dataset, with_video_column_names


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's MSE and RMSE against the logged view counts."""
    data = Dataset(spark, data_dir)
    actual = data.views().withColumnRenamed("view_count", "strength")
    return scoring.compute_mse(actual, scoring.VectorScorer(data.model()))


def model_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the view reports per day that the saved model can and cannot score."""
    data = Dataset(spark, data_dir)
    return with_video_column_names(
        monitoring.daily_coverage(deduplicate_reports(data.views()), data.model())
    )


def auc_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's AUC for each user, along with the sampled negatives."""
    data = Dataset(spark, data_dir)
    samples = _build_view_log_trials(data).materialized()
    per_user = auc.sampled_auc(samples, scoring.VectorScorer(data.model()))
    negatives_by_user = samples.negatives.groupBy("user_id").agg(
        F.collect_list("item_id").alias("drawn")
    )
    return (
        per_user.filter(F.col("positives") > 0)
        .join(negatives_by_user, "user_id", "left")
        .select(
            "user_id",
            "positives",
            F.sort_array(or_empty("drawn")).alias("negative_ids"),
            (F.col("positives") * F.col("negatives")).alias("pairs"),
            "wins",
            "auc",
        )
    )


def auc_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved model's mean per-user AUC from sampled negatives."""
    data = Dataset(spark, data_dir)
    return auc.mean_auc(
        auc.sampled_auc(
            _build_view_log_trials(data), scoring.VectorScorer(data.model())
        )
    )


def auc_custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean AUC of a popularity baseline that scores videos by exported view count."""
    data = Dataset(spark, data_dir)
    return auc.mean_auc(
        auc.sampled_auc(_build_view_log_trials(data), _popularity_scorer(data))
    )


def auc_all_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's exact per-user AUC, using all unwatched videos as negatives."""
    data = Dataset(spark, data_dir)
    per_user = auc.exhaustive_auc(
        _count_view_log_positives(data), scoring.VectorScorer(data.model())
    )
    return per_user.filter(F.col("auc").isNotNull())


def auc_by_scorer(
    spark: SparkSession,
    data_dir: str,
    scorers: Mapping[str, scoring.Scorer] | None = None,
) -> DataFrame:
    """Compare named ``scorers`` by exact mean AUC, defaulting to the saved model and popularity."""
    data = Dataset(spark, data_dir)
    positives = _count_view_log_positives(data)
    scorers = scorers or {
        "factors": scoring.VectorScorer(data.model()),
        "popularity": _popularity_scorer(data),
    }
    tasks = [
        partial(auc.exhaustive_auc, positives, scorer) for scorer in scorers.values()
    ]
    return union_with_label(
        "scorer", dict(zip(scorers, map(auc.mean_auc, run_concurrently(spark, *tasks))))
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's ranking metrics at k=5 and k=10 against the view log."""
    data = Dataset(spark, data_dir)
    recommendations = recommend(data.model(), 10)
    return list_quality.ranking_metrics(
        recommendations, data.views(), data.table("user_factors"), [5, 10]
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each video appears in a user's top 10 with its number of viewers."""
    data = Dataset(spark, data_dir)
    model = data.model()
    recommendations = recommend(model, 10)
    videos = model.items.named("item_id")
    return with_video_column_names(
        list_quality.item_exposure(recommendations, data.views(), videos)
    )


def cross_validate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the clip model over five folds."""
    clips = materialize(Dataset(spark, data_dir).interactions("clip_count_lines"))
    return tuning.cross_validate(clips, CLIP_MODEL, folds=5)


def compare_strength_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare video models trained on view counts, watch time and binary feedback."""
    view_counts = Dataset(spark, data_dir).accepted("view_count_lines")
    signals = {
        "view_count": F.col("view_count"),
        "watch_seconds": F.col("watch_seconds"),
        "presence": F.lit(1),
    }
    interactions = materialize(view_counts.withColumnRenamed("video_id", "item_id"))
    return tuning.compare_signals(
        interactions, signals, replace(VIDEO_MODEL, iterations=10)
    )


def backtest_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ALS against a popularity baseline on first-time views in the log's last week."""
    views = Dataset(spark, data_dir).views()
    return list_quality.backtest(views, VIDEO_MODEL, test_days=7, how_many=10)


def _count_view_log_positives(data: Dataset) -> DataFrame:
    return auc.count_positives(deduplicate_reports(data.views(), *PAIR_KEY))


def _build_view_log_trials(data: Dataset) -> auc.EvaluationSamples:
    positives = _count_view_log_positives(data)
    return auc.draw_evaluation_samples(positives, build_item_pool(positives))


def _popularity_scorer(data: Dataset) -> scoring.Scorer:
    return scoring.popularity_scorer(data.interactions("view_count_lines"))
