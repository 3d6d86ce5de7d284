"""Jobs for model evaluation and hyperparameter tuning."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.functions.randomness import DEFAULT_SEED
from tacitrec.jobs.resuming import register_run, model_once
from tacitrec.jobs.settings import LARGE_MODEL, VIDEO_GRID, WATCH_TIME_MODEL
from tacitrec.operators import als, tuning
from tacitrec.operators.factors import FactorModel
from tacitrec.operators.interactions import as_interactions
from tacitrec.operators.least_squares import (
    AlsSettings,
    FeedbackMatrix,
    validate_strengths,
)
from tacitrec.operators.recommend import recommend
from tacitrec.operators.sampling import with_holdout
from tacitrec.runtime import files
from tacitrec.runtime.parallel import run_concurrently
from tacitrec.runtime.scratch import scratch_scope
from tacitrec.sources import feeds
from tacitrec.sources.ingest import Export, ingest
from tacitrec.sources.tables import publish, publish_once


def write_split(df: DataFrame, output: str, *, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold out 10% of the numbered rows and publish the ``split``, partitioned by ``held_out``."""
    split = with_holdout(df, seed=seed)
    return publish(split, files.join(output, "split"), partition_by=["held_out"])


def tune_video_model(
    spark: SparkSession,
    view_counts: str,
    output: str,
    *,
    candidates: Sequence[AlsSettings] = VIDEO_GRID,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Grid-search the view-count model by holdout AUC and publish the ``leaderboard``."""
    with scratch_scope(spark):
        (counts,) = ingest(
            spark, output, Export(feeds.VIEW_COUNTS, view_counts), strict=strict
        )
        interactions = as_interactions(counts, item="video_id", strength="view_count")
        leaderboard = tuning.run_grid_search(interactions, candidates, seed)
        return publish(leaderboard, files.join(output, "leaderboard"))


def evaluate_watch_time_model(
    spark: SparkSession,
    watch_time: str,
    output: str,
    *,
    further_settings: Sequence[AlsSettings] = (),
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Compute the watch-time model's holdout AUC and its RMSE over all rows.

    Publishes a ``leaderboard`` ranked by descending AUC, with one row for the default
    hyperparameters and one for each entry in ``further_settings``.
    """
    with scratch_scope(spark):
        interactions = _load_watch_time(spark, watch_time, output, strict)
        candidates = [WATCH_TIME_MODEL, *further_settings]
        leaderboard = tuning.run_grid_search(
            interactions, candidates, seed, with_rmse=True
        )
        line_count = F.lit(interactions.count()).cast("bigint").alias("lines")
        report = leaderboard.select(
            "rank", "reg_param", "alpha", line_count, "users", "auc", "rmse", "place"
        )
        return publish(report, files.join(output, "leaderboard"))


def tune_refit_recommend(
    spark: SparkSession,
    watch_time: str,
    output: str,
    *,
    candidates: Sequence[AlsSettings] = (WATCH_TIME_MODEL, LARGE_MODEL),
    how_many: int = 10,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Tune the watch-time model by AUC, refit it on all rows and generate recommendations.

    Every step is checkpointed in ``output``: the ``split``, the ``candidates``' models, the
    ``leaderboard``, the refitted ``model`` and the ``recommendations``. An interrupted run
    resumes after the last completed step, so new input requires a new output directory.
    """
    run_config = {
        "watch_time": str(watch_time),
        "candidates": [asdict(settings) for settings in candidates],
        "how_many": how_many,
        "seed": seed,
    }
    register_run(spark, output, json.dumps(run_config))
    step_path = partial(files.join, output)

    def build_split() -> DataFrame:
        return with_holdout(
            _load_watch_time(spark, watch_time, output, strict), seed=seed
        )

    def fit_candidate_models() -> list[FactorModel]:
        matrix = FeedbackMatrix.of(split.filter(~F.col("held_out")))
        fit_fns = (
            partial(als.fit_matrix, matrix, settings, seed) for settings in candidates
        )
        steps = [
            partial(model_once, spark, step_path("candidates", str(index)), fit_fn)
            for index, fit_fn in enumerate(fit_fns)
        ]
        return run_concurrently(spark, *steps, tasks_each=matrix.by_user.blocks)

    def build_leaderboard() -> DataFrame:
        trials, models = run_concurrently(
            spark,
            lambda: tuning.build_holdout_trials(split, seed),
            fit_candidate_models,
        )
        results = [
            tuning.compute_holdout_auc(trials, model).select(
                F.lit(index).alias("candidate"),
                *tuning.hyperparameter_columns(candidates[index]),
                "*",
            )
            for index, model in enumerate(models)
        ]
        return tuning.leaderboard(results)

    def build_recommendations() -> DataFrame:
        recs = recommend(model, how_many).withColumnRenamed("item_id", "video_id")
        return recs.select("*", *tuning.hyperparameter_columns(best_settings))

    with scratch_scope(spark):
        split = publish_once(spark, step_path("split"), build_split)
        leaderboard = publish_once(spark, step_path("leaderboard"), build_leaderboard)
        best_settings = candidates[
            leaderboard.filter(F.col("place") == 1).first().candidate
        ]
        model = model_once(
            spark, step_path("model"), lambda: als.fit(split, best_settings, seed)
        )
        return publish_once(spark, step_path("recommendations"), build_recommendations)


def _load_watch_time(
    spark: SparkSession, path: str, output: str, strict: bool
) -> DataFrame:
    (watch_times,) = ingest(
        spark, output, Export(feeds.WATCH_TIME, path), strict=strict
    )
    interactions = as_interactions(watch_times, item="video_id", strength="strength")
    # Fitting only validates training rows; an invalid holdout strength would corrupt the RMSE.
    validate_strengths(interactions)
    return interactions
