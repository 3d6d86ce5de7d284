"""Jobs that train models on implicit feedback and save them."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.functions.randomness import DEFAULT_SEED
from tacitrec.jobs.resuming import register_run
from tacitrec.jobs.settings import LARGE_MODEL, VIDEO_MODEL
from tacitrec.operators import als
from tacitrec.operators.factors import FactorModel, Factors
from tacitrec.operators.interactions import as_interactions
from tacitrec.operators.least_squares import (
    AlsSettings,
    FeedbackMatrix,
    next_model,
    warm_start,
)
from tacitrec.operators.scoring import VectorScorer, compute_mse
from tacitrec.runtime import files
from tacitrec.runtime.scratch import prompt_shuffle_cleanup, scratch_scope
from tacitrec.sources import feeds
from tacitrec.sources.ingest import Export, ingest
from tacitrec.sources.models import (
    is_saved,
    load_model,
    require_available_path,
    save_model,
)
from tacitrec.sources.tables import is_published, publish


def train_and_save(
    spark: SparkSession,
    ratings: str,
    model_folder: str,
    output: str | None = None,
    *,
    settings: AlsSettings = LARGE_MODEL,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Fit on the full view-count export, parsed as ratings, and save the model to a new directory.

    Publishes ``training_error``, one row of ``(lines, users, videos, mse, rmse)``, to ``output``,
    which defaults to ``<model_folder>-report``.

    Raises:
        FileExistsError: If ``model_folder`` exists. Raised before any data is read or written.
    """
    require_available_path(spark, model_folder)
    output = output or f"{files.join(model_folder)}-report"
    with scratch_scope(spark):
        (ratings_df,) = ingest(
            spark, output, Export(feeds.VIEW_RATINGS, ratings), strict=strict
        )
        interactions = as_interactions(ratings_df, item="video_id", strength="strength")
        model = save_model(
            als.fit(interactions, settings, seed), model_folder, is_stored=True
        )
        report = compute_mse(interactions, VectorScorer(model)).select(
            F.col("scored_rows").alias("lines"),
            F.lit(model.users.size).cast("bigint").alias("users"),
            F.lit(model.items.size).cast("bigint").alias("videos"),
            "mse",
            "rmse",
        )
        return publish(report, files.join(output, "training_error"))


def retrain(
    interactions: DataFrame,
    start: Factors,
    output: str,
    *,
    settings: AlsSettings = VIDEO_MODEL,
) -> FactorModel:
    """Warm-start from the user factors in ``start`` and save the model to ``<output>/model``.

    Training uses double precision. User factors are checkpointed after each iteration and are the
    only state the next one needs. An interrupted run resumes from the last completed iteration,
    so new input requires a new output directory.
    """
    spark = interactions.sparkSession
    model_folder = files.join(output, "model")
    register_run(spark, output, json.dumps(asdict(settings)))
    if is_saved(spark, model_folder):
        return load_model(spark, model_folder)

    def get_checkpoint_path(iteration: int) -> str:
        return files.join(output, "iterations", str(iteration))

    saved_iterations = (
        n
        for n in range(1, settings.iterations)
        if is_published(spark, get_checkpoint_path(n))
    )
    last_iteration = max(saved_iterations, default=0)
    if last_iteration:
        start = Factors(
            spark.read.parquet(get_checkpoint_path(last_iteration)), settings.rank
        )
    with scratch_scope(spark), prompt_shuffle_cleanup(spark):
        matrix = FeedbackMatrix.of(interactions)
        user_factors = warm_start(matrix, start, settings.rank)
        for iteration in range(last_iteration + 1, settings.iterations):
            user_factors = next_model(matrix, user_factors, settings).users
            user_factors = user_factors.read_from(
                publish(user_factors.table, get_checkpoint_path(iteration))
            )
        return save_model(
            next_model(matrix, user_factors, settings), model_folder, overwrite=True
        )
