"""Hyperparameter tuning and signal selection by holdout AUC.

All candidates in a comparison share the same split and negative samples, so differences come from
the candidates alone. A grid search also reuses one partitioned feedback matrix. Fits run
concurrently only to the extent that a single fit would leave cluster capacity idle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacitrec.functions.randomness import DEFAULT_SEED
from tacitrec.operators import als
from tacitrec.operators.auc import (
    EvaluationSamples,
    count_positives,
    draw_evaluation_samples,
    mean_auc,
    sampled_auc,
)
from tacitrec.operators.factors import FactorModel
from tacitrec.operators.indexing import Indexed
from tacitrec.operators.least_squares import AlsSettings, FeedbackMatrix, block_count
from tacitrec.operators.sampling import build_item_pool, with_folds, with_holdout
from tacitrec.operators.scoring import VectorScorer, compute_mse
from tacitrec.operators.stacking import union_with_label
from tacitrec.runtime.parallel import run_concurrently
from tacitrec.runtime.scratch import materialize, prompt_shuffle_cleanup


def build_param_grid(
    *,
    ranks: Iterable[int],
    reg_params: Iterable[float],
    alphas: Iterable[float],
    iterations: int,
) -> list[AlsSettings]:
    """Return all hyperparameter combinations, with rank varying slowest and alpha fastest."""
    return [
        AlsSettings(rank, iterations, reg_param, alpha)
        for rank, reg_param, alpha in itertools.product(ranks, reg_params, alphas)
    ]


def hyperparameter_columns(settings: AlsSettings) -> list[Column]:
    """Return ``rank``, ``reg_param`` and ``alpha`` as literal columns."""
    return [
        F.lit(settings.rank).alias("rank"),
        F.lit(float(settings.reg_param)).alias("reg_param"),
        F.lit(float(settings.alpha)).alias("alpha"),
    ]


def build_holdout_trials(
    split: DataFrame, seed: int, pool: Indexed | None = None
) -> EvaluationSamples:
    """Use the ``held_out`` rows as positives and sample negatives from the items of all rows.

    Only held-out items are excluded, so a user's training items can appear among their negatives.
    """
    positives, pool = run_concurrently(
        split.sparkSession,
        lambda: count_positives(split.filter("held_out")),
        lambda: pool or build_item_pool(split),
    )
    return draw_evaluation_samples(positives, pool, seed).materialized()


def compute_holdout_auc(samples: EvaluationSamples, model: FactorModel) -> DataFrame:
    """Return one row with the number of ``users`` that can be evaluated and their mean ``auc``."""
    return mean_auc(sampled_auc(samples, VectorScorer(model)))


def leaderboard(results: Sequence[DataFrame]) -> DataFrame:
    """Union single-row results and add ``place`` by descending ``auc``; later results win ties."""
    place = F.row_number().over(
        Window.orderBy(F.desc_nulls_last("auc"), F.desc("_entry"))
    )
    return (
        union_with_label("_entry", dict(enumerate(results)))
        .withColumn("place", place)
        .drop("_entry")
    )


def run_grid_search(
    interactions: DataFrame,
    param_grid: Sequence[AlsSettings],
    seed: int = DEFAULT_SEED,
    *,
    with_rmse: bool = False,
) -> DataFrame:
    """Fit each configuration on 90% of the interactions and rank them by AUC on the rest.

    ``interactions`` must be materialized and have a ``line_no`` column. Returns
    ``(rank, reg_param, alpha, users, auc, place)``. ``with_rmse`` adds ``rmse`` over all rows,
    including the training set.
    """
    spark = interactions.sparkSession
    split = with_holdout(interactions, seed=seed)

    def fit_models() -> tuple[list[FactorModel], int]:
        matrix = FeedbackMatrix.of(split.filter(~F.col("held_out")))
        fit_jobs = [
            partial(als.fit_matrix, matrix, settings, seed) for settings in param_grid
        ]
        return (
            run_concurrently(spark, *fit_jobs, tasks_each=matrix.by_user.blocks),
            matrix.by_user.blocks,
        )

    def evaluate_model(settings: AlsSettings, model: FactorModel) -> DataFrame:
        result = compute_holdout_auc(samples, model).select(
            *hyperparameter_columns(settings), "*"
        )
        if with_rmse:
            error_metrics = compute_mse(interactions, VectorScorer(model))
            result = result.withColumn("rmse", error_metrics.select("rmse").scalar())
        return materialize(result)

    with prompt_shuffle_cleanup(spark):
        (models, num_blocks), samples = run_concurrently(
            spark, fit_models, lambda: build_holdout_trials(split, seed)
        )
        eval_jobs = [
            partial(evaluate_model, *fitted) for fitted in zip(param_grid, models)
        ]
        results = run_concurrently(spark, *eval_jobs, tasks_each=num_blocks)
    return leaderboard(results)


def cross_validate(
    interactions: DataFrame, settings: AlsSettings, folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-fold cross-validation on materialized interactions with a ``line_no`` column.

    Returns ``(fold, held_out_lines, users, auc)``.
    """
    spark = interactions.sparkSession
    folds_df = with_folds(interactions, folds, seed)
    fold_counts = folds_df.groupBy("fold").count()
    pool, fold_sizes = run_concurrently(
        spark,
        lambda: build_item_pool(interactions),
        lambda: dict(fold_counts.collect()),
    )

    def evaluate_fold(fold: int) -> DataFrame:
        split = folds_df.withColumn("held_out", F.col("fold") == fold)
        model, samples = run_concurrently(
            spark,
            lambda: als.fit(split.filter(~F.col("held_out")), settings, seed + fold),
            lambda: build_holdout_trials(split, seed + fold, pool),
        )
        holdout_count = (
            F.lit(fold_sizes.get(fold, 0)).cast("bigint").alias("held_out_lines")
        )
        return materialize(
            compute_holdout_auc(samples, model).select(holdout_count, "*")
        )

    eval_jobs = [partial(evaluate_fold, fold) for fold in range(1, folds + 1)]
    results = run_concurrently(
        spark, *eval_jobs, tasks_each=block_count(spark, sum(fold_sizes.values()))
    )
    return union_with_label("fold", dict(enumerate(results, start=1)))


def compare_signals(
    df: DataFrame,
    signals: Mapping[str, Column],
    settings: AlsSettings,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and evaluate one model per named strength expression.

    ``df`` must be materialized and have a ``line_no`` column. Returns ``(signal, users, auc)``.
    """
    spark = df.sparkSession
    split = with_holdout(df, seed=seed)
    training = split.filter(~F.col("held_out"))
    fit_jobs = [
        partial(als.fit, training.withColumn("strength", strength), settings, seed)
        for strength in signals.values()
    ]
    samples, models = run_concurrently(
        spark,
        lambda: build_holdout_trials(split, seed),
        lambda: run_concurrently(
            spark, *fit_jobs, tasks_each=block_count(spark, df.count())
        ),
    )
    results = (compute_holdout_auc(samples, model) for model in models)
    return union_with_label("signal", dict(zip(signals, results)))
