"""Fit implicit-feedback ALS from a random initialisation.

Initialisation depends only on the seed and the user ids, and
:mod:`tacitrec.operators.least_squares` is the solver at every data size. A given seed therefore
produces the same model on any cluster, up to floating-point rounding.
"""

from __future__ import annotations

import logging
from contextvars import copy_context

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.randomness import DEFAULT_SEED
from tacitrec.operators.factors import FactorModel, Factors
from tacitrec.operators.interactions import PAIR_KEY, has
from tacitrec.operators.least_squares import AlsSettings, FeedbackMatrix, fit_model
from tacitrec.runtime.scratch import prompt_shuffle_cleanup, scratch_scope

log = logging.getLogger(__name__)


def fit(
    interactions: DataFrame, settings: AlsSettings, seed: int = DEFAULT_SEED
) -> FactorModel:
    """Fit and materialize a model with a single-precision vector for every user and item.

    Duplicate user-item pairs count as separate rows, and rows with missing values are ignored.

    Raises:
        ValueError: If a strength is not finite in single precision.
    """
    return fit_matrix(FeedbackMatrix.of(interactions), settings, seed)


def fit_matrix(
    matrix: FeedbackMatrix, settings: AlsSettings, seed: int = DEFAULT_SEED
) -> FactorModel:
    """Like :func:`fit`, but on a prebuilt feedback matrix that can be reused across fits."""
    log.info("fitting %s on %d rows", settings, matrix.rows)
    # Only the model outlives the fit; intermediate tables and shuffle files are cleaned up.
    run_in_caller_scope = copy_context().run
    with scratch_scope(matrix.spark), prompt_shuffle_cleanup(matrix.spark):
        model = fit_model(matrix, settings, seed)
        float32_model = FactorModel(model.users.as_floats(), model.items.as_floats())
        return run_in_caller_scope(float32_model.materialized)


def fit_with_spark_estimator(
    interactions: DataFrame,
    settings: AlsSettings,
    blocks: int,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Fit with ``pyspark.ml``, to compare against or reproduce a Spark ML model.

    It minimises the same loss, but its initialisation also depends on ``blocks``. It supports only
    32-bit ids and does not split hot keys. Checkpointing is disabled, which is suitable for up to
    20 iterations.
    """
    estimator = ALS(
        implicitPrefs=True,
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.reg_param,
        alpha=settings.alpha,
        seed=seed,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="strength",
        checkpointInterval=-1,
    )
    spark_model = estimator.setNumBlocks(blocks).fit(
        interactions.filter(has(*PAIR_KEY, "strength"))
    )
    return from_spark_model(spark_model).materialized()


def from_spark_model(spark_model: ALSModel) -> FactorModel:
    """Convert a ``pyspark.ml`` ALS model to a :class:`FactorModel`."""
    users, items = (
        Factors(
            factors_df.withColumn("id", F.col("id").cast("bigint")), spark_model.rank
        )
        for factors_df in (spark_model.userFactors, spark_model.itemFactors)
    )
    return FactorModel(users, items)
