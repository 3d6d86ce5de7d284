"""Plans that train, update and save matrix factorization models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.jobs.settings import MUSIC_MODEL, VIDEO_MODEL
from tacitrec.jobs.training import retrain
from tacitrec.operators import als, least_squares
from tacitrec.operators.factors import FactorModel, by_dimension, describe_dimensions
from tacitrec.operators.interactions import PAIR_KEY, exclude_users
from tacitrec.operators.views import deduplicate_reports, view_strengths
from tacitrec.plans.artists import resolved_plays
from tacitrec.runtime.scratch import materialize, scratch_path
from tacitrec.sources.dataset import Dataset
from tacitrec.sources.models import load_model, save_model


def fit_view_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new video model on the view log (IDs require 64 bits) and return its factors."""
    strengths = materialize(_compute_strengths(Dataset(spark, data_dir).views()))
    return als.fit(strengths, VIDEO_MODEL).vectors("video")


def fit_artist_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the music model on alias-resolved plays, keeping duplicates, and return its factors."""
    plays = materialize(
        resolved_plays(Dataset(spark, data_dir)).select(*PAIR_KEY, "strength")
    )
    return als.fit(plays, MUSIC_MODEL).vectors("artist")


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for users unseen during training, without refitting the saved model."""
    dataset = Dataset(spark, data_dir)
    new_user_views = exclude_users(dataset.views(), dataset.table("user_factors"))
    user_factors = least_squares.fold_in(
        _compute_strengths(new_user_views), dataset.video_factors(), VIDEO_MODEL
    )
    return by_dimension(user_factors.named("user_id"))


def als_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warm-start ALS on the view log from the saved user factors; return factors by dimension.

    Given an interrupted run's ``output`` directory, resume from the last completed iteration.
    """
    dataset = Dataset(spark, data_dir)
    output = output or scratch_path(spark, "retrain")
    model = retrain(_compute_strengths(dataset.views()), dataset.user_factors(), output)
    return by_dimension(model.vectors("video"))


def als_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining loss per iteration, stopping once it improves by 0.5% or less."""
    dataset = Dataset(spark, data_dir)
    settings = least_squares.AlsSettings(
        rank=10, iterations=20, reg_param=0.01, alpha=40.0
    )
    return least_squares.loss_curve(
        _compute_strengths(dataset.views()),
        dataset.user_factors(),
        settings,
        min_gain=0.005,
    )


def model_save_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the factor tables as a model, reload it, and summarize the loaded factors."""
    model_dir = scratch_path(spark, "model")
    save_model(Dataset(spark, data_dir).model(), model_dir)
    return describe_dimensions(load_model(spark, model_dir).vectors("video"))


def model_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved model with one whose user factors are recomputed from the view log."""
    dataset = Dataset(spark, data_dir)
    model_dir = scratch_path(spark, "model")
    video_factors = save_model(dataset.model(), model_dir).items
    user_factors = least_squares.fold_in(
        _compute_strengths(dataset.views()), video_factors, VIDEO_MODEL
    ).as_floats()
    save_model(FactorModel(user_factors, video_factors), model_dir, overwrite=True)
    return describe_dimensions(load_model(spark, model_dir).vectors("video"))


def _compute_strengths(views: DataFrame) -> DataFrame:
    return view_strengths(deduplicate_reports(views, *PAIR_KEY))
