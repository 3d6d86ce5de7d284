"""Tests for saving and loading models."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.recommendation import ALS

from tacitrec.jobs.resuming import model_once
from tacitrec.operators.factors import FactorModel
from tacitrec.operators.scoring import score
from tacitrec.plans import training, training_sql
from tacitrec.sources import models
from tests.support import (
    INTERACTIONS_SCHEMA,
    Stopped,
    assert_matches_sql,
    create_df,
    model,
    collect_sorted_rows,
    stopping,
)

USERS = {2**40: [0.1, -2.5], -1: [0.0, 0.0]}
ITEMS = {7: [1e-300, 3.0]}


@pytest.fixture
def folder(spark, tmp_path):
    models.save_model(model(spark, USERS, ITEMS), str(tmp_path / "model"))
    return tmp_path / "model"


@pytest.fixture
def sparks_model(spark, tmp_path):
    interactions = create_df(
        spark, INTERACTIONS_SCHEMA, [(1, 10, 2), (1, 11, 1), (2, 11, 3)]
    )
    column_params = {
        "userCol": "user_id",
        "itemCol": "item_id",
        "ratingCol": "strength",
    }
    als_model = (
        ALS(rank=2, maxIter=1, implicitPrefs=True, **column_params)
        .setNumBlocks(1)
        .fit(interactions)
    )
    als_model.save(f"{tmp_path}/als")
    return als_model


def load_model_contents(spark, folder):
    loaded = models.load_model(spark, str(folder))
    return (
        dict(collect_sorted_rows(loaded.users.table)),
        dict(collect_sorted_rows(loaded.items.table)),
        loaded.rank,
    )


def read_folder_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_save_and_load_round_trip(spark, folder):
    assert load_model_contents(spark, folder) == (USERS, ITEMS, 2)


def test_save_without_overwrite_preserves_existing_folder(spark, folder):
    before = read_folder_contents(folder)
    with pytest.raises(FileExistsError):
        models.save_model(model(spark, {1: [1.0]}, {2: [2.0]}), str(folder))
    assert read_folder_contents(folder) == before


def test_overwrite_replaces_model_and_preserves_unrelated_files(spark, folder):
    (folder / "notes.txt").write_text("not part of the model")
    models.save_model(model(spark, {1: [1.0]}, {2: [2.0]}), str(folder), overwrite=True)
    assert load_model_contents(spark, folder) == ({1: [1.0]}, {2: [2.0]}, 1)
    assert (folder / "notes.txt").exists()


def test_model_can_overwrite_its_source_path(spark, folder):
    loaded = models.load_model(spark, str(folder))
    models.save_model(
        FactorModel(loaded.items, loaded.users), str(folder), overwrite=True
    )
    assert load_model_contents(spark, folder) == (ITEMS, USERS, 2)


def test_partially_overwritten_model_cannot_be_loaded(spark, folder):
    with stopping(models, "publish", lambda _, path: "item" in path), pytest.raises(
        Stopped
    ):
        models.save_model(model(spark, ITEMS, USERS), str(folder), overwrite=True)
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, str(folder))


@pytest.mark.parametrize("value", [float("nan"), float("inf"), float("-inf")])
def test_non_finite_model_does_not_overwrite_existing_model(spark, folder, value):
    before = read_folder_contents(folder)
    with pytest.raises(SparkRuntimeException, match="id 2 is not finite"):
        invalid_model = model(spark, {1: [1.0, 1.0]}, {2: [0.0, value]})
        models.save_model(invalid_model, str(folder), overwrite=True)
    assert read_folder_contents(folder) == before


def test_fitted_model_is_saved_without_rematerializing(spark, tmp_path):
    fitted = model(spark, USERS, ITEMS).materialized()
    with stopping(FactorModel, "materialized", lambda *_: True):
        model_once(spark, f"{tmp_path}/model", lambda: fitted)
    loaded = models.load_model(spark, f"{tmp_path}/model")
    assert dict(loaded.users.table.collect()) == USERS
    assert dict(loaded.items.table.collect()) == ITEMS


@pytest.mark.parametrize(("user", "item"), [(float("nan"), 1.0), (1.0, float("-inf"))])
def test_materialized_non_finite_model_does_not_overwrite_existing_model(
    spark, folder, user, item
):
    before = read_folder_contents(folder)
    invalid_model = model(spark, {2: [1.0, user]}, {2: [0.0, item]}).materialized()
    with pytest.raises(SparkRuntimeException, match="id 2 is not finite"):
        models.save_model(invalid_model, str(folder), overwrite=True, is_stored=True)
    assert read_folder_contents(folder) == before


def test_loaded_spark_ml_model_matches_spark_ml_predictions(
    spark, tmp_path, sparks_model
):
    interactions = create_df(
        spark, INTERACTIONS_SCHEMA, [(1, 10, 2), (1, 11, 1), (2, 11, 3)]
    )

    scored = score(
        sparks_model.transform(interactions), models.load_als_model(f"{tmp_path}/als")
    ).collect()

    assert [row.score - row.prediction for row in scored] == pytest.approx(
        [0] * 3, abs=1e-6
    )


def test_overwrite_removes_spark_ml_model_files(spark, tmp_path, sparks_model):
    before = {
        data
        for path, data in read_folder_contents(tmp_path).items()
        if path.name.startswith("part")
    }

    models.save_model(model(spark, USERS, ITEMS), f"{tmp_path}/als", overwrite=True)

    assert load_model_contents(spark, tmp_path / "als") == (USERS, ITEMS, 2)
    assert len(before) >= 3 and before.isdisjoint(
        read_folder_contents(tmp_path).values()
    )


def test_refitting_user_factors_preserves_saved_video_factors(spark, odd_data):
    summary = training.model_overwrite(spark, odd_data)

    video_summary_sql = (
        f"SELECT * FROM ({training_sql.MODEL_SUMMARY}) WHERE side = 'video'"
    )
    assert_matches_sql(summary.filter("side = 'video'"), video_summary_sql, odd_data)
    assert summary.filter("side = 'user'").first().max_id == 2**40 + 2**32
