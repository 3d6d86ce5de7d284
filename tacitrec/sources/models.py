"""Save and load models as a folder of two factor tables and a manifest that records the rank."""

from __future__ import annotations

import json
from functools import partial

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tacitrec.operators.als import from_spark_model
from tacitrec.operators.factors import FactorModel, Factors
from tacitrec.runtime import files
from tacitrec.runtime.parallel import run_concurrently
from tacitrec.runtime.scratch import scratch_scope
from tacitrec.sources.tables import publish

_MANIFEST = "model.json"
_TABLES = ("user_factors", "item_factors")
# Folder layout written by Spark's ``ALSModel``.
_SPARK_TABLES = ("userFactors", "itemFactors")
_SPARK_METADATA = "metadata"


def save_model(
    model: FactorModel, folder: str, *, overwrite: bool = False, is_stored: bool = False
) -> FactorModel:
    """Save ``model`` to ``folder`` and return a model backed by the saved tables.

    The folder isn't modified until the whole model has been computed and validated as finite. The
    manifest is then cleared first and written last, so an interrupted save can't be loaded as a
    mix of two models. Overwriting replaces every part of the existing model, including one in
    Spark's format, and preserves other files. Set ``is_stored`` if the model is already
    materialized elsewhere, as it is after fitting, to validate it in place without an extra copy.

    Raises:
        FileExistsError: If the folder exists and ``overwrite`` is false.
    """
    spark = model.spark
    manifest_path = files.join(folder, _MANIFEST)
    if not overwrite:
        require_available_path(spark, folder)
    existing = set(files.list_names(spark, folder))
    layouts = [
        names for names in (_TABLES, _SPARK_TABLES) if existing & set(names)
    ] or [_TABLES]
    manifest_json = json.dumps({"rank": model.rank, "tables": layouts[0]})
    with scratch_scope(spark):
        validated = _validate_model(model, is_stored)
        copy_tasks = [
            partial(publish, side.table, files.join(folder, name), is_stored=True)
            for names in layouts
            for side, name in zip((validated.users, validated.items), names)
        ]
        files.write_text(spark, manifest_path, "")
        if _SPARK_TABLES in layouts:
            metadata_df = spark.range(0, 1, numPartitions=1).select(
                F.lit(manifest_json)
            )
            metadata_df.write.mode("overwrite").text(
                files.join(folder, _SPARK_METADATA)
            )
        users, items, *_ = run_concurrently(spark, *copy_tasks)
    files.write_text(spark, manifest_path, manifest_json)
    return FactorModel(model.users.read_from(users), model.items.read_from(items))


def load_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load the model saved in ``folder``.

    Raises:
        FileNotFoundError: If the folder doesn't contain a completely saved model.
    """
    if not is_saved(spark, folder):
        raise FileNotFoundError(f"no completely saved model in {folder}")
    manifest = json.loads(files.read_text(spark, files.join(folder, _MANIFEST)))
    paths = (files.join(folder, name) for name in manifest.get("tables", _TABLES))
    return FactorModel(
        *(Factors(spark.read.parquet(path), manifest["rank"]) for path in paths)
    )


def load_als_model(folder: str) -> FactorModel:
    """Load a model saved by Spark's ``ALSModel``, using the active session."""
    return from_spark_model(ALSModel.load(folder))


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a completely saved model."""
    manifest_path = files.join(folder, _MANIFEST)
    return files.exists(spark, manifest_path) and bool(
        files.read_text(spark, manifest_path)
    )


def require_available_path(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` already exists."""
    if files.exists(spark, folder):
        raise FileExistsError(f"the model folder {folder} exists already")


def _validate_model(model: FactorModel, is_stored: bool) -> FactorModel:
    """Validate all vectors with :func:`_with_finite_check` and return the materialized model."""
    checked_model = FactorModel(
        _with_finite_check(model.users), _with_finite_check(model.items)
    )
    if not is_stored:
        return checked_model.materialized()
    checked_model.vectors().agg(F.max(F.size("features"))).collect()
    return model


def _with_finite_check(side: Factors) -> Factors:
    """Add a lazy check to ``side`` that raises on infinity or NaN (which sorts above infinity)."""
    max_abs = F.greatest(F.array_max("features"), -F.array_min("features"))
    error_expr = F.raise_error(
        F.format_string("the vector of id %d is not finite", "id")
    )
    features = F.when(max_abs < float("inf"), F.col("features")).otherwise(error_expr)
    return side.read_from(side.table.withColumn("features", features))
