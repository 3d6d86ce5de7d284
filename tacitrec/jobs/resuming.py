"""Helpers for resuming an interrupted run from its checkpoints."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from tacitrec.operators.factors import FactorModel
from tacitrec.runtime import files
from tacitrec.sources.models import is_saved, load_model, save_model

log = logging.getLogger(__name__)


def register_run(spark: SparkSession, folder: str, run_config: str) -> None:
    """Record the run configuration in ``folder``.

    Raises:
        ValueError: If ``folder`` belongs to a run with a different configuration.
    """
    path = files.join(folder, "run.json")
    saved_config = files.read_text(spark, path) if files.exists(spark, path) else ""
    if not saved_config:
        files.write_text(spark, path, run_config)
    elif saved_config != run_config:
        raise ValueError(
            f"{folder} belongs to a run with other parameters: {saved_config}"
        )


def model_once(
    spark: SparkSession, folder: str, fit: Callable[[], FactorModel]
) -> FactorModel:
    """Load the model in ``folder``, or fit and save one. ``fit`` must materialize its result."""
    if is_saved(spark, folder):
        log.info("keeping %s from an earlier run", folder)
        return load_model(spark, folder)
    return save_model(fit(), folder, overwrite=True, is_stored=True)
