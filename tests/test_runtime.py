"""Scratch tables are written to the shared folder, and cleanup removes only scratch folders."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tacitrec.runtime import files, limits, scratch
from tacitrec.runtime.parallel import run_concurrently
from tests.support import Stopped, collect_sorted_rows, settings


def first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_remain_in_shared_folder_until_scope_exits(spark):
    unscoped_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        scoped_paths = run_concurrently(
            spark, *[lambda: first_input_file(scratch.materialize(spark.range(3)))] * 2
        )
        assert all(path.exists() for path in scoped_paths)

    assert not any(path.exists() for path in scoped_paths)
    assert collect_sorted_rows(unscoped_df) == [(0,), (1,)]
    assert first_input_file(unscoped_df).is_relative_to(
        urlparse(scratch.get_shared_folder(spark)).path
    )


def test_scratch_folder_is_removed_on_application_exit():
    script = (
        "from pyspark.sql import SparkSession; from tacitrec.runtime import files, scratch;"
        "spark = SparkSession.builder.master('local').config('spark.ui.enabled', False);"
        "spark = spark.getOrCreate(); path = scratch.scratch_path(spark, 'note');"
        "files.write_text(spark, path, ''); print(path)"
    )
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        text=True,
        timeout=300,
    )
    scratch_dir = Path(urlparse(result.stdout.strip()).path).parent
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.OwnedFolder(spark, str(tmp_path))


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    counts = []

    def fail():
        raise Stopped

    with pytest.raises(Stopped):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]


def test_limit_must_be_positive(spark):
    with settings(spark, {limits.TASK_ROWS.setting: 0}), pytest.raises(ValueError):
        limits.TASK_ROWS.of(spark)
