"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that is read more than once, or that ends an iteration, is written there as Parquet.
Unlike a cache it survives the loss of any executor, and it tells the optimizer its true size.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tacitrec.runtime import files

Built = TypeVar("Built")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folder: ContextVar[files.OwnedFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_application_folders: dict[tuple[str, str], files.OwnedFolder] = {}
_application_folders_lock = threading.Lock()
_cleanups: dict[SparkSession, tuple[int, str]] = {}
_cleanups_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared root directory under which each application creates a subdirectory.

    It may be unset only in local mode, where it defaults to the system temp directory.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not (configured_dir or re.fullmatch(r"local(\[.*\])?", sc.master)):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return configured_dir or tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is deleted when the scratch scope or application ends."""
    parent = _scoped_folder.get() or _get_application_folder(spark)
    return files.join(parent.path, f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back."""
    return _store(df, scratch_path(df.sparkSession, "table"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _store(build(), path)


def lazy_once(build: Callable[[], Built]) -> Callable[[], Built]:
    """Return a thread-safe function that calls ``build`` on first use and caches the result.

    Its scratch tables belong to the scope active now, not to the eventual caller's scope.
    """
    cached_build = cache(partial(copy_context().run, build))
    lock = threading.Lock()

    def get_result() -> Built:
        with lock:
            return cached_build()

    return get_result


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block on exit.

    Data that must outlive the block has to be written elsewhere first.
    """
    scope_dir = files.OwnedFolder(spark, scratch_path(spark, "scope"))
    token = _scoped_folder.set(scope_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        scope_dir.remove()


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each query instead of waiting for garbage collection.

    Useful for chains of materialized steps, whose shuffle files would otherwise accumulate on disk.
    Concurrent uses are reference-counted; the previous setting is restored when the last one exits.
    """
    with _cleanups_lock:
        ref_count, previous = _cleanups.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _cleanups[spark] = ref_count + 1, previous
    try:
        yield
    finally:
        with _cleanups_lock:
            ref_count, previous = _cleanups.pop(spark)
            if ref_count > 1:
                _cleanups[spark] = ref_count - 1, previous
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> files.OwnedFolder:
    with _application_folders_lock:
        shared_dir = get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_dir)
        if key not in _application_folders:
            path = files.join(shared_dir, f"tacitrec-{uuid.uuid4().hex}")
            _application_folders[key] = files.OwnedFolder(spark, path)
        return _application_folders[key]
