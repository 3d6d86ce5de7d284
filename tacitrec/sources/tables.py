"""Helpers for publishing and querying Parquet tables, and for reading file streams."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tacitrec.runtime import files
from tacitrec.runtime.limits import BATCH_BYTES, LOOKUP_KEYS
from tacitrec.runtime.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

# Non-partition entries left by a completed or interrupted write: markers and data files.
_TABLE_ENTRY = re.compile(r"[_.].*|part-.*\.parquet")

# Resuming and overwriting require these options, regardless of the session's defaults.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

# Keep Parquet pages small, because a lookup reads whole pages.
_LOOKUP_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# For longer IN lists, only the min/max range is pushed down to Parquet.
_MAX_IN_LIST_SIZE = 10


def publish(
    frame: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] | None = None,
    lookup_key: str | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Write ``frame`` to ``path``, overwriting any existing table, and return a scan of it.

    The new rows are materialized to a scratch table first, so an existing table survives a failed
    computation. Set ``is_stored`` to skip this step if ``frame`` is already materialized elsewhere.
    With a ``lookup_key``, the file layout is optimized for :func:`filter_by_keys`.

    Raises:
        FileExistsError: If ``path`` contains anything but a Parquet table with these partitions.
    """
    spark = frame.sparkSession
    partition_prefixes = tuple(f"{col}=" for col in partition_by or [])
    existing = files.list_names(spark, path)
    for name in existing:
        if not (_TABLE_ENTRY.fullmatch(name) or name.startswith(partition_prefixes)):
            raise FileExistsError(
                f"{path} holds {name}, so it is no table that may be replaced"
            )

    def write(df: DataFrame) -> None:
        writer = df.write
        if lookup_key:
            writer = df.sortWithinPartitions(lookup_key).write.options(
                **_LOOKUP_OPTIONS
            )
        writer.options(**_WRITE_OPTIONS).mode("overwrite").parquet(
            path, partitionBy=partition_by
        )

    if existing and not is_stored:
        with scratch_scope(spark):
            write(materialize(frame))
    else:
        write(frame)
    log.info("published %s", path)
    return spark.read.schema(frame.schema).parquet(path)


def filter_by_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of a stored ``table`` whose ``key`` occurs in ``keys``.

    A small key set is pushed down as a filter, which skips non-matching pages if the table was
    published with this ``lookup_key``. A larger key set is semi-joined with the full table.
    """
    limit = LOOKUP_KEYS.of(table.sparkSession)
    distinct_keys = keys.select(key).dropna().distinct()
    values = [value for (value,) in distinct_keys.take(limit + 1)]
    if len(values) > limit:
        return table.join(materialize(distinct_keys), key, "left_semi")
    return table.filter(_is_one_of(key, sorted(values)))


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has the success marker of a completed write."""
    return files.exists(spark, files.join(path, SUCCESS_MARKER))


def publish_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, calling ``build`` only if it isn't already published."""
    if is_published(spark, path):
        log.info("keeping %s from an earlier run", path)
        return spark.read.parquet(path)
    return publish(build(), path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that limits micro-batch size and never skips files by age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))


def _is_one_of(key: str, values: list) -> Column:
    if len(values) <= _MAX_IN_LIST_SIZE:
        return F.col(key).isin(values)
    mid = len(values) // 2
    return _is_one_of(key, values[:mid]) | _is_one_of(key, values[mid:])
