"""Read raw exports as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.operators.indexing import make_index_contiguous
from tacitrec.runtime.parallel import task_count
from tacitrec.sources.tables import file_stream_reader

LINES_SCHEMA = "line_no bigint, line string"

_SPLIT_COLUMNS = ["file_path", "file_block_start", "file_block_length"]
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as ``(line_no, line)``.

    A path ending in ``.parquet`` is read as a table that already has these columns. Any other path
    is read as a text file, a folder of text files or a glob.
    """
    if str(path).rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINES_SCHEMA).parquet(str(path))
    return read_text_lines(spark, path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless text, numbering lines from 1 across all files in filename order.

    Line numbers don't depend on how Spark splits the files, so last-write-wins deduplication and
    seeded random splits give the same result on any cluster. The lines of each file split are
    counted eagerly and numbered by a later scan, so the text is neither copied nor shuffled. That
    scan fails if the file splits differ because the session's file settings have changed.
    """
    # Pin this setting: its default depends on the executor count, which would change the splits.
    if spark.conf.get(_MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(_MIN_SPLITS_SETTING, task_count(spark))
    lines = spark.read.text(str(path)).select(
        F.col("value").alias("line"),
        *[f"_metadata.{name}" for name in _SPLIT_COLUMNS],
        F.monotonically_increasing_id().alias("idx"),
    )
    indexed = make_index_contiguous(lines, _SPLIT_COLUMNS).rows
    return indexed.select((F.col("idx") + 1).alias("line_no"), "line")


def stream_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream text files from ``folder``. The files are unordered, so ``line_no`` is null."""
    stream_df = file_stream_reader(spark).text(str(folder))
    return stream_df.select(F.lit(None).cast("bigint"), "value").toDF("line_no", "line")
