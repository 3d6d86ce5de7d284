"""Shared helpers for corpus operators: text access, row keys and document selection."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tacitrec.operators.joins import never_broadcast
from tacitrec.runtime import files


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``NAME.parquet`` from a corpus directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the document's text, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the document's text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold by the CRC-32 of its id as a string; null ids go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(0))


def per_text(function: Callable[[bytes], Any], return_type: str) -> Column:
    """Apply ``function`` to the UTF-8 bytes of each text using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow_type)

    return apply_to_batch(text_bytes())


def row_key() -> Column:
    """Return a hash key that distinguishes different texts even if their ids are equal or null."""
    return F.xxhash64("doc_id", text_or_empty()).alias("row_key")


def first_by_id(column: str) -> Column:
    """Aggregate a group to the ``column`` value of its smallest ``doc_id``, with null ids last."""
    return F.coalesce(F.min_by(column, "doc_id"), F.min(column))


def select_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``(doc_id, row_key)`` in ``keys``.

    The texts are shuffled once, by id. Duplicate rows are dropped before the shuffle.
    """
    id_col = F.coalesce(F.col("doc_id"), F.lit(0)).alias("id")
    keyed_docs = docs.select(id_col, row_key(), F.struct("*").alias("document"))
    tie_breaker = F.col("document").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("id", "row_key").orderBy(tie_breaker)
    )
    return (
        keyed_docs.withColumn("copy", row_number)
        .where(F.col("copy") == 1)
        .join(
            never_broadcast(keys.select(id_col, "row_key")),
            ["id", "row_key"],
            "left_semi",
        )
        .select("document.*")
    )
