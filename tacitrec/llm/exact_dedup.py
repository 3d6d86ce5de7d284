"""Exact deduplication against a persistent index of all previously seen texts.

The index is a Parquet table of digests, bucketed and sorted by digest. Incoming digests are
repartitioned to match its buckets and sort-merge joined against it, so neither the index nor the
document text is ever shuffled.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.llm.documents import first_by_id, select_documents, row_key, text_or_empty
from tacitrec.operators.joins import never_broadcast
from tacitrec.runtime import files
from tacitrec.runtime.parallel import shuffle_partition_count
from tacitrec.runtime.scratch import materialize, scratch_path, scratch_scope

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


class DigestIndex:
    """Index from each known text's ``digest`` to the ``keep_id`` of its canonical document.

    The index is stored in ``folder`` and can be reopened by later applications. Without a folder,
    it has the same lifetime as other scratch tables. ``buckets`` applies only at creation and
    defaults to the session's shuffle partition count. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder or scratch_path(spark, "digests")
        manifest_path = files.join(self.folder, "index.json")
        if not files.exists(spark, manifest_path):
            manifest = {"buckets": buckets or shuffle_partition_count(spark)}
            files.write_text(spark, files.join(self.folder, "digests", "_CREATED"), "")
            files.write_text(spark, manifest_path, json.dumps(manifest))
        self.buckets = int(json.loads(files.read_text(spark, manifest_path))["buckets"])

    def add(self, entries: DataFrame) -> None:
        """Append the ``(digest, keep_id)`` entries whose digests are not yet in the index.

        Digests must be unique within ``entries``. An interrupted append leaves only valid entries
        and can be completed by retrying.
        """
        # Materialize the entries so Spark cannot push the join below the upstream aggregation,
        # where a large duplicate group would be sent to a single task.
        with scratch_scope(self.spark), self.table() as table_name:
            new_entries = self.merge(materialize(entries), table_name, "left_anti")
            new_entries.select("digest", "keep_id").write.insertInto(table_name)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` with the index on ``digest`` to add ``keep_id``."""
        with self.table() as table_name:
            return materialize(self.merge(df, table_name, "inner"))

    def merge(self, df: DataFrame, table_name: str, how: str) -> DataFrame:
        """Join ``df`` with the index using a bucketed sort-merge join."""
        entries = self.spark.table(table_name).hint("merge")
        return df.repartition(self.buckets, "digest").join(entries, "digest", how)

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index as an external table so Spark can use its bucketing."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = files.qualify_path(self.spark, files.join(self.folder, "digests"))
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def text_digest() -> Column:
    """Return the SHA-256 of the text after collapsing ASCII whitespace runs to single spaces."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " "), 256)
    )


def find_duplicates(
    docs: DataFrame, index: DigestIndex, increments: int = 1
) -> DataFrame:
    """Add the texts in ``docs`` to ``index`` and flag each row as canonical or duplicate.

    Returns ``doc_id``, ``keep_id`` (the canonical document), ``group_size`` (the number of rows in
    ``docs`` with this text), ``kept``, ``digest`` and ``row_key``. An already indexed text retains
    its canonical document, and a new text uses its smallest id. The operation is idempotent, so a
    failed job can simply be rerun.

    Texts are hashed in full, and null is treated as empty. Null ids rank last. Among rows that tie
    on id and text, exactly one is kept. Other columns are ignored, and empty input returns no rows.

    ``increments`` splits a large backfill into that many ascending id ranges, each committed to the
    index before the next starts. It does not affect the result.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    digests = materialize(
        docs.select("doc_id", row_key(), text_digest().alias("digest"), row_id)
    )
    for increment in _iter_increments(digests, increments):
        index.add(increment.groupBy("digest").agg(F.min("doc_id").alias("keep_id")))
    groups = digests.groupBy("digest").agg(
        F.count("*").alias("group_size"), first_by_id("row").alias("first_row")
    )
    is_kept = (F.col("row") == F.col("first_row")) & F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    # Both sides are scans, so AQE can split a partition skewed by a large duplicate group.
    return digests.join(never_broadcast(index.look_up(groups)), "digest").select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", "row_key"
    )


def drop_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_duplicates` marks as kept, with all columns."""
    return select_documents(docs, find_duplicates(docs, index).filter("kept"))


def _iter_increments(df: DataFrame, increments: int) -> Iterator[DataFrame]:
    quantiles = [i / increments for i in range(1, increments)]
    upper_bounds = (
        quantiles and df.agg(F.percentile_approx("doc_id", quantiles)).first()[0]
    )
    for upper_bound in upper_bounds or []:
        in_range = F.col("doc_id") <= upper_bound
        yield df.filter(in_range)
        df = df.filter(~in_range | F.col("doc_id").isNull())
    yield df
