"""Parquet tables updated in numbered batches with exactly-once semantics.

Each batch is one directory, committed when Spark writes its success marker. Write cost therefore
depends only on batch size, partial writes are invisible, and rewriting a batch ID is a no-op.
Directories are merged on read. To limit their number, every 16 batches are compacted into one
directory, every 16 of those into another, and so on.

A table supports one writer at a time. The writer deletes directories that it both wrote and
compacted, after a grace period for in-flight readers. It never deletes output from a previous
run; :meth:`AppendTable.superseded` lists those directories for a retention policy.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tacitrec.runtime import files
from tacitrec.runtime.limits import GRACE_SECONDS
from tacitrec.sources.tables import SUCCESS_MARKER, publish, filter_by_keys

COMPACTION_INTERVAL = 16


class _BatchRange(NamedTuple):
    first: int
    last: int


class AppendTable:
    """A table to which each batch appends rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold_every: int = COMPACTION_INTERVAL,
        lookup_key: str | None = None,
    ) -> None:
        """Files are sorted by ``lookup_key``, if given, so filters on it can skip most data."""
        self.spark = spark
        self.path = path
        self._fold_every = fold_every
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._lookup_key = lookup_key
        self._own_folders: dict[_BatchRange, files.OwnedFolder] = {}
        self._folded_at: dict[_BatchRange, float] = {}

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max((span.last + 1 for span in self._spans()), default=0)

    def write(self, batch_id: int, build: Callable[[], DataFrame]) -> None:
        """Write the result of ``build`` as ``batch_id``, unless it or a later batch exists."""
        if batch_id >= self.next_batch():
            self._fold_before(batch_id)
            self._store(
                build().select(*self._schema.names).to(self._schema),
                _BatchRange(batch_id, batch_id),
            )
            self._retire_folded()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ID ``before``."""
        return self._combined(self._live(before))

    def read_keys(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only rows whose lookup key is in ``keys``."""
        spans = self._live(before)
        df = self._scan(spans)
        return self._merged(filter_by_keys(df, keys, self._lookup_key)) if spans else df

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written in batch ``batch_id``."""
        return self._scan([_BatchRange(batch_id, batch_id)])

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction."""
        return [
            self._folder(span)
            for span in sorted(set(self._spans()) - set(self._live()))
        ]

    def _combined(self, spans: Sequence[_BatchRange]) -> DataFrame:
        return self._scan(spans) if len(spans) <= 1 else self._merged(self._scan(spans))

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _store(self, df: DataFrame, span: _BatchRange) -> None:
        batch_dir = self._folder(span)
        if not files.exists(self.spark, batch_dir):
            self._own_folders[span] = files.OwnedFolder(
                self.spark, batch_dir, lasting=True
            )
        publish(df, batch_dir, lookup_key=self._lookup_key)

    def _retire_folded(self) -> None:
        for span, compacted_at in list(self._folded_at.items()):
            if time.monotonic() - compacted_at >= GRACE_SECONDS.of(self.spark):
                self._own_folders.pop(span).remove()
                del self._folded_at[span]

    def _fold_before(self, batch_id: int) -> None:
        num_batches = 1
        while batch_id and batch_id % (num_batches * self._fold_every) == 0:
            num_batches *= self._fold_every
        if num_batches > 1:
            target = _BatchRange(batch_id - num_batches, batch_id - 1)
            sources = [
                span for span in self._live(batch_id) if span.first >= target.first
            ]
            if len(sources) > 1:
                self._store(self._combined(sources), target)
                self._folded_at |= dict.fromkeys(
                    self._own_folders.keys() & sources, time.monotonic()
                )

    def _live(self, before: int | None = None) -> list[_BatchRange]:
        live: list[_BatchRange] = []
        for span in sorted(self._spans(), key=lambda span: (span.first, -span.last)):
            if (before is None or span.last < before) and (
                not live or span.first > live[-1].last
            ):
                live.append(span)
        return live

    def _spans(self) -> list[_BatchRange]:
        markers = files.glob(
            self.spark, files.join(self.path, "batches-*", SUCCESS_MARKER)
        )
        dir_names = (marker.split("/")[-2] for marker in markers)
        return [_BatchRange(*map(int, re.findall(r"\d+", name))) for name in dir_names]

    def _folder(self, span: _BatchRange) -> str:
        return files.join(self.path, f"batches-{span.first:010d}-{span.last:010d}")

    def _scan(self, spans: Sequence[_BatchRange]) -> DataFrame:
        if not spans:
            return self.spark.createDataFrame([], self._schema).filter(F.lit(False))
        return self.spark.read.schema(self._schema).parquet(*map(self._folder, spans))


class TotalsTable(AppendTable):
    """A table with one row per key that merges partial aggregates from each batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        """Non-key columns are summed unless ``merge`` specifies another aggregate function.

        The first key is the lookup key.
        """
        super().__init__(spark, path, schema, fold_every, lookup_key=keys[0])
        self._keys, self._merge = keys, merge or {}

    def read_touched(self, batch_id: int) -> DataFrame:
        """Return cumulative totals through ``batch_id`` for the lookup keys in that batch."""
        df = self.read_batch(batch_id)
        return (
            self.read_keys(df, before=batch_id + 1)
            if self._live(before=batch_id)
            else df
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        agg_exprs = [
            self._merge.get(name, F.sum)(name).alias(name) for name in value_columns
        ]
        return df.groupBy(*self._keys).agg(*agg_exprs).select(*df.columns)


class UpsertTable(AppendTable):
    """A table with one row per key, where each batch upserts or deletes rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        """``keys`` must be non-null and unique within a batch. The first is the lookup key."""
        storage_schema = f"{schema}, deleted boolean, batch bigint"
        super().__init__(spark, path, storage_schema, fold_every, lookup_key=keys[0])
        self._keys = list(keys)

    def write(self, batch_id: int, build: Callable[[], DataFrame]) -> None:
        """Write a batch idempotently. A row with ``deleted`` true is a tombstone for its key."""

        def build_with_metadata() -> DataFrame:
            df = build().withColumn("batch", F.lit(batch_id))
            return (
                df
                if "deleted" in df.columns
                else df.withColumn("deleted", F.lit(False))
            )

        super().write(batch_id, build_with_metadata)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ID ``before``."""
        return _drop_tombstones(super().read(before))

    def read_keys(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only rows whose lookup key is in ``keys``."""
        return _drop_tombstones(super().read_keys(keys, before))

    def _combined(self, spans: Sequence[_BatchRange]) -> DataFrame:
        if len(spans) <= 1:
            return self._scan(spans)
        # The oldest directory is often a full initial load. The anti join avoids shuffling it
        # when the later changes are small enough to broadcast.
        base = self._scan(spans[:1])
        changes = self._scan(spans[1:])
        unchanged = base.join(changes, self._keys, "left_anti")
        return (self._merged(changes) if len(spans) > 2 else changes).unionByName(
            unchanged
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self._schema.names), "batch").alias("latest")
        return df.groupBy(*self._keys).agg(latest).select("latest.*")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("deleted")).drop("deleted", "batch")
