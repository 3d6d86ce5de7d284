"""Deduplicate rows across micro-batches, with no time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tacitrec.sources.batch_tables import AppendTable


class DeduplicationStore(AppendTable):
    """An append-only table that stores each row once, in the batch where it first arrived.

    Duplicates can arrive arbitrarily late, so no watermark could bound the state of a streaming
    ``dropDuplicates``. A table needs no such bound. If keys increase over time, Parquet statistics
    also let the scan skip all data older than the incoming rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ) -> None:
        """Create a store that deduplicates on ``key``, which must not be null."""
        super().__init__(spark, path, schema, lookup_key=key)
        self._key = key

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write previously unseen rows as batch ``batch_id`` and return the stored rows."""
        self.write(batch_id, lambda: self._unseen(batch_df, batch_id))
        return self.read_batch(batch_id)

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        deduplicated = batch_df.dropDuplicates([self._key])
        if batch_id == 0:
            return deduplicated
        min_key, max_key = batch_df.agg(F.min(self._key), F.max(self._key)).first()
        existing = self.read(before=batch_id).filter(
            F.col(self._key).between(min_key, max_key)
        )
        return deduplicated.join(existing, self._key, "left_anti")
