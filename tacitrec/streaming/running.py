"""Start streaming queries with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tacitrec.runtime import files
from tacitrec.runtime.scratch import scratch_scope
from tacitrec.sources.ledger import DeduplicationStore

# Takes a micro-batch's DataFrame and id. The last batch may be replayed after a restart.
BatchHandler = Callable[[DataFrame, int], None]


class Stream(NamedTuple):
    """A running query, and a callable that reads the current state of its output table."""

    query: StreamingQuery
    table: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.table()


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a query that checkpoints under ``output``.

    ``every`` is the trigger interval, such as '5 minutes'. Without one, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = files.join(output, "progress")
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def for_each_batch(
    df: DataFrame, output: str, handler: BatchHandler, every: str | None
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, cleaning up its scratch tables afterwards."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(df.sparkSession):
            handler(batch_df, batch_id)

    return start(df.writeStream.foreachBatch(process_batch), output, every)


def for_each_deduplicated_batch(
    df: DataFrame, key: str, output: str, handler: BatchHandler, every: str | None
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch after deduplicating on ``key`` across all batches."""
    store = DeduplicationStore(
        df.sparkSession, files.join(output, "ledger"), df.schema, key
    )
    return for_each_batch(
        df,
        output,
        lambda batch_df, batch_id: handler(store.admit(batch_df, batch_id), batch_id),
        every,
    )
