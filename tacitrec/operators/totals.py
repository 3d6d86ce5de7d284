"""Aggregate rows into a fixed-shape matrix without shuffling the input.

Each task accumulates its own partial sums. Only those are shuffled, in slices, so the shuffle size
depends on the number of tasks rather than the number of rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tacitrec.runtime.limits import BLOCK_VALUES, TASK_ROWS
from tacitrec.runtime.parallel import task_count

# The totals matrix is never copied, so it may be larger than a block of vectors.
_MAX_TOTALS_BLOCKS = 2
# A task processes one batch at a time, so it can read far more rows than fit in memory.
_READ_PER_HELD_ROW = 16
_SLICE_VALUES = 1 << 16


def totals_fit_in_memory(spark: SparkSession, shape: tuple[int, int]) -> bool:
    """Return whether a totals matrix of this shape is non-empty and fits in a task's memory."""
    return 0 < math.prod(shape) <= _MAX_TOTALS_BLOCKS * BLOCK_VALUES.of(spark)


def aggregate_matrix(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    finalize: Callable[[np.ndarray, int], pa.RecordBatch],
    schema: str,
    *,
    shape: tuple[int, int],
    cells: int,
    dtype: type = np.float64,
) -> DataFrame:
    """Sum a matrix over all rows of ``df`` and convert it to a DataFrame slice by slice.

    Args:
        df: Rows of arrays with ``cells`` elements in total.
        accumulate: Adds a task's batches to a zero matrix of the given ``shape`` and ``dtype``.
        finalize: Builds a batch from a row slice of the sum, as doubles, and its row offset.
        schema: The schema of the batches that ``finalize`` returns.
    """
    rows_per_slice = max(1, _SLICE_VALUES // shape[1])
    offsets = range(0, shape[0], rows_per_slice)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        if (first_batch := next(batches, None)) is None:
            return
        totals = np.zeros(shape, dtype)
        accumulate(totals, itertools.chain([first_batch], batches))
        for slice_id, offset in enumerate(offsets):
            values = totals[offset : offset + rows_per_slice].tobytes()
            yield pa.record_batch(
                {"slice": pa.array([slice_id], pa.int32()), "values": [values]}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slice_totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, values in zip(batch["slice"].to_pylist(), batch["values"]):
                partial_sum = np.frombuffer(values.as_buffer(), dtype)
                slice_totals[slice_id] = np.add(
                    slice_totals.get(slice_id, 0), partial_sum, dtype=np.float64
                )
        for slice_id, total in slice_totals.items():
            yield finalize(total.reshape(-1, shape[1]), offsets[slice_id])

    spark = df.sparkSession
    num_tasks = task_count(spark, cells, _READ_PER_HELD_ROW * TASK_ROWS.of(spark))
    return (
        df.coalesce(num_tasks)
        .mapInArrow(compute_partial_sums, "slice int, values binary")
        .repartitionById(min(num_tasks, len(offsets)), "slice")
        .mapInArrow(merge_partial_sums, schema)
    )
