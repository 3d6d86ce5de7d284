"""Assign contiguous global row indices without shuffling the data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacitrec.runtime.scratch import materialize


class Indexed(NamedTuple):
    """Rows with a contiguous ``idx`` column from 0 to ``size - 1``."""

    rows: DataFrame
    size: int


def index_by(df: DataFrame, *order_by: Column | str) -> Indexed:
    """Index the rows of ``df`` sorted by ``order_by``, which must not have ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_columns = {
        "_range": F.spark_partition_id(),
        "idx": F.monotonically_increasing_id(),
    }
    return make_index_contiguous(
        materialize(sorted_df.withColumns(index_columns)), ["_range"]
    )


def make_index_contiguous(df: DataFrame, group_keys: Sequence[str]) -> Indexed:
    """Offset ``idx``, consecutive within each group, into a global index ordered by group.

    The ``group_keys`` columns are dropped. ``df`` is read twice, and the second pass fails if a
    row falls outside its group's original index range. The group sizes, roughly one per task, are
    collected and broadcast.
    """
    groups = df.groupBy(*group_keys).agg(
        F.count("*").alias("_size"), F.min("idx").alias("_first")
    )
    groups = groups.toArrow().sort_by([(column, "ascending") for column in group_keys])
    sizes = groups["_size"].to_numpy()
    groups = groups.append_column("_before", pa.array(np.cumsum(sizes) - sizes))
    local_idx = F.col("idx") - F.col("_first")
    idx = F.when(
        local_idx.between(0, F.col("_size") - 1), F.col("_before") + local_idx
    ).otherwise(F.raise_error("rows were split differently when they were counted"))
    joined_df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(groups)), list(group_keys), "left"
    )
    indexed_df = joined_df.withColumn("idx", idx).drop(*groups.column_names)
    return Indexed(indexed_df, int(sizes.sum()))
