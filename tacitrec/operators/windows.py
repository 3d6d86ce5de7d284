"""Skew-aware window functions that stay parallel when one key has a large share of the rows.

Spark sorts all rows of a window partition in one task. Here, regular keys use a standard window,
while hot keys are range-partitioned by the ordering columns. Each range gets its own window, and
the contribution of earlier ranges is joined in from a table with one row per range. There are only
a few ranges per task, so that table is broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tacitrec.runtime.limits import HOT_KEY_ROWS
from tacitrec.runtime.parallel import shuffle_partition_count
from tacitrec.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Ranges are hash-partitioned across window tasks, so balancing the load takes several per task.
_RANGES_PER_TASK = 3
# A key at the hot key threshold has this many sampled rows, which gives its size within about 5%.
_SAMPLED_ROWS_AT_LIMIT = 400


def find_hot_keys(df: DataFrame, key: str, weight: Column | int = 1) -> list:
    """Return the keys with too many rows for one task, counting each row as ``weight`` rows.

    A key is hot if it exceeds both the threshold and the average number of rows per task, so there
    are never more hot keys than tasks. With a constant weight, counts are estimated from a sample;
    a key near the threshold may then be misclassified, which affects only performance.
    """
    spark = df.sparkSession
    threshold = HOT_KEY_ROWS.of(spark)
    num_tasks = shuffle_partition_count(spark)
    if not isinstance(weight, Column):
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT * weight / threshold)
        df = df.select(key).sample(fraction, seed=0)
        weight = F.lit(weight / fraction)
    weighted_count = F.sum(weight).alias("_rows")
    large_keys = df.groupBy(key).agg(weighted_count).filter(F.col("_rows") > threshold)
    top_keys = large_keys.orderBy(F.desc("_rows")).take(num_tasks)
    avg_rows_per_task = df.agg(weighted_count).first()[0] / num_tasks if top_keys else 0
    return [value for value, count in top_keys if count > avg_rows_per_task]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], how_many: int
) -> DataFrame:
    """Return the first ``how_many`` rows per key, with their row number as ``position``.

    Spark limits each input partition to ``how_many`` rows per key before the shuffle, provided
    that is within ``spark.sql.optimizer.windowGroupLimitThreshold``, so hot keys cause no skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= how_many)


def with_adjacent_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    *,
    following: bool = False,
) -> DataFrame:
    """Add ``neighbour``: a struct of ``columns`` from the key's previous row, or null if none.

    If ``following`` is true, the next row is used instead. Keys must not be null. ``df`` is read
    more than once, first to detect hot keys.
    """
    value = F.struct(*columns)
    offset_fn, boundary_agg = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.withColumn(
            "neighbour", offset_fn(value).over(_window([key], order_by))
        )
    carry = offset_fn("_summary").over(_window([key], ["_range"]))
    partitioned = _range_partition_hot_keys(
        df, key, order_by, hot_keys, boundary_agg(value, F.struct(*order_by)), carry
    )
    neighbour = F.coalesce(
        offset_fn(value).over(_window([key, "_range"], order_by)), "_carry"
    )
    return partitioned.withColumn("neighbour", neighbour).drop("_range", "_carry")


def with_running_total(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    *,
    hot: Sequence | None = None,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value`` per key, including the current row.

    Keys and values must not be null. Pass ``hot`` to skip hot key detection if the hot keys are
    already known.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.withColumn("running_total", _cumulative_sum(value, [key], order_by))
    carry = _cumulative_sum(F.col("_summary"), [key], ["_range"]) - F.col("_summary")
    partitioned = _range_partition_hot_keys(df, key, order_by, hot, F.sum(value), carry)
    total = _cumulative_sum(value, [key, "_range"], order_by) + F.coalesce(
        "_carry", F.lit(0)
    )
    return partitioned.withColumn("running_total", total).drop("_range", "_carry")


def _range_partition_hot_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot: Sequence,
    summary: Column,
    carry: Column,
) -> DataFrame:
    """Add a ``_range`` id and its ``_carry`` value to hot key rows; both are null for other rows.

    The ``summary`` aggregate produces each range's ``_summary``, from which ``carry`` is computed.
    """
    log.info("splitting the rows whose %s is among %s", key, hot)
    is_hot = F.col(key).isin(list(hot))
    num_ranges = _RANGES_PER_TASK * shuffle_partition_count(df.sparkSession)
    # The source partition id breaks ties between rows with equal sort keys, such as duplicates.
    # Range boundaries come from a sample, so materialize the result before reading from it.
    partitioned = materialize(
        df.filter(is_hot)
        .withColumn("_range", F.spark_partition_id())
        .repartitionByRange(num_ranges, key, *order_by, "_range")
        .withColumn("_range", F.spark_partition_id())
    )
    summaries = partitioned.groupBy(key, "_range").agg(summary.alias("_summary"))
    carry_values = summaries.select(key, "_range", carry.alias("_carry"))
    hot_rows = partitioned.join(F.broadcast(carry_values), [key, "_range"])
    return df.filter(~is_hot).unionByName(hot_rows, allowMissingColumns=True)


def _window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _cumulative_sum(
    value: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    frame = _window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(value).over(frame)
