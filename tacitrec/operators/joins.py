"""Join helpers for skewed keys and for inputs whose size Spark underestimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table on an integer key that may be arbitrarily skewed in ``df``.

    Spark broadcasts the lookup table if it is small. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides are freshly shuffled and no downstream operator
    relies on their partitioning. Joining on the keys' bitwise complements ensures both, since
    nothing else is partitioned by those expressions.
    """
    condition = F.bitwise_not(join_key) == F.bitwise_not("_key")
    return df.join(lookup_df.withColumnRenamed(join_key, "_key"), condition, how).drop(
        "_key"
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so an input that grows with the feedback is shuffled and can spill.

    Spark might otherwise broadcast it based on its compressed size or that of its source data.
    """
    return df.hint("merge")
