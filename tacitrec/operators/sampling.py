"""Seeded splits and negative sampling. The same seed produces the same rows on any cluster."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.evaluation_order import evaluate_once
from tacitrec.functions.randomness import DEFAULT_SEED, uniform, uniform_index
from tacitrec.operators.indexing import Indexed, index_by
from tacitrec.operators.interactions import PAIR_KEY, exclude_users, filter_users
from tacitrec.operators.joins import join_skewed, never_broadcast
from tacitrec.operators.windows import find_hot_keys, with_running_total
from tacitrec.runtime.limits import HOT_KEY_ROWS, LIST_LENGTH, TASK_ROWS
from tacitrec.runtime.parallel import shuffle_partition_count
from tacitrec.runtime.scratch import materialize

HOLDOUT_FRACTION = 0.1

# Checking a user's samples against an array of positives takes quadratic time, so these arrays are
# capped at this fraction of the usual length limit.
_LIST_FRACTION = 0.04


def with_holdout(
    df: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = "line_no",
) -> DataFrame:
    """Add ``held_out``, true with probability ``fraction`` independently for each ``key`` value."""
    return df.withColumn("held_out", uniform("holdout", seed, key) < fraction)


def with_folds(
    df: DataFrame, num_folds: int, seed: int = DEFAULT_SEED, key: str = "line_no"
) -> DataFrame:
    """Add ``fold``, assigned uniformly from 1 to ``num_folds`` for each ``key`` value."""
    return df.withColumn(
        "fold", (uniform_index(num_folds, "fold", seed, key) + 1).cast("int")
    )


def build_item_pool(interactions: DataFrame) -> Indexed:
    """Index the distinct items in ascending order to form the sampling pool."""
    return index_by(interactions.select("item_id").distinct(), "item_id")


def sample_negative_items(
    positives: DataFrame,
    pool: Indexed,
    seed: int = DEFAULT_SEED,
    *,
    margin: float = 5.0,
) -> DataFrame:
    """Sample one negative item from the pool for each of a user's positives.

    Sampling is uniform with replacement, and samples that match a positive are rejected. Attempts
    per user are capped at the pool size, so users whose positives cover most of it get fewer.

    Args:
        positives: Distinct ``(user_id, item_id)`` pairs of pool items. Read several times.
        pool: The result of :func:`build_item_pool`.
        seed: Determines each user's sequence of attempts.
        margin: Standard deviations added to the expected number of attempts in the first pass.
            The few users still under quota are retried with the maximum number of attempts, so
            this affects only performance.

    Returns:
        ``(user_id, draw, item_id)``, where ``draw`` numbers a user's accepted samples from 1.
    """
    max_array_length = math.ceil(
        _LIST_FRACTION * LIST_LENGTH.of(positives.sparkSession)
    )
    if pool.size > max_array_length:
        quotas = positives.groupBy("user_id").agg(F.count("*").alias("wanted"))
        heavy_users = materialize(quotas.filter(F.col("wanted") > max_array_length))
        if not heavy_users.isEmpty():
            join_samples = _sample_with_joins(
                heavy_users, filter_users(positives, heavy_users), pool, seed, margin
            )
            array_samples = _sample_with_arrays(
                exclude_users(positives, heavy_users), pool, seed, margin
            )
            return array_samples.unionByName(join_samples)
    return _sample_with_arrays(positives, pool, seed, margin)


def _sample_with_arrays(
    positives: DataFrame, pool: Indexed, seed: int, margin: float
) -> DataFrame:
    """Run rejection sampling on arrays in one row per user, which needs a single shuffle."""

    def sample_negative_indices(attempts: Column) -> Column:
        draws = F.transform(
            F.sequence(F.lit(0), attempts - 1),
            lambda n: _sample_pool_index(pool, seed, n),
        )
        return F.filter(draws, lambda idx: ~F.array_contains("own", idx))

    items = _broadcast_if_small(pool)
    quota = F.col("wanted")
    retry_indices = sample_negative_indices(F.lit(pool.size).cast("bigint"))
    accepted = F.when(F.size("kept") < quota, retry_indices).otherwise(F.col("kept"))
    samples = (
        join_skewed(positives.select(*PAIR_KEY), items, "item_id")
        .repartition(shuffle_partition_count(positives.sparkSession), "user_id")
        .groupBy("user_id")
        .agg(F.collect_list("idx").alias("own"), F.count("*").alias("wanted"))
        .filter(quota < pool.size)
        .select(
            "*",
            evaluate_once(
                sample_negative_indices(_estimate_attempts(pool.size, margin)).alias(
                    "kept"
                )
            ),
        )
        .select(
            "user_id",
            F.posexplode(F.slice(accepted, 1, quota.cast("int"))).alias("draw", "idx"),
        )
    )
    return samples.join(items, "idx").select(
        "user_id", (F.col("draw") + 1).alias("draw"), "item_id"
    )


def _sample_with_joins(
    quotas: DataFrame, positives: DataFrame, pool: Indexed, seed: int, margin: float
) -> DataFrame:
    """Generate the same samples with one row per attempt, spreading heavy users across tasks."""
    quotas = quotas.filter(F.col("wanted") < pool.size)
    quotas = quotas.withColumn("attempts", _estimate_attempts(pool.size, margin))
    samples = materialize(_sample_by_quota(quotas, positives, pool, seed))

    completed_users = samples.filter(F.col("draw") == F.col("wanted"))
    retry_quotas = quotas.filter(F.col("attempts") < pool.size).join(
        completed_users, "user_id", "left_anti"
    )
    if not retry_quotas.isEmpty():
        retry_quotas = materialize(
            retry_quotas.withColumn("attempts", F.lit(pool.size).cast("bigint"))
        )
        retry_samples = _sample_by_quota(retry_quotas, positives, pool, seed)
        samples = samples.join(retry_quotas, "user_id", "left_anti").unionByName(
            retry_samples
        )
    return samples.select("user_id", "draw", "item_id")


def _sample_pool_index(pool: Indexed, seed: int, attempt: Column) -> Column:
    return uniform_index(max(pool.size, 1), "negative", seed, "user_id", attempt)


def _broadcast_if_small(pool: Indexed) -> DataFrame:
    is_small = pool.size <= TASK_ROWS.of(pool.rows.sparkSession)
    return F.broadcast(pool.rows) if is_small else never_broadcast(pool.rows)


def _estimate_attempts(pool_size: int, margin: float) -> Column:
    quota = F.col("wanted")
    rejection_rate = quota / max(pool_size, 1)
    headroom = margin * (F.sqrt(quota * rejection_rate) + 1)
    return F.ceil(F.least((quota + headroom) / (1 - rejection_rate), F.lit(pool_size)))


def _sample_by_quota(
    quotas: DataFrame, positives: DataFrame, pool: Indexed, seed: int
) -> DataFrame:
    spark = quotas.sparkSession
    # Generate attempts in chunks so that no single task handles all of a heavy user's attempts.
    chunk_size = LIST_LENGTH.of(spark)
    last_attempt = F.col("attempts") - 1
    chunks = quotas.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_attempt, F.lit(chunk_size)))
    )
    chunk_attempts = F.sequence(
        "first", F.least(F.col("first") + chunk_size - 1, last_attempt)
    )
    accepted = (
        chunks.repartition(shuffle_partition_count(spark), "user_id", "first")
        .withColumn("attempt", F.explode(chunk_attempts))
        .withColumn("idx", _sample_pool_index(pool, seed, F.col("attempt")))
        .join(_broadcast_if_small(pool), "idx")
        .join(never_broadcast(positives), PAIR_KEY, "left_anti")
    )
    may_have_hot_keys = pool.size > HOT_KEY_ROWS.of(spark)
    hot_keys = (
        find_hot_keys(quotas, "user_id", F.col("attempts")) if may_have_hot_keys else []
    )
    return (
        with_running_total(accepted, "user_id", ["attempt"], F.lit(1), hot=hot_keys)
        .filter(F.col("running_total") <= F.col("wanted"))
        .select(
            "user_id",
            F.col("running_total").cast("int").alias("draw"),
            "item_id",
            "wanted",
        )
    )
