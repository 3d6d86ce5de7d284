"""Helpers for choosing task counts and running independent Spark jobs concurrently."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tacitrec.runtime.limits import CONCURRENT_STEPS

# Enough queued tasks to keep cores busy while a step plans its next job.
_QUEUED_TASKS_PER_CORE = 4


def task_count(
    spark: SparkSession, total_work: float = 0, max_per_task: float = 1
) -> int:
    """Return a task count that saturates the cluster and caps work per task at ``max_per_task``."""
    is_dynamic = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    cores = (
        shuffle_partition_count(spark)
        if is_dynamic
        else spark.sparkContext.defaultParallelism
    )
    return max(cores, math.ceil(total_work / max_per_task))


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for data of unknown size.

    This is the larger of the default parallelism and ``spark.sql.shuffle.partitions``, if set.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(spark.sparkContext.defaultParallelism, configured)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], tasks_each: int = 1
) -> list[Any]:
    """Concurrently run independent steps that launch Spark jobs; return their results in order.

    Steps inherit the caller's job group and scratch scope. Exceptions are raised only after all
    steps finish, so none is still writing when the caller cleans up. Concurrency is reduced when
    ``tasks_each`` is large enough for a few steps to saturate the cluster.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    workers = CONCURRENT_STEPS.of(spark)
    if tasks_each > 1:
        workers = min(
            workers, math.ceil(_QUEUED_TASKS_PER_CORE * task_count(spark) / tasks_each)
        )
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
    return [future.result() for future in futures]
