"""Thresholds at which operators partition their work. They affect results only through rounding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer limit that can be overridden in the session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default."""
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be positive, not {value}")
        return value


# A window partition of up to this many rows is sorted in one task, even if its key is skewed.
HOT_KEY_ROWS = Limit("spark.tacitrec.hotKeyRows", 100_000)

# Maximum vector elements (rows * rank) per broadcast or in-memory block: 64 MB.
BLOCK_VALUES = Limit("spark.tacitrec.blockValues", 8_000_000)

# Maximum vector elements passed through the driver per iteration or join: 4 MB.
DRIVER_VALUES = Limit("spark.tacitrec.driverValues", 500_000)

# Approximate chunk size for splitting one ID's list of neighbors or random samples.
LIST_LENGTH = Limit("spark.tacitrec.listLength", 100_000)

# Number of user-item matrix entries that each task loads into memory.
TASK_ROWS = Limit("spark.tacitrec.taskRows", 1_000_000)

# Number of queries that each task scores against one block of vectors.
BLOCK_VISITS = Limit("spark.tacitrec.blockVisits", 20_000)

# Maximum number of independent steps, such as grid search fits, that run concurrently.
CONCURRENT_STEPS = Limit("spark.tacitrec.concurrentSteps", 8)

# Maximum number of keys to fetch by point lookup instead of a full table scan.
LOOKUP_KEYS = Limit("spark.tacitrec.lookupKeys", 500)

# Grace period during which readers can still use directories superseded by compaction.
GRACE_SECONDS = Limit("spark.tacitrec.graceSeconds", 3600)

# Maximum input bytes per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = Limit("spark.tacitrec.batchBytes", 100 * 2**30)
