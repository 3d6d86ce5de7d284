"""Deterministic pseudorandom values derived from a seed and the row key.

``rand()`` depends on partitioning, so a task retry or a different file layout can change its
output. These hashes produce the same values regardless of how or where they are computed.
``salt`` keeps draws that share a seed independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(_seeded_hash(salt, seed, key_cols), 11) / float(2**53)


def uniform_index(
    size: Column | int, salt: str, seed: int, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer from 0 to ``size - 1``."""
    return F.pmod(_seeded_hash(salt, seed, key_cols), F.lit(size))


def _seeded_hash(salt: str, seed: int, key_cols: tuple[Column | str, ...]) -> Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
