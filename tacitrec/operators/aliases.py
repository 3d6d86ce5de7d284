"""Alias resolution: map the ids of misspelled items to their canonical ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.randomness import uniform_index
from tacitrec.operators.interactions import PAIR_KEY
from tacitrec.operators.joins import join_skewed
from tacitrec.runtime.limits import DRIVER_VALUES
from tacitrec.runtime.scratch import materialize

# Each pointer-jumping pass multiplies the number of hops covered by this factor.
_JUMPS_PER_PASS = 4


def current_aliases(alias_lines: DataFrame) -> DataFrame:
    """Return the latest ``canonical_id`` for each ``alias_id``, by ``line_no``."""
    latest_target = F.max_by("canonical_id", "line_no")
    return alias_lines.groupBy("alias_id").agg(latest_target.alias("canonical_id"))


def alias_history(alias_lines: DataFrame) -> DataFrame:
    """Like :func:`current_aliases`, plus the last ``line_no`` and counts of lines and targets."""
    targets = alias_lines.groupBy("alias_id", "canonical_id").agg(
        F.max("line_no").alias("line_no"), F.count("*").alias("lines")
    )
    return targets.groupBy("alias_id").agg(
        F.max_by("canonical_id", "line_no").alias("canonical_id"),
        F.max("line_no").alias("line_no"),
        F.sum("lines").alias("lines"),
        F.count("*").alias("targets"),
    )


def resolve(interactions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each aliased ``item_id`` with its target, keeping the input id as ``original_id``.

    Resolves a single hop: if 5 maps to 6 and 6 to 7, then 5 becomes 6. Rows that resolve to the
    same user-item pair stay separate, because merging them would change the fitted model.
    """
    targets = aliases.select(F.col("alias_id").alias("original_id"), "canonical_id")
    with_original_id = interactions.withColumn("original_id", F.col("item_id"))
    joined = join_skewed(with_original_id, targets, "original_id", "left")
    resolved_id = F.coalesce("canonical_id", "item_id")
    return joined.withColumn("item_id", resolved_id).drop("canonical_id")


def collision_candidates(resolved: DataFrame, aliases: DataFrame) -> DataFrame:
    """Prefilter rows that were ``resolved`` with ``aliases``, keeping all that could collide.

    Only an alias target can have multiple original ids. Targets are hashed into a bounded number
    of buckets to cap the broadcast size, so the result may include false positives.
    """
    num_buckets = DRIVER_VALUES.of(resolved.sparkSession)
    target_bucket, item_bucket = (
        uniform_index(num_buckets, "target", 0, key)
        for key in ("canonical_id", "item_id")
    )
    target_buckets = aliases.select(target_bucket.alias("_bucket")).distinct()
    return resolved.join(
        F.broadcast(target_buckets), item_bucket == F.col("_bucket"), "left_semi"
    )


def find_collisions(resolved: DataFrame) -> DataFrame:
    """Return user-item pairs with multiple ``original_ids``, plus row count and total strength."""
    pair_stats = resolved.groupBy(*PAIR_KEY).agg(
        F.sort_array(F.collect_set("original_id")).alias("original_ids"),
        F.count("*").alias("lines"),
        F.sum("strength").alias("strength"),
    )
    return pair_stats.filter(F.size("original_ids") > 1)


def find_chain_roots(aliases: DataFrame) -> DataFrame:
    """Resolve every alias transitively to its root: an id that maps to itself or is not an alias.

    Returns ``(alias_id, root_id, hops, looped)``; an alias in or leading into a cycle has no root.
    Pointer jumping makes the number of passes logarithmic in the longest chain. Once no root is at
    exactly the current hop limit, none can be further away, and only cycles remain.
    """
    aliases = aliases.select("alias_id", F.col("canonical_id").alias("target"))
    has_next_hop = F.col("alias_id") != F.col("target")
    non_root_ids = aliases.filter(has_next_hop).select(
        F.col("alias_id").alias("onward")
    )
    chains = materialize(
        aliases.join(non_root_ids, F.col("target") == F.col("onward"), "left").select(
            "alias_id",
            "target",
            has_next_hop.cast("bigint").alias("hops"),
            F.col("onward").isNull().alias("rooted"),
        )
    )
    max_hops = 1
    while not chains.filter(F.col("rooted") & (F.col("hops") == max_hops)).isEmpty():
        chains = materialize(_jump_pointers(chains))
        max_hops = max_hops * _JUMPS_PER_PASS
    return chains.select(
        "alias_id",
        F.when(F.col("rooted"), F.col("target")).alias("root_id"),
        F.when(F.col("rooted"), F.col("hops").cast("int")).alias("hops"),
        (~F.col("rooted")).alias("looped"),
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    successors = chains.toDF("via", "target_ahead", "hops_ahead", "rooted_ahead")
    active_chains = chains.filter(~F.col("rooted"))
    for _ in range(_JUMPS_PER_PASS - 1):
        join_condition = ~F.col("rooted") & (F.col("target") == F.col("via"))
        active_chains = active_chains.join(successors, join_condition, "left").select(
            "alias_id",
            F.coalesce("target_ahead", "target").alias("target"),
            (F.col("hops") + F.coalesce("hops_ahead", F.lit(0))).alias("hops"),
            F.coalesce("rooted_ahead", "rooted").alias("rooted"),
        )
    return chains.filter("rooted").unionByName(active_chains)
