"""Cluster similar nodes by finding edges within buckets and computing connected components.

Node and bucket ids are 64-bit integers. Nothing is collected to the driver, and every iteration
is materialized in the shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacitrec.operators.joins import join_skewed
from tacitrec.runtime.scratch import materialize

EDGE_SCHEMA = "node long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` and ``other`` in ``edges`` with a ``component``, the id of one member.

    Each iteration contracts every node into the first of itself and its neighbours (Lacki, Mirrokni
    and Wlodarczyk, 2018). The ordering alternates between smallest id, which collapses stars and
    cliques immediately, and pseudorandom, which shrinks any chain by a fraction. This repeats until
    no edges remain, so no task ever holds the whole graph.
    """
    edges = materialize(_canonicalize_edges(edges))
    merges = []
    while not edges.isEmpty():
        endpoints = edges.select(
            F.explode(F.array("node", "other")).alias("end"), "node", "other"
        )
        candidates = endpoints.select(
            "end", F.explode(F.array("node", "other")).alias("option")
        )
        sort_key = (
            F.xxhash64("option", F.lit(len(merges)))
            if len(merges) % 2
            else F.col("option")
        )
        representatives = candidates.groupBy("end").agg(F.min_by("option", sort_key))
        merges.append(materialize(representatives.toDF("node", "component")))
        half_mapped = (
            with_component(edges, merges[-1])
            .select("other", "component")
            .toDF("node", "other")
        )
        edges = materialize(
            _canonicalize_edges(
                with_component(half_mapped, merges[-1]).select("component", "other")
            )
        )
    components = merges.pop() if merges else edges.toDF("node", "component")
    for mapping in reversed(merges):
        resolved = with_component(mapping.toDF("member", "node"), components)
        components = resolved.select(F.col("member").alias("node"), "component")
    return materialize(components) if merges else components


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = join_skewed(df, components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def components_in_buckets(
    postings: DataFrame, find_edges: Callable[[DataFrame], DataFrame], tile_size: int
) -> DataFrame:
    """Return the same components as an all-pairs comparison within each bucket.

    ``postings`` has one row per ``bucket`` and ``node``, with the node's size as ``weight``, and is
    read several times. ``find_edges`` receives tiles, which are rows with a ``nodes`` array whose
    total weight is at most roughly ``tile_size``, and returns edges connecting all similar nodes
    within each tile.

    A bucket is normally one tile. An oversized bucket is split into blocks, which are first
    searched independently. Each bucket is split differently, so this already connects a large
    cluster of near-duplicates. Only nodes still outside their bucket's largest component are then
    compared across blocks, since edges within a component are redundant.
    """
    bucket_weights = postings.groupBy("bucket").agg(F.sum("weight").alias("load"))
    oversized_buckets = materialize(bucket_weights.filter(F.col("load") > tile_size))
    members = join_skewed(postings, oversized_buckets, "bucket", "left")
    block = _assign_block(_block_count(F.col("load"), tile_size))
    components = connected_components(find_edges(_build_tiles(members, block)))
    if oversized_buckets.isEmpty():
        return components

    members = materialize(
        with_component(members.filter(F.col("load").isNotNull()), components)
    )
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    unresolved_buckets = materialize(
        component_weights.groupBy("bucket")
        .agg(
            F.max_by("component", "weight").alias("main"),
            _block_count(F.max("weight"), tile_size).alias("inner"),
            _block_count(F.sum("weight") - F.max("weight"), tile_size).alias("outer"),
        )
        .filter(F.col("outer") > 0)
    )
    if unresolved_buckets.isEmpty():
        return components
    edges = find_edges(
        _cross_block_tiles(join_skewed(members, unresolved_buckets, "bucket"))
    )
    return connected_components(edges.union(components))


def _cross_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each ``outer`` block with all others, including the main component's ``inner`` ones."""
    is_inner = F.col("component") == F.col("main")
    inner = F.col("inner")
    outer = F.col("outer")
    block = F.when(is_inner, outer + _assign_block(inner)).otherwise(
        _assign_block(outer)
    )
    num_partners = F.when(is_inner, outer).otherwise(outer + inner)
    partner = F.explode(F.sequence(F.lit(0), num_partners - 1))
    replicated = members.select(
        "bucket", "node", block.alias("block"), partner.alias("partner")
    )
    replicated = replicated.filter(F.col("block") != F.col("partner"))
    return _build_tiles(
        replicated, F.least("block", "partner"), F.greatest("block", "partner")
    )


def _build_tiles(members: DataFrame, *tile_keys: Column) -> DataFrame:
    nodes = F.sort_array(F.collect_list("node")).alias("nodes")
    keyed = members.select("node", F.xxhash64("bucket", *tile_keys).alias("tile"))
    tiles = keyed.repartition("tile").groupBy("tile").agg(nodes)
    return tiles.select("nodes").filter(F.size("nodes") > 1)


def _block_count(total_weight: Column, tile_size: int) -> Column:
    return F.ceil(2 * total_weight / tile_size)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    cols = [F.col(name) for name in edges.columns]
    non_loops = edges.filter(cols[0] != cols[1])
    return non_loops.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("other")
    ).distinct()
