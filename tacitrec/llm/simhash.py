"""Near-duplicate detection with SimHash (Charikar, 2002) and an index of positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair. Pairs
that reach this minimum are candidates, and their distance is verified. No matching pair is missed.

With a single global index, each posting list would hold 1/256 of the corpus. The index is therefore
partitioned on several byte subsets, chosen so that every candidate pair shares a partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.llm.components import EDGE_SCHEMA, components_in_buckets, with_component
from tacitrec.llm.documents import first_by_id, per_text, select_documents, row_key
from tacitrec.llm.kernels.simhash import FINGERPRINT_BYTES, link_tiles, simhash
from tacitrec.operators.joins import join_skewed, never_broadcast
from tacitrec.runtime.scratch import materialize, materialize_result


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for computing and matching SimHash fingerprints.

    ``tile_size`` is the number of fingerprints that are indexed together. It bounds a task's memory
    and has no effect on the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    tile_size: int = 2048

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BYTES:
            raise ValueError(
                f"a shared byte is only certain up to a distance of {FINGERPRINT_BYTES - 1}"
            )
        if self.shingle_words < 1 or self.tile_size < 2:
            raise ValueError("a shingle needs a word, and a tile two fingerprints")


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Returns, for every row, ``doc_id``, ``fingerprint`` (signed 64-bit), ``component_id`` (the
    group's smallest id), ``group_size``, ``kept`` (true for exactly one row per group, which has
    that id) and ``row_key``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle is a
    single shingle. Texts without words, including nulls, have fingerprint 0, which is matched like
    any other. Rows with null or duplicate ids are grouped by text alone, and ``component_id`` is
    null only if all ids in the group are null. Other columns are ignored, and an empty table
    returns no rows.
    """
    hash_text = partial(
        simhash, shingle_words=settings.shingle_words, seed=settings.seed
    )

    def assign_components() -> DataFrame:
        fingerprint = per_text(hash_text, "long").alias("node")
        fingerprints = materialize(docs.select("doc_id", row_key(), fingerprint))
        clustered = with_component(
            fingerprints, cluster_fingerprints(fingerprints.select("node"), settings)
        )
        return clustered.withColumn("row", F.monotonically_increasing_id())

    clustered = materialize_result(docs.sparkSession, assign_components)
    groups = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("group_size"),
        first_by_id("row").alias("first_row"),
    )
    return join_skewed(clustered, never_broadcast(groups), "component").select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        "component_id",
        "group_size",
        (F.col("row") == F.col("first_row")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` group, with all its columns."""
    return select_documents(docs, find_near_duplicates(docs, settings).filter("kept"))


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return the ``component`` of each fingerprint (column ``node``) that has a near duplicate."""
    distinct_nodes = materialize(fingerprints.distinct())
    min_matches = FINGERPRINT_BYTES - settings.max_distance
    # A third key byte multiplies the postings, so use it only when two would overflow the tiles.
    key_bytes = 2 if distinct_nodes.count() <= 256**2 * settings.tile_size // 2 else 3
    buckets = [
        F.xxhash64(F.lit(mask_idx), F.col("node").bitwiseAND(mask))
        for mask_idx, mask in enumerate(
            partition_masks(min_matches, min(key_bytes, min_matches))
        )
    ]
    postings = distinct_nodes.select(
        F.explode(F.array(*buckets)).alias("bucket"), "node", F.lit(1).alias("weight")
    )
    find_edges = partial(link_tiles, max_distance=settings.max_distance)
    return components_in_buckets(
        postings,
        lambda tiles: tiles.mapInArrow(find_edges, EDGE_SCHEMA),
        settings.tile_size,
    )


def partition_masks(min_matches: int, key_bytes: int) -> list[int]:
    """Return masks of ``key_bytes`` bytes such that any ``min_matches`` bytes cover one of them.

    Byte positions are assigned round-robin to few enough groups that, by the pigeonhole principle,
    one group contains ``key_bytes`` matching positions. Each combination within a group is a mask.
    """
    num_groups, num_unused = (
        divmod(min_matches - 1, key_bytes - 1)
        if key_bytes > 1
        else (1, min_matches - 1)
    )
    return [
        int.from_bytes(
            bytes(255 * (pos in positions) for pos in range(FINGERPRINT_BYTES)),
            "little",
            signed=True,
        )
        for group in range(num_groups)
        for positions in combinations(
            range(group, FINGERPRINT_BYTES - num_unused, num_groups), key_bytes
        )
    ]
