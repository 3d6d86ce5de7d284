"""Range-partition a corpus into shards of similar byte size, co-locating identical texts.

Groups of identical texts are ordered by hash, and each shard is a contiguous hash range. Binary
search finds the smallest capacity at which a greedy pass fits within the requested shard count, and
that pass sets the boundaries. This minimises the maximum shard size over contiguous partitionings.

The search avoids collecting all groups. It starts from the sizes of a fixed number of hash ranges
and assumes that a range can be split anywhere. Spark then refines the ranges containing a boundary
until every boundary falls between two groups, which guarantees an exact result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacitrec.llm.documents import text_or_empty
from tacitrec.operators.indexing import index_by
from tacitrec.runtime.scratch import materialize
from tacitrec.sources.tables import publish

# Boundaries shift slightly during refinement, so also split this many ranges on either side.
_NEIGHBOURS = 2


class _KeyRange(NamedTuple):
    """An inclusive key range from ``low`` to ``high``, with its byte size and row count."""

    low: int
    high: int
    size: int
    rows: int


def assign_shards(
    docs: DataFrame, num_shards: int, carry: Sequence[Column] = (), split_bits: int = 10
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within it, in hash order.

    Returns ``doc_id``, ``size`` (the text's UTF-8 bytes plus 1), the ``carry`` expressions,
    ``shard`` and ``slot``. Null and empty texts form one group. Within a group, slots are ordered
    by id, nulls first, and duplicate rows get distinct slots. A group that exceeds the capacity
    gets its own shard so that it does not inflate the others. Shards are empty only if there are
    too few groups. Other columns are ignored, and an empty table returns no rows.

    Each search pass splits a few ranges per shard into ``2 ** split_bits`` subranges. This bounds
    the statistics collected to the driver and does not affect the boundaries found.
    """
    payload = F.struct("doc_id", _size(), *carry).alias("carried")
    row_id = F.monotonically_increasing_id().alias("row")
    keyed_docs = materialize(docs.select("doc_id", _key(), _size(), payload, row_id))
    shard_ranges = _minimax_ranges(keyed_docs, num_shards, split_bits)
    shard_offsets = F.lit(
        [0, *accumulate(shard_range.rows for shard_range in shard_ranges)]
    )
    indexed_docs = index_by(keyed_docs, "key", "doc_id", "row").rows.withColumn(
        "shard", _shard_for_key(shard_ranges)
    )
    slot = F.col("idx") - shard_offsets[F.col("shard")]
    return indexed_docs.select("carried.*", "shard", slot.alias("slot"))


def write_shards(
    docs: DataFrame, num_shards: int, path: str, split_bits: int = 10
) -> DataFrame:
    """Write ``docs`` partitioned by shard (see :func:`assign_shards`) and return a scan of them.

    Any existing ``shard`` column is replaced.
    """
    shard_ranges = _minimax_ranges(
        materialize(docs.select(_key(), _size())), num_shards, split_bits
    )
    keyed_docs = docs.drop("shard").select(
        "doc_id", _key(), F.struct("*").alias("document")
    )
    sorted_docs = keyed_docs.withColumn("shard", _shard_for_key(shard_ranges)).orderBy(
        "shard", "key", "doc_id"
    )
    return publish(
        sorted_docs.select("document.*", "shard"), path, partition_by=["shard"]
    )


def _key() -> Column:
    """Hash the text to a 63-bit key. A collision only puts different texts in the same shard."""
    return F.shiftrightunsigned(F.xxhash64(text_or_empty()), 1).alias("key")


def _size() -> Column:
    return (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")


def _shard_for_key(ranges: Sequence[_KeyRange], offset: int = 0) -> Column:
    if len(ranges) <= 1:
        return F.lit(offset)
    mid = len(ranges) // 2
    lower = _shard_for_key(ranges[:mid], offset)
    upper = _shard_for_key(ranges[mid:], offset + mid)
    return F.when(F.col("key") < ranges[mid].low, lower).otherwise(upper)


def _minimax_ranges(
    keyed_docs: DataFrame, num_shards: int, split_bits: int
) -> list[_KeyRange]:
    """Return each shard's key range."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ranges = _split_ranges(keyed_docs, [_KeyRange(0, 2**63 - 1, 0, 0)], split_bits)
    while ranges:
        offsets = [0, *accumulate(r.size for r in ranges)]
        capacity = bisect_left(
            range(offsets[-1]),
            True,
            lo=1,
            key=lambda capacity: _greedy_cuts(ranges, offsets, capacity, num_shards)[-1]
            == offsets[-1],
        )
        boundaries = _greedy_cuts(ranges, offsets, capacity, num_shards)
        split_indices = [bisect_right(offsets, boundary) - 1 for boundary in boundaries]
        if all(ranges[idx].low == ranges[idx].high for idx in split_indices[:-1]):
            return [
                _merge_ranges(ranges[a:b])
                for a, b in pairwise(
                    _fill_unused_shards(split_indices, offsets, num_shards)
                )
            ]
        windows = (
            ranges[max(0, idx - _NEIGHBOURS) : idx + _NEIGHBOURS + 1]
            for idx in split_indices
        )
        coarse_ranges = {r for window in windows for r in window if r.low < r.high}
        ranges = sorted(
            {*ranges} - coarse_ranges
            | {*_split_ranges(keyed_docs, sorted(coarse_ranges), split_bits)}
        )
    return []


def _greedy_cuts(
    ranges: list[_KeyRange], offsets: list[int], capacity: int, num_shards: int
) -> list[int]:
    """Greedily fill up to ``num_shards`` shards; return their boundaries as byte offsets from 0."""
    boundaries = [0]
    while len(boundaries) <= num_shards and boundaries[-1] < offsets[-1]:
        boundary = min(boundaries[-1] + capacity, offsets[-1])
        idx = bisect_right(offsets, boundary) - 1
        if offsets[idx] < boundary and ranges[idx].low == ranges[idx].high:
            boundary = (
                offsets[idx] if offsets[idx] > boundaries[-1] else offsets[idx + 1]
            )
        boundaries.append(boundary)
    return boundaries


def _fill_unused_shards(
    split_indices: list[int], offsets: list[int], num_shards: int
) -> list[int]:
    """Repeatedly halve the largest splittable shard to fill those the greedy pass left unused."""
    while len(split_indices) <= num_shards and (
        splittable := [(a, b) for a, b in pairwise(split_indices) if b - a > 1]
    ):
        a, b = max(splittable, key=lambda shard: offsets[shard[1]] - offsets[shard[0]])
        split_indices = sorted(
            [
                *split_indices,
                bisect_left(offsets, (offsets[a] + offsets[b]) / 2, a + 1, b - 1),
            ]
        )
    return split_indices


def _split_ranges(
    keyed_docs: DataFrame, coarse_ranges: list[_KeyRange], split_bits: int
) -> list[_KeyRange]:
    """Split each range into at most ``2 ** split_bits`` subranges and collect their statistics."""
    key, parent = F.col("key"), F.col("parent")
    shifts = [max(0, (r.high - r.low).bit_length() - split_bits) for r in coarse_ranges]
    low, high = (
        F.lit([getattr(r, bound) for r in coarse_ranges])[parent]
        for bound in ("low", "high")
    )
    bucket = F.call_function("shiftright", key - low, F.lit(shifts)[parent])
    docs_in_range = keyed_docs.withColumn(
        "parent", _shard_for_key(coarse_ranges)
    ).filter(key.between(low, high))
    bucket_stats = docs_in_range.groupBy(parent, bucket).agg(
        F.min(key), F.max(key), F.sum("size"), F.count("*")
    )
    return sorted(_KeyRange(*row[2:]) for row in bucket_stats.collect())


def _merge_ranges(ranges: list[_KeyRange]) -> _KeyRange:
    size = sum(r.size for r in ranges)
    row_count = sum(r.rows for r in ranges)
    return _KeyRange(ranges[0].low, ranges[-1].high, size, row_count)
