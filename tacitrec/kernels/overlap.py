"""Item co-occurrence counts: the users each item in a shard shares with every other item."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tacitrec.kernels.vectors import (
    ArrowRows,
    iter_slices,
    list_lengths,
    list_values,
    lengths_to_offsets,
    stable_argsort,
    expand_ranges,
)

_COLUMNS = ("item_id", "other_id", "shared", "audiences")


def count_cooccurrences(
    anchors: pa.Table, baskets: pa.Table, how_many: int
) -> pa.Table:
    """Count co-occurrences one anchor item at a time to avoid materializing all pairs.

    Args:
        anchors: Items (``id``) with their ``audience`` size and all or some of their users.
        baskets: Those users (``id``) with their items and the items' ``audience`` sizes.
        how_many: Number of most similar items to keep per anchor. Applies only to anchors whose
            user list is complete.

    Returns:
        ``(item_id, other_id, shared, audiences)``, where ``audiences`` is the sum of both sizes.
    """
    # Baskets dominate memory use, so avoid sorting them or copying them at full integer width.
    distinct_ids = pc.unique(pc.list_flatten(baskets["neighbour_ids"]))
    item_ids = np.sort(distinct_ids.to_numpy())
    basket_offsets = lengths_to_offsets(list_lengths(baskets["neighbour_ids"]))
    items = np.empty(basket_offsets[-1], np.int32)
    sizes = np.empty(len(item_ids), np.int64)
    offset = 0
    for rows in iter_slices(baskets, "neighbour_ids"):
        idx = np.searchsorted(item_ids, list_values(rows["neighbour_ids"]))
        items[offset : offset + len(idx)], sizes[idx] = idx, list_values(
            rows["audience"]
        )
        offset += len(idx)

    order = np.argsort(baskets["id"].to_numpy())
    basket_users = baskets["id"].to_numpy()[order]
    starts = basket_offsets[order]
    lengths = np.diff(basket_offsets)[order]
    users = list_values(anchors["neighbour_ids"])
    first_chunks = np.searchsorted(basket_users, users, side="left")
    chunk_counts = np.searchsorted(basket_users, users, side="right") - first_chunks
    anchor_offsets = lengths_to_offsets(list_lengths(anchors["neighbour_ids"]))

    results = [np.empty((len(_COLUMNS), 0), dtype=np.int64)]
    for row, anchor in enumerate(np.searchsorted(item_ids, anchors["id"].to_numpy())):
        user_slice = slice(anchor_offsets[row], anchor_offsets[row + 1])
        chunks = expand_ranges(first_chunks[user_slice], chunk_counts[user_slice])
        other_idx, counts = _value_counts(
            items[expand_ranges(starts[chunks], lengths[chunks])], len(item_ids)
        )
        limit = (
            how_many
            if user_slice.stop - user_slice.start == sizes[anchor]
            else len(other_idx)
        )
        results.append(_top_partners(anchor, other_idx, counts, item_ids, sizes, limit))
    return pa.table(dict(zip(_COLUMNS, np.hstack(results))))


def add_baskets(
    totals: np.ndarray, batches: Iterator[ArrowRows], item_ids: np.ndarray
) -> None:
    """Add co-occurrence counts from complete baskets to ``totals``. ``item_ids`` must be sorted."""
    for rows in (
        rows for batch in batches for rows in iter_slices(batch, "neighbour_ids")
    ):
        items = np.searchsorted(item_ids, list_values(rows["neighbour_ids"]))
        lengths = list_lengths(rows["neighbour_ids"])
        starts = lengths_to_offsets(lengths)[:-1]
        basket_idx = np.repeat(np.arange(len(rows)), lengths)[
            stable_argsort(items, len(item_ids))
        ]
        offsets = lengths_to_offsets(np.bincount(items))
        for anchor in np.flatnonzero(np.diff(offsets)):
            anchor_baskets = basket_idx[offsets[anchor] : offsets[anchor + 1]]
            other_idx = items[
                expand_ranges(starts[anchor_baskets], lengths[anchor_baskets])
            ]
            totals[anchor] += np.bincount(other_idx, minlength=len(item_ids))


def best_of_totals(
    totals: np.ndarray,
    first: int,
    item_ids: np.ndarray,
    sizes: np.ndarray,
    how_many: int,
) -> pa.RecordBatch:
    """Return the top pairs per row of the global totals, as in :func:`count_cooccurrences`."""
    results = []
    for anchor, counts in enumerate(totals.astype(np.int64), start=first):
        nonzero = np.flatnonzero(counts)
        results.append(
            _top_partners(anchor, nonzero, counts[nonzero], item_ids, sizes, how_many)
        )
    return pa.record_batch(dict(zip(_COLUMNS, np.hstack(results))))


def _top_partners(
    anchor: int,
    other_idx: np.ndarray,
    counts: np.ndarray,
    item_ids: np.ndarray,
    sizes: np.ndarray,
    how_many: int,
) -> np.ndarray:
    other_idx, counts = other_idx[other_idx != anchor], counts[other_idx != anchor]
    size_sums = sizes[anchor] + sizes[other_idx]
    top_idx = _top_k_indices(counts / (size_sums - counts), how_many)
    anchor_id = np.full(len(top_idx), item_ids[anchor])
    return np.stack(
        [anchor_id, item_ids[other_idx[top_idx]], counts[top_idx], size_sums[top_idx]]
    )


def _value_counts(values: np.ndarray, num_bins: int) -> tuple[np.ndarray, np.ndarray]:
    if len(values) * 8 < num_bins:
        return np.unique(values, return_counts=True)
    counts = np.bincount(values)
    unique_values = np.flatnonzero(counts)
    return unique_values, counts[unique_values]


def _top_k_indices(values: np.ndarray, how_many: int) -> np.ndarray:
    if len(values) <= how_many:
        return np.arange(len(values))
    candidates = np.flatnonzero(values >= np.partition(values, -how_many)[-how_many])
    return candidates[np.argsort(-values[candidates], kind="stable")[:how_many]]
