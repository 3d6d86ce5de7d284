"""Count the items in one block that score below each user's positives, for a batch of users."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tacitrec.kernels.vectors import (
    ArrowRows,
    Vectors,
    list_lengths,
    list_values,
    lengths_to_offsets,
    ordered_dot,
    to_lists,
    to_matrix,
)

# Scores every user-item pair. Both inputs have ids, features along the last axis, and
# broadcast-compatible shapes. Returns NaN for pairs that cannot be scored.
PairFunction = Callable[[Vectors, Vectors], np.ndarray]

_MAX_BATCH_SCORES = 1 << 16


def dot_products(users: Vectors, items: Vectors) -> np.ndarray:
    """Score pairs by the dot product of their vectors."""
    return ordered_dot(users.matrix, items.matrix)


def score_own_items(
    rows: ArrowRows, block: Vectors, score: PairFunction
) -> Iterator[pa.RecordBatch]:
    """Yield ``(user_id, block, scores, weights)`` for the ``own_ids`` of each row."""
    users = _user_vectors(rows)
    lengths = list_lengths(rows["own_ids"])
    user_idx = _parent_indices(lengths)
    item_idx = np.searchsorted(block.ids, list_values(rows["own_ids"]))
    chunks = (
        slice(start, start + _MAX_BATCH_SCORES)
        for start in range(0, len(item_idx), _MAX_BATCH_SCORES)
    )
    scores = [
        score(users.take(user_idx[chunk]), block.take(item_idx[chunk]))
        for chunk in chunks
    ]
    yield pa.record_batch(
        {
            "user_id": users.ids,
            "block": rows["block"].to_numpy(),
            "scores": to_lists(lengths, np.concatenate(scores, dtype=np.float64)),
            "weights": to_lists(lengths, list_values(rows["weights"])),
        }
    )


def count_wins(
    rows: ArrowRows, block: Vectors, score: PairFunction
) -> Iterator[pa.RecordBatch]:
    """Yield ``(user_id, positives, negatives, wins)`` for each row's positives against this block.

    Negatives are the block's items not in ``own_ids``, and a win is a positive outscoring one.
    Positives are weighted by ``weights``. Their scores come from the ``scores`` column if present,
    and are otherwise computed for ``own_ids``.
    """
    users = _user_vectors(rows)
    items = Vectors(block.ids[None], np.asfortranarray(block.matrix)[None])
    own_cols = np.searchsorted(block.ids, list_values(rows["own_ids"]))
    own_rows, pos_rows = (
        _parent_indices(list_lengths(rows[name])) for name in ("own_ids", "weights")
    )
    has_scores = "scores" in rows.column_names
    pos_scores = list_values(rows["scores"]) if has_scores else np.empty(len(own_cols))
    wins = np.empty(len(pos_scores), np.int64)
    neg_counts = np.empty(len(rows), np.int64)
    chunk_size = max(1, _MAX_BATCH_SCORES // len(block.ids))
    for start in range(0, len(rows), chunk_size):
        chunk, bounds = slice(start, start + chunk_size), [start, start + chunk_size]
        own_span, pos_span = (
            slice(*np.searchsorted(idx, bounds)) for idx in (own_rows, pos_rows)
        )
        chunk_users = Vectors(users.ids[chunk, None], users.matrix[chunk, None])
        scores = np.empty((len(chunk_users.ids), len(block.ids)))
        scores[:] = score(chunk_users, items)
        if not has_scores:
            pos_scores[pos_span] = scores[
                own_rows[own_span] - start, own_cols[own_span]
            ]
        scores[own_rows[own_span] - start, own_cols[own_span]] = np.nan
        scores.sort()
        neg_counts[chunk] = len(block.ids) - np.count_nonzero(np.isnan(scores), axis=1)
        wins[pos_span] = _count_below(
            scores, pos_rows[pos_span] - start, pos_scores[pos_span]
        )
    weights = np.where(np.isnan(pos_scores), 0, list_values(rows["weights"]))
    starts = lengths_to_offsets(list_lengths(rows["weights"]))[:-1]
    yield pa.record_batch(
        {
            "user_id": users.ids,
            "positives": np.add.reduceat(weights, starts),
            "negatives": neg_counts,
            "wins": np.add.reduceat(weights * wins, starts),
        }
    )


def _count_below(
    sorted_matrix: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Count the entries below each value in its sorted row, using a vectorized binary search."""
    starts = rows * sorted_matrix.shape[1]
    low, size = starts.copy(), sorted_matrix.shape[1]
    while half := size // 2:
        low += half * (sorted_matrix.take(low + half) < values)
        size -= half
    return low - starts + (sorted_matrix.take(low) < values)


def _user_vectors(rows: ArrowRows) -> Vectors:
    return Vectors(rows["user_id"].to_numpy(), to_matrix(rows["features"]))


def _parent_indices(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths)), lengths)
