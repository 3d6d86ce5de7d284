"""Top-k maximum inner product search for a batch of queries over one block of candidates.

Candidates are scanned in descending order of norm. A score is bounded by the product of the two
norms, so a query terminates as soon as that bound falls below its k-th best score
(Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tacitrec.kernels.vectors import (
    ArrowRows,
    Vectors,
    from_matrix,
    list_lengths,
    list_values,
    lengths_to_offsets,
    ordered_dot,
    sorted_vectors,
    expand_ranges,
    to_lists,
    to_matrix,
)

# Conservative bound on a dot product's rounding error, relative to the product of the norms.
RELATIVE_ERROR = 1e-12

# Candidates scanned before the first approximate-search checkpoint; doubles for each later one.
FIRST_CHECKPOINT = 32

# The scan stride starts small, since most queries terminate early, and then doubles.
_FIRST_STRIDE = 128
_FIRST_BATCH_SCORES = 1 << 17
_MAX_BATCH_SCORES = 1 << 18


class Precision(NamedTuple):
    """Accuracy settings for top-k search.

    Attributes:
        decimals: If set, scores that are equal when rounded to this many decimals tie.
        alignment: Assumed maximum cosine similarity of unscanned candidates. Below 1, a query stops
            at the first checkpoint where no candidate with that similarity could enter its top k.
    """

    decimals: int | None = None
    alignment: float = 1.0

    @property
    def tolerance(self) -> float:
        """Maximum difference between two tied scores."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals


class _Pairs(NamedTuple):
    queries: np.ndarray
    candidates: np.ndarray


class _QueryChunk(NamedTuple):
    """Queries with the same k (``depth``), and the block rows excluded for each."""

    queries: Vectors
    depth: int
    floors: np.ndarray
    barred: _Pairs


class _Scan(NamedTuple):
    """Block ``rows`` in scan order, with their vectors and norms.

    ``checkpoints`` maps a scan position to an upper bound on the remaining vectors' norms.
    """

    rows: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray
    place_of_row: np.ndarray
    checkpoints: dict[int, float]

    def places(self, pairs: _Pairs) -> _Pairs:
        """Map block rows to scan positions (-1 if pruned) and sort the pairs by position."""
        positions = self.place_of_row[pairs.candidates]
        order = np.argsort(positions)
        return _Pairs(pairs.queries[order], positions[order])


class Candidates:
    """A block of vectors, sorted by norm once and reused for all batches of a task."""

    def __init__(self, block: Vectors) -> None:
        self.block = block
        squares = (column**2 for column in block.matrix.T)
        self._lengths = np.sqrt(sum(squares, np.zeros(len(block.ids))))
        self._longest_first = np.argsort(-self._lengths, kind="stable")
        self._all = self._scan(np.arange(len(block.ids)))
        is_run_start = np.ones(len(block.ids), dtype=bool)
        is_run_start[1:] = (self._all.matrix[1:] != self._all.matrix[:-1]).any(axis=1)
        self._earlier_copies = _positions_within_runs(is_run_start)

    def within(self, limit: int, all_tie: bool) -> _Scan:
        """Prune vectors that tie with at least ``limit`` lower ids and so cannot make the top k."""
        keep_mask = (self._all.rows if all_tie else self._earlier_copies) < limit
        return self._all if keep_mask.all() else self._scan(np.flatnonzero(keep_mask))

    def _scan(self, positions: np.ndarray) -> _Scan:
        rows = self._longest_first[positions]
        checkpoints = {}
        pos = FIRST_CHECKPOINT
        while pos < len(self._lengths):
            checkpoints[int(positions.searchsorted(pos))] = self._lengths[
                self._longest_first[pos]
            ]
            pos *= 2
        row_to_pos = np.full(len(self.block.ids), -1)
        row_to_pos[rows] = np.arange(len(rows))
        return _Scan(
            rows, self.block.matrix[rows], self._lengths[rows], row_to_pos, checkpoints
        )


def best_matches(
    rows: ArrowRows, candidates: Candidates, precision: Precision
) -> Iterator[pa.RecordBatch]:
    """Yield top-k ``(query_id, position, id, score)``, ranked by descending score, then by id.

    ``rows`` holds ``query_id``, ``features``, ``how_many``, the ``excluded`` ids of this block,
    and a ``floor`` below which scores can be skipped.
    """
    block = candidates.block
    needs_results = rows["how_many"].to_numpy() > 0
    zero_mask = ~to_matrix(rows["features"]).any(axis=1)
    for is_zero in False, True:
        group = rows.filter(needs_results & (zero_mask == is_zero))
        if len(group):
            limit = (
                group["how_many"].to_numpy() + list_lengths(group["excluded"])
            ).max()
            scan = candidates.within(limit, all_tie=is_zero)
            for chunk in _iter_query_chunks(group, block):
                yield _rerank(
                    chunk, block, _shortlist(chunk, scan, precision), precision.decimals
                )


def top_k_across_batches(
    queries: Vectors, batches: Iterator[ArrowRows], how_many: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k ``(query_id, id, score)`` across all ``batches``.

    Only one batch of ``(id, features)`` and the running top k are in memory at a time.
    """
    num_queries = len(queries.ids)
    query_columns = {
        "query_id": np.arange(num_queries),
        "features": from_matrix(queries.matrix),
        "how_many": np.full(num_queries, how_many),
        "excluded": to_lists(np.zeros(num_queries, np.int64), np.empty(0, np.int64)),
    }
    min_scores = np.full(num_queries, -np.inf)
    top_k = {
        "query_id": np.empty(0, np.int64),
        "id": np.empty(0, np.int64),
        "score": np.empty(0),
    }
    for batch in filter(len, batches):
        rows = pa.record_batch({**query_columns, "floor": min_scores})
        parts = [
            top_k,
            *best_matches(rows, Candidates(sorted_vectors(batch)), Precision()),
        ]
        query_idx, ids, scores = (
            np.concatenate([part[name] for part in parts]) for name in top_k
        )
        order = np.lexsort((ids, -scores, query_idx))
        ranks = _positions_within_runs(np.diff(query_idx[order], prepend=-1) != 0) + 1
        top_idx = order[ranks <= how_many]
        kth_idx = order[ranks == how_many]
        min_scores[query_idx[kth_idx]] = scores[kth_idx]
        top_k = {
            "query_id": query_idx[top_idx],
            "id": ids[top_idx],
            "score": scores[top_idx],
        }
    yield pa.record_batch(
        {**top_k, "query_id": queries.ids[top_k["query_id"]].astype(np.int64)}
    )


def _iter_query_chunks(rows: ArrowRows, block: Vectors) -> Iterator[_QueryChunk]:
    queries = Vectors(rows["query_id"].to_numpy(), to_matrix(rows["features"]))
    k_values = np.minimum(rows["how_many"].to_numpy(), len(block.ids))
    min_scores = rows["floor"].to_numpy()
    counts = list_lengths(rows["excluded"])
    starts = lengths_to_offsets(counts)[:-1]
    excluded = np.searchsorted(block.ids, list_values(rows["excluded"]))
    for k in np.unique(k_values).tolist():
        group_idx = np.flatnonzero(k_values == k)
        chunk_size = max(1, _FIRST_BATCH_SCORES // (_FIRST_STRIDE + 2 * k))
        for idx in np.split(group_idx, range(chunk_size, len(group_idx), chunk_size)):
            query_idx = np.repeat(np.arange(len(idx)), counts[idx])
            excluded_pairs = _Pairs(
                query_idx, excluded[expand_ranges(starts[idx], counts[idx])]
            )
            yield _QueryChunk(queries.take(idx), k, min_scores[idx], excluded_pairs)


def _shortlist(chunk: _QueryChunk, scan: _Scan, precision: Precision) -> _Pairs:
    """Find each query's top-k block rows, plus any within the rounding margin.

    A query's threshold is the score a new candidate must reach: its current k-th best score minus
    the margin. The query stays ``active`` while the next candidate could still reach it.
    """
    queries = chunk.queries.matrix
    k = chunk.depth
    excluded = scan.places(chunk.barred)
    norms = np.linalg.norm(queries, axis=1)
    margins = norms * scan.lengths[0] * RELATIVE_ERROR + precision.tolerance
    thresholds = np.maximum(chunk.floors - margins, np.finfo(np.float64).min)
    top_scores = np.full((len(queries), k), -np.inf)
    checkpoints = scan.checkpoints if precision.alignment < 1 else {}
    active, start, matches = np.arange(len(queries)), 0, []
    while len(active):
        stop = start + max(
            _FIRST_STRIDE + 2 * k, min(start, _MAX_BATCH_SCORES // len(active))
        )
        stop = next((pos for pos in checkpoints if start < pos < stop), stop)
        scores = queries[active] @ scan.matrix[start:stop].T
        _bar(scores, excluded, active, start)
        if start == 0 and scores.shape[1] > k:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -k)[:, -k] - margins
            )

        row, column = _find_qualifying_scores(scores, thresholds[active])
        matches.append((active[row], column + start, scores[row, column]))
        _merge_top_k(top_scores, active[row], scores[row, column])
        thresholds = np.maximum(thresholds, top_scores[:, 0] - margins)

        start = stop
        if start >= len(scan.rows):
            break
        norm_bound = min(
            scan.lengths[start], precision.alignment * checkpoints.get(start, np.inf)
        )
        active = active[norms[active] * norm_bound >= thresholds[active]]
    query_idx, pos, score = map(np.concatenate, zip(*matches))
    keep_mask = score >= thresholds[query_idx]
    return _Pairs(query_idx[keep_mask], scan.rows[pos[keep_mask]])


def _bar(scores: np.ndarray, excluded: _Pairs, active: np.ndarray, start: int) -> None:
    """Mask the ``active`` queries' excluded pairs with -inf. Column 0 is position ``start``."""
    low, high = np.searchsorted(excluded.candidates, [start, start + scores.shape[1]])
    queries = excluded.queries[low:high]
    positions = excluded.candidates[low:high]
    rows = np.searchsorted(active, queries)
    is_active = active.take(rows, mode="clip") == queries
    scores[rows[is_active], positions[is_active] - start] = -np.inf


def _find_qualifying_scores(
    scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Locate the scores that meet their row's threshold. Late in a scan most rows have none."""
    rows = np.flatnonzero(scores.max(axis=1) >= thresholds)
    row, column = np.divmod(
        np.flatnonzero(scores[rows] >= thresholds[rows, None]), scores.shape[1]
    )
    return rows[row], column


def _merge_top_k(top_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
    """Merge ``scores`` into ``top_scores`` at the sorted ``rows``, keeping each minimum first."""
    if len(rows):
        is_run_start = np.diff(rows, prepend=-1) != 0
        unique_rows = rows[is_run_start]
        columns = _positions_within_runs(is_run_start)
        width = columns.max() + 1
        merged = np.hstack(
            [np.full((len(unique_rows), width), -np.inf), top_scores[unique_rows]]
        )
        merged[np.cumsum(is_run_start) - 1, columns] = scores
        top_scores[unique_rows] = np.partition(merged, width)[:, width:]


def _rerank(
    chunk: _QueryChunk, block: Vectors, pairs: _Pairs, decimals: int | None
) -> pa.RecordBatch:
    """Rescore the shortlist deterministically and keep the top k. Adding 0.0 normalizes -0.0."""
    queries, k = chunk.queries, chunk.depth
    scores = (
        ordered_dot(queries.matrix[pairs.queries], block.matrix[pairs.candidates]) + 0.0
    )
    sort_keys = scores if decimals is None else np.rint(scores * 10.0**decimals)
    order = np.lexsort((pairs.candidates, -sort_keys, pairs.queries))
    ranks = _positions_within_runs(np.diff(pairs.queries[order], prepend=-1) != 0) + 1
    top_idx = order[ranks <= k]
    return pa.record_batch(
        {
            "query_id": queries.ids[pairs.queries[top_idx]],
            "position": ranks[ranks <= k].astype(np.int32),
            "id": block.ids[pairs.candidates[top_idx]],
            "score": scores[top_idx],
        }
    )


def _positions_within_runs(is_run_start: np.ndarray) -> np.ndarray:
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))
