"""Normal equations for implicit-feedback ALS (Hu, Koren and Volinsky, ICDM 2008).

With the other side's factors ``y`` fixed, an id's optimal factor ``x`` solves ``A x = b``:

    A = gram + sum(alpha * magnitude * y y') + reg_param * positives * I
    b = sum((positives + alpha * reward) * y)

The sums cover only the id's observed interactions; ``gram``, the sum of ``y y'`` over all factors,
accounts for the unobserved ones. Partial sums are additive, so a hot id can be split across rows.
An id with far fewer interactions than dimensions uses one equation per interaction instead.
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
    iter_slices,
    list_lengths,
    list_values,
    lengths_to_offsets,
    stable_argsort,
    sorted_vectors,
    to_lists,
    to_matrix,
)

CELL_VALUES = ["magnitude", "reward", "positives"]

_MAX_BATCH_VALUES = 1 << 17
_MAX_CONDITION = 1e6


class Objective(NamedTuple):
    """Terms shared by all normal equations in one ALS half-step."""

    gram: np.ndarray
    reg_param: float
    alpha: float


class _Sums(NamedTuple):
    ids: np.ndarray
    outer: np.ndarray
    linear: np.ndarray
    targets: np.ndarray
    positives: np.ndarray


class _Solution(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    loss: np.ndarray
    penalty_rate: np.ndarray


class _PaddedLists(NamedTuple):
    """Interaction lists padded to a common length for batched matrix multiplication."""

    ids: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    positives: np.ndarray

    def sums(self) -> _Sums:
        outer = (self.vectors * self.weights[..., None]).mT @ self.vectors
        linear = (self.targets[:, None, :] @ self.vectors)[:, 0]
        return _Sums(self.ids, outer, linear, self.targets.sum(axis=1), self.positives)


def solve_lists(
    rows: ArrowRows, fixed: Vectors, objective: Objective
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, features, loss, penalty)`` for rows with complete interaction lists."""
    gram_eigen = np.linalg.eigh(objective.gram)
    solutions = []
    for padded in _iter_padded_lists(rows, fixed, objective):
        _, length, rank = padded.vectors.shape
        solution = (
            _solve_woodbury(padded, gram_eigen, objective)
            if 3 * length < 2 * rank
            else None
        )
        solutions.append(solution or _solve(padded.sums(), objective))
    yield _to_record_batch(*map(np.concatenate, zip(*solutions)))


def sum_lists(
    rows: ArrowRows, fixed: Vectors, objective: Objective
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, sums)`` for rows with partial interaction lists."""
    for sums in map(_PaddedLists.sums, _iter_padded_lists(rows, fixed, objective)):
        flat = np.hstack([part.reshape(len(sums.ids), -1) for part in sums[1:]])
        yield pa.record_batch({"id": sums.ids, "sums": from_matrix(flat)})


def solve_sums(rows: ArrowRows, objective: Objective) -> pa.RecordBatch:
    """Return ``(id, features, loss, penalty)`` from the summed output of :func:`sum_lists`."""
    rank = len(objective.gram)
    flat = to_matrix(rows["sums"])
    outer = flat[:, : rank * rank].reshape(-1, rank, rank)
    linear = flat[:, rank * rank : -2]
    sums = _Sums(rows["id"].to_numpy(), outer, linear, flat[:, -2], flat[:, -1])
    return _to_record_batch(*_solve(sums, objective))


def totals_width(rank: int) -> int:
    """Return the width of a totals row: the upper triangle of ``A``, ``b``, positives and loss."""
    return rank * (rank + 1) // 2 + rank + 2


def add_item_totals(
    totals: np.ndarray,
    batches: Iterator[ArrowRows],
    item_ids: np.ndarray,
    items: Vectors | None,
    objective: Objective,
) -> None:
    """Accumulate the users' contributions to the item normal equations in ``totals``.

    Each row must hold a user's complete interaction list, and ``item_ids`` must be sorted.
    User factors are solved against ``items``, and their loss is added to the first totals row.
    If ``items`` is None, they are read from the ``features`` column instead.
    """
    rank = len(objective.gram)
    upper_idx = np.ravel_multi_index(np.triu_indices(rank), (rank, rank))
    gram = np.zeros((rank, rank))
    for rows in (
        rows for batch in batches for rows in iter_slices(batch, "neighbour_ids")
    ):
        if items is None:
            users = sorted_vectors(rows)
        else:
            (solution,) = solve_lists(rows, items, objective)
            users = sorted_vectors(solution)
            totals[0, -1] += solution["loss"].to_numpy().sum()
        gram += users.matrix.T @ users.matrix
        for sums in map(
            _PaddedLists.sums,
            _iter_padded_lists(_transpose_to_items(rows, item_ids), users, objective),
        ):
            outer = sums.outer.reshape(len(sums.ids), -1).take(upper_idx, axis=1)
            totals[sums.ids, :-1] += np.hstack(
                [outer, sums.linear, sums.positives[:, None]]
            )
    totals[:, : len(upper_idx)] += gram.take(upper_idx)


def solve_item_totals(
    totals: np.ndarray, first: int, item_ids: np.ndarray, objective: Objective
) -> pa.RecordBatch:
    """Return ``(id, features, loss, penalty)`` for a slice of the totals, with the users' loss."""
    rank = len(objective.gram)
    ids = item_ids[first : first + len(totals)]
    row, column = np.triu_indices(rank)
    outer = np.empty((len(ids), rank, rank))
    outer[:, row, column] = outer[:, column, row] = totals[:, : len(row)]
    sums = _Sums(
        ids, outer, totals[:, len(row) : -2], np.zeros(len(ids)), totals[:, -2]
    )
    # The totals already include the users' Gram matrix.
    solution = _solve(sums, objective._replace(gram=np.zeros((rank, rank))))
    return _to_record_batch(*solution._replace(loss=totals[:, -1]))


def _transpose_to_items(rows: ArrowRows, item_ids: np.ndarray) -> pa.RecordBatch:
    """Transpose per-user lists to per-item lists, with ``id`` as an index into ``item_ids``."""
    item_idx = np.searchsorted(item_ids, list_values(rows["neighbour_ids"]))
    order = stable_argsort(item_idx, len(item_ids))
    lengths = np.bincount(item_idx)
    columns = {name: list_values(rows[name]) for name in CELL_VALUES}
    columns["neighbour_ids"] = np.repeat(
        rows["id"].to_numpy(), list_lengths(rows["neighbour_ids"])
    )
    nonempty = np.flatnonzero(lengths)
    lists = {
        name: to_lists(lengths[nonempty], values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"id": nonempty, **lists})


def _iter_padded_lists(
    rows: ArrowRows, fixed: Vectors, objective: Objective
) -> Iterator[_PaddedLists]:
    ids = rows["id"].to_numpy()
    lengths = list_lengths(rows["neighbour_ids"])
    starts = lengths_to_offsets(lengths)[:-1]
    neighbour_idx = np.searchsorted(fixed.ids, list_values(rows["neighbour_ids"]))
    positives = list_values(rows["positives"])
    weights = objective.alpha * list_values(rows["magnitude"])
    targets = positives + objective.alpha * list_values(rows["reward"])
    total_positives = np.add.reduceat(positives, starts)
    for bucket in _bucket_by_length(lengths, len(objective.gram)):
        positions = np.arange(lengths[bucket[-1]])
        is_valid = positions < lengths[bucket, None]
        flat_idx = starts[bucket, None] + positions * is_valid
        vectors = fixed.matrix.take(neighbour_idx[flat_idx], axis=0)
        values = weights[flat_idx] * is_valid, targets[flat_idx] * is_valid
        yield _PaddedLists(ids[bucket], vectors, *values, total_positives[bucket])


def _bucket_by_length(lengths: np.ndarray, rank: int) -> Iterator[np.ndarray]:
    order = np.argsort(lengths)
    sorted_lengths, start = lengths[order], 0
    while start < len(order):
        max_length = sorted_lengths[start] * 5 // 4 + 1
        max_rows = max(1, _MAX_BATCH_VALUES // (max(max_length, rank) * rank))
        stop = min(
            start + max_rows, np.searchsorted(sorted_lengths, max_length, side="right")
        )
        yield order[start:stop]
        start = stop


def _solve(sums: _Sums, objective: Objective) -> _Solution:
    diag_idx = np.arange(len(objective.gram))
    systems = sums.outer + objective.gram
    # With no positives, b and x are zero for any penalty; clamping to 1 keeps A invertible.
    systems[:, diag_idx, diag_idx] += (
        objective.reg_param * np.maximum(sums.positives, 1)[:, None]
    )
    try:
        factors = np.linalg.solve(systems, sums.linear[..., None])[..., 0]
    except np.linalg.LinAlgError:
        # An extreme weight rounded away the regularization; use the minimum-norm solution.
        factors = (np.linalg.pinv(systems, hermitian=True) @ sums.linear[..., None])[
            ..., 0
        ]
    loss = sums.targets - np.vecdot(sums.linear, factors)
    return _Solution(sums.ids, factors, loss, objective.reg_param * sums.positives)


def _solve_woodbury(
    padded: _PaddedLists,
    gram_eigen: tuple[np.ndarray, np.ndarray],
    objective: Objective,
) -> _Solution | None:
    """Solve using the Woodbury identity, or return None if the system is ill-conditioned.

    In the Gram matrix's eigenbasis, ``A`` is a diagonal ``D`` plus ``Y' W Y``, where ``Y`` holds
    the neighbours' factors. Then ``x = D^-1 Y' z`` with ``(I + W Y D^-1 Y') z = targets``.
    """
    eigenvalues, basis = gram_eigen
    diagonal = (
        np.abs(eigenvalues)
        + objective.reg_param * np.maximum(padded.positives, 1)[:, None]
    )
    rotated = (padded.vectors.reshape(-1, len(basis)) @ basis).reshape(
        padded.vectors.shape
    )
    scaled = rotated / diagonal[:, None, :]
    products = scaled @ rotated.mT
    systems = padded.weights[..., None] * products + np.eye(products.shape[1])
    if max(np.abs(systems).max(), diagonal.max() / diagonal.min()) > _MAX_CONDITION:
        return None
    dual_coefs = np.linalg.solve(systems, padded.targets[..., None]).mT
    loss = np.vecdot(padded.targets, 1 - (dual_coefs @ products)[:, 0])
    factors = (dual_coefs @ scaled)[:, 0] @ basis.T
    return _Solution(padded.ids, factors, loss, objective.reg_param * padded.positives)


def _to_record_batch(
    ids: np.ndarray, vectors: np.ndarray, loss: np.ndarray, penalty_rate: np.ndarray
) -> pa.RecordBatch:
    if not (is_finite := np.isfinite(vectors).all(axis=1)).all():
        raise FloatingPointError(f"the vector of id {ids[~is_finite][0]} is not finite")
    penalty = penalty_rate * np.vecdot(vectors, vectors)
    return pa.record_batch(
        {"id": ids, "features": from_matrix(vectors), "loss": loss, "penalty": penalty}
    )
