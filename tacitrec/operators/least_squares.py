"""Implicit-feedback ALS in double precision, exposed one iteration at a time.

Unlike Spark's own estimator, it supports 64-bit ids, splits skewed ids across tasks, can warm-start
from any factors, can solve one side alone, and reports the loss.

Factors are collected to the driver only if they are small. With many users and few items, user
factors are never shuffled: the task that solves them also adds them to the item normal equations.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tacitrec.functions.lists import empty_if_null
from tacitrec.functions.randomness import uniform
from tacitrec.kernels.least_squares import (
    CELL_VALUES,
    Objective,
    add_item_totals,
    solve_item_totals,
    solve_lists,
    solve_sums,
    sum_lists,
    totals_width,
)
from tacitrec.kernels.vectors import Vectors, sorted_vectors
from tacitrec.operators.blocks import Kernel, map_routed, map_with_broadcast
from tacitrec.operators.factors import (
    FactorModel,
    Factors,
    fits_on_driver,
    with_unit_length,
)
from tacitrec.operators.interactions import PAIR_KEY, has
from tacitrec.operators.joins import join_skewed, never_broadcast
from tacitrec.operators.neighbours import Degrees, NeighbourLists
from tacitrec.operators.totals import aggregate_matrix, totals_fit_in_memory
from tacitrec.runtime.limits import LIST_LENGTH, TASK_ROWS
from tacitrec.runtime.parallel import run_concurrently, task_count
from tacitrec.runtime.scratch import materialize, prompt_shuffle_cleanup, scratch_scope

log = logging.getLogger(__name__)

# The float32 maximum, since models are stored in single precision.
MAX_STRENGTH = 3.4e38

# Minimum block size as a fraction of TASK_ROWS. Smaller blocks aren't worth the task overhead.
_MIN_BLOCK_SHARE = 0.05
# Blocks are solved in slices, so they can exceed TASK_ROWS, which reduces vector replication.
_MAX_BLOCK_SHARE = 4
_SOLUTION_SCHEMA = "id bigint, features array<double>, loss double, penalty double"


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for implicit ALS.

    An interaction has preference 1 if its strength is positive, else 0, and confidence
    ``1 + alpha * abs(strength)``. Unobserved pairs have preference 0 and confidence 1.

    Attributes:
        rank: The number of latent factors.
        iterations: The number of iterations. Each solves all items, then all users.
        reg_param: The L2 penalty on a vector, scaled by its number of positive interactions.
        alpha: The rate at which confidence grows with strength.
    """

    rank: int = 10
    iterations: int = 5
    reg_param: float = 0.01
    alpha: float = 1.0

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.reg_param) <= 0 or self.alpha < 0:
            raise ValueError(
                f"alpha must not be negative, and the rest must be positive: {self}"
            )


class FeedbackMatrix(NamedTuple):
    """The user-item matrix as adjacency lists by user and by item, each materialized lazily."""

    by_user: NeighbourLists
    by_item: NeighbourLists
    rows: int
    spark: SparkSession

    @classmethod
    def of(cls, interactions: DataFrame) -> FeedbackMatrix:
        """Build the matrix from ``interactions``. It can be reused with any hyperparameters.

        The input is scanned once for counts, and once for each side whose lists a fit needs.

        Raises:
            ValueError: If a strength is NaN or beyond ``MAX_STRENGTH``. The message shows the row.
        """
        lists, row_count = _build_neighbour_lists(interactions, PAIR_KEY)
        return cls(*lists, row_count, interactions.sparkSession)


class Iteration(NamedTuple):
    """The model after an iteration, and its full-matrix loss including both L2 penalties."""

    model: FactorModel
    loss: float


def validate_strengths(interactions: DataFrame) -> None:
    """Raise a ``ValueError`` that shows a row whose strength is beyond ``MAX_STRENGTH`` or NaN."""
    if row := interactions.filter(_is_invalid_strength()).first():
        raise ValueError(f"no model can be fitted to the strength of {row.asDict()}")


def block_count(spark: SparkSession, rows: int) -> int:
    """Return the number of blocks, one per task, for a matrix with the given row count."""
    task_rows = TASK_ROWS.of(spark)
    max_blocks = math.ceil(max(rows, 1) / (_MIN_BLOCK_SHARE * task_rows))
    return min(task_count(spark, rows, _MAX_BLOCK_SHARE * task_rows), max_blocks)


def random_start(matrix: FeedbackMatrix, rank: int, seed: int) -> Factors:
    """Initialize every user in the matrix with a random unit vector."""
    return Factors(
        _with_random_vectors(_user_ids(matrix), rank, seed), rank, matrix.by_user.size
    )


def warm_start(matrix: FeedbackMatrix, initial: Factors, rank: int) -> Factors:
    """Initialize every user in the matrix from ``initial``, using zeros for missing users."""
    if initial.rank not in (0, rank):
        raise ValueError(
            f"vectors of rank {initial.rank} can't start a model of rank {rank}"
        )
    features = F.coalesce(
        F.col("features").cast("array<double>"), F.array_repeat(F.lit(0.0), rank)
    )
    table = _user_ids(matrix).join(never_broadcast(initial.table), "id", "left")
    return Factors(table.withColumn("features", features), rank, matrix.by_user.size)


def iterate(
    matrix: FeedbackMatrix, users: Factors, settings: AlsSettings
) -> Iterator[Iteration]:
    """Lazily run ALS from the initial ``users`` factors, yielding each iteration's result."""
    next_item_step = None
    for iteration in range(1, settings.iterations + 1):
        items, penalty = next_item_step or _item_step(matrix, users, settings)
        if _can_solve_users_in_place(matrix, settings.rank):
            *next_item_step, loss = _sweep(matrix, matrix.by_user.rows, settings, items)
            users = _solve_factors(matrix.by_user, items, settings)
        else:
            users, loss = _half_step(matrix.by_user, items, settings, "loss")
        log.info("iteration %d ends with loss %.6g", iteration, loss + penalty)
        yield Iteration(FactorModel(users, items), loss + penalty)


def next_model(
    matrix: FeedbackMatrix, users: Factors, settings: AlsSettings
) -> FactorModel:
    """Run one iteration. The user factors stay lazy until the caller materializes them."""
    items, _ = _item_step(matrix, users, settings)
    return FactorModel(_solve_factors(matrix.by_user, items, settings), items)


def fit_model(matrix: FeedbackMatrix, settings: AlsSettings, seed: int) -> FactorModel:
    """Fit from random factors, leaving the final user factors lazy as in :func:`next_model`."""
    if not _can_solve_users_in_place(matrix, settings.rank):
        run_concurrently(
            matrix.spark, lambda: matrix.by_user.rows, lambda: matrix.by_item.rows
        )
        users = random_start(matrix, settings.rank, seed)
        for result in islice(iterate(matrix, users, settings), settings.iterations - 1):
            users = result.model.users
        return next_model(matrix, users, settings)

    lists = matrix.by_user.rows
    last = settings.iterations - 1
    initial_lists = _with_random_vectors(lists, settings.rank, seed)
    items, penalty, _ = _sweep(matrix, initial_lists, settings, store=last == 0)
    for iteration in range(1, settings.iterations):
        items, next_penalty, loss = _sweep(
            matrix, lists, settings, items, store=iteration == last
        )
        log.info("iteration %d ends with loss %.6g", iteration, loss + penalty)
        penalty = next_penalty
    return FactorModel(_solve_factors(matrix.by_user, items, settings), items)


def loss_curve(
    interactions: DataFrame, start: Factors, settings: AlsSettings, min_gain: float
) -> DataFrame:
    """Return ``(iteration, loss)`` for a fit warm-started from the user factors in ``start``.

    Stops early after the first iteration whose relative improvement in loss is at most
    ``min_gain``.
    """
    spark, losses = interactions.sparkSession, []
    with scratch_scope(spark), prompt_shuffle_cleanup(spark):
        matrix = FeedbackMatrix.of(interactions)
        for _, loss in iterate(
            matrix, warm_start(matrix, start, settings.rank), settings
        ):
            losses.append(loss)
            if len(losses) > 1 and loss >= (1 - min_gain) * losses[-2]:
                break
    curve = {
        "iteration": pa.array(range(1, len(losses) + 1), pa.int32()),
        "loss": losses,
    }
    return spark.createDataFrame(pa.table(curve))


def fold_in(interactions: DataFrame, items: Factors, settings: AlsSettings) -> Factors:
    """Solve the user factors with ``items`` fixed, ignoring interactions with unknown items."""
    matched = join_skewed(interactions, items.named("item_id"), "item_id", "left_semi")
    (by_user,), _ = _build_neighbour_lists(materialize(matched), ["user_id"])
    if items.fits_one_block:
        # The item factors never change, so one broadcast serves this call and all later ones.
        items.broadcast()
    return _solve_factors(by_user, items, settings)


def _solve_factors(
    lists: NeighbourLists, fixed: Factors, settings: AlsSettings
) -> Factors:
    return Factors(
        _solve(lists, fixed, settings).select("id", "features"), fixed.rank, lists.size
    )


def _build_neighbour_lists(
    interactions: DataFrame, keys: Sequence[str]
) -> tuple[list[NeighbourLists], int]:
    """Count the complete rows in one pass, then build adjacency lists for each of the ``keys``."""
    spark = interactions.sparkSession
    rows = interactions.filter(has(*PAIR_KEY, "strength"))
    strength = F.col("strength").cast("double")
    degrees, side_stats = _count_by_id(rows, keys, _is_invalid_strength())
    if any(stats.unusable for stats in side_stats):
        validate_strengths(rows)

    # A pair's rows affect the loss only through the sums of these three values. Pre-aggregating is
    # therefore safe, but worth a shuffle only if a single pair could exceed the list length limit.
    values = (
        F.abs(strength),
        F.greatest(strength, F.lit(0.0)),
        (strength > 0).cast("bigint"),
    )
    cells = rows.select(*PAIR_KEY, *values).toDF(*PAIR_KEY, *CELL_VALUES)
    if any(stats.highest > LIST_LENGTH.of(spark) for stats in side_stats):
        hot_users = [user for stats in side_stats for user in stats.hot_users]
        cells = materialize(_merge_duplicate_pairs(cells, hot_users))
        if hot_users:
            degrees, _ = _count_by_id(cells, keys, F.lit(False))

    row_count = side_stats[0].rows if side_stats else 0
    blocks = block_count(spark, row_count)
    other_key = dict(zip(PAIR_KEY, reversed(PAIR_KEY)))
    builders = [
        partial(
            NeighbourLists,
            cells,
            key,
            other_key[key],
            CELL_VALUES,
            blocks,
            degrees.get(key),
        )
        for key in keys
    ]
    return run_concurrently(spark, *builders), row_count


def _count_by_id(
    rows: DataFrame, keys: Sequence[str], is_invalid: Column
) -> tuple[dict[str, Degrees], list[Row]]:
    """Materialize the row count per id, and collect one summary row for each of the ``keys``.

    Later steps get the ids and hot keys from these counts instead of rescanning ``rows``.
    """
    counts = materialize(
        rows.select(*keys, is_invalid.alias("unusable"))
        .unpivot("unusable", list(keys), "side", "id")
        .groupBy("side", "id")
        .agg(F.count("*").alias("degree"), F.bool_or("unusable").alias("unusable"))
    )
    limit = LIST_LENGTH.of(rows.sparkSession)
    is_hot_user = (F.col("side") == "user_id") & (F.col("degree") > limit)
    summary = counts.groupBy("side").agg(
        F.count("*").alias("ids"),
        F.max("degree").alias("highest"),
        F.sum("degree").alias("rows"),
        F.collect_list(F.when(is_hot_user, F.col("id"))).alias("hot_users"),
        F.bool_or("unusable").alias("unusable"),
    )
    side_stats = summary.collect()
    degrees = {
        side: Degrees(
            counts.filter(F.col("side") == side).select("id", "degree"),
            size,
            max_degree,
        )
        for side, size, max_degree, *_ in side_stats
    }
    return degrees, side_stats


def _merge_duplicate_pairs(cells: DataFrame, hot_users: list[int]) -> DataFrame:
    """Sum duplicate pairs for ``hot_users``. No other pair can exceed the list length limit."""
    is_hot = F.col("user_id").isin(hot_users)
    sums = (
        cells.filter(is_hot).groupBy(*PAIR_KEY).sum(*CELL_VALUES).toDF(*cells.columns)
    )
    return cells.filter(~is_hot).unionByName(sums)


def _is_invalid_strength() -> Column:
    return ~F.col("strength").cast("double").between(-MAX_STRENGTH, MAX_STRENGTH)


def _user_ids(matrix: FeedbackMatrix) -> DataFrame:
    ids = matrix.by_user.rows.select("id")
    return ids.distinct() if matrix.by_user.any_split else ids


def _with_random_vectors(rows: DataFrame, rank: int, seed: int) -> DataFrame:
    dimensions = F.sequence(F.lit(1), F.lit(rank))
    features = F.transform(
        dimensions, lambda dim: uniform("start", seed, "id", dim) - 0.5
    )
    return with_unit_length(rows.withColumn("features", features), rank)


def _can_solve_users_in_place(matrix: FeedbackMatrix, rank: int) -> bool:
    """Check that users are unsplit and too many to collect, and item equations fit in one task."""
    spark = matrix.spark
    users = matrix.by_user
    items = matrix.by_item
    return (
        not (users.any_split or fits_on_driver(spark, users.size, rank))
        and fits_on_driver(spark, items.size, rank)
        and totals_fit_in_memory(spark, (items.size, totals_width(rank)))
    )


def _item_step(
    matrix: FeedbackMatrix, users: Factors, settings: AlsSettings
) -> tuple[Factors, float]:
    """Solve the item factors with ``users`` fixed, and return them with their total penalty."""
    if not _can_solve_users_in_place(matrix, settings.rank):
        return _half_step(matrix.by_item, users, settings, "penalty")
    lists = matrix.by_user.rows.repartition(matrix.by_user.blocks, "id")
    items, penalty, _ = _sweep(
        matrix, lists.join(never_broadcast(users.table), "id"), settings
    )
    return items, penalty


def _sweep(
    matrix: FeedbackMatrix,
    lists: DataFrame,
    settings: AlsSettings,
    items: Factors | None = None,
    *,
    store: bool = True,
) -> tuple[Factors, float, float]:
    """Compute the next item factors, their penalty and the user loss in one pass over user lists.

    Users are solved against ``items`` in the same pass. Without ``items``, ``lists`` must include
    the user vectors. Intermediate sweeps can skip ``store``, as the next one reads only the
    collected vectors.
    """
    rank = settings.rank
    item_ids = matrix.by_item.ids()
    gram, items_bc = (
        (items.gram(), items.broadcast()) if items else (np.zeros((rank, rank)), None)
    )
    objective = Objective(gram, settings.reg_param, settings.alpha)

    def accumulate(totals: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        add_item_totals(
            totals, batches, item_ids, items_bc and Vectors(*items_bc.value), objective
        )

    finalize = partial(solve_item_totals, item_ids=item_ids, objective=objective)
    shape = len(item_ids), totals_width(rank)
    solved = aggregate_matrix(
        lists, accumulate, finalize, _SOLUTION_SCHEMA, shape=shape, cells=matrix.rows
    )
    table = materialize(solved) if store else solved
    rows = table.toArrow()
    next_items = Factors(
        table.select("id", "features"), rank, len(item_ids), sorted_vectors(rows)
    )
    penalty, loss = (
        float(rows[metric].to_numpy().sum()) for metric in ("penalty", "loss")
    )
    return next_items, penalty, loss


def _half_step(
    lists: NeighbourLists, fixed: Factors, settings: AlsSettings, metric: str
) -> tuple[Factors, float]:
    """Solve one side and sum its ``metric``. Broadcasting or materializing truncates the lineage.

    An id's 'loss' covers all its cells and its own 'penalty', so the user losses and item penalties
    sum to the model loss without another pass over the matrix.
    """
    solved = _solve(lists, fixed, settings)
    factors = Factors(solved.select("id", "features"), fixed.rank, lists.size)
    if factors.is_small:
        rows = solved.toArrow()
        collected = Factors(factors.table, fixed.rank, lists.size, sorted_vectors(rows))
        return collected, float(rows[metric].to_numpy().sum())
    stored = materialize(solved)
    return (
        factors.read_from(stored.select("id", "features")),
        stored.agg(F.sum(metric)).first()[0],
    )


def _solve(lists: NeighbourLists, fixed: Factors, settings: AlsSettings) -> DataFrame:
    objective = Objective(fixed.gram(), settings.reg_param, settings.alpha)
    solved = _map_lists(
        lists, False, fixed, partial(solve_lists, objective=objective), _SOLUTION_SCHEMA
    )
    if not lists.any_split:
        return solved

    kernel = partial(sum_lists, objective=objective)
    sums = (
        _map_lists(lists, True, fixed, kernel, "id bigint, sums array<double>")
        .select("id", F.posexplode("sums").alias("place", "value"))
        .groupBy("id", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("id")
        .agg(empty_if_null("value", by="place").alias("sums"))
    )
    solve = partial(solve_sums, objective=objective)
    return solved.unionByName(sums.mapInArrow(partial(map, solve), _SOLUTION_SCHEMA))


def _map_lists(
    lists: NeighbourLists, split: bool, fixed: Factors, kernel: Kernel, schema: str
) -> DataFrame:
    predicate = F.col("split") == split
    if fixed.is_at_hand:
        return map_with_broadcast(lists.rows.filter(predicate), fixed, kernel, schema)
    destinations = (
        lists.destinations()
        .filter(predicate)
        .drop("split")
        .repartition(lists.blocks, "id")
    )
    vectors = destinations.join(never_broadcast(fixed.table), "id")
    return map_routed(
        lists.rows.filter(predicate), vectors, kernel, schema, lists.blocks
    )
