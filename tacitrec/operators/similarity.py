"""Nearest neighbour search by cosine similarity over a model's user or item factors.

Zero vectors cannot be normalised and are excluded. A vector is never its own neighbour, but an
identical vector with another id can be. Results are ``(id, position, similar_id, cosine)``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.randomness import DEFAULT_SEED, uniform
from tacitrec.kernels.search import Precision
from tacitrec.operators.factors import Factors
from tacitrec.operators.joins import never_broadcast
from tacitrec.operators.search import (
    search_blocks,
    find_top_matches,
    with_score_thresholds,
)
from tacitrec.operators.windows import top_n_per_group
from tacitrec.runtime.parallel import run_concurrently
from tacitrec.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Similarities are compared to this many decimals so that parallel vectors tie.
_SCORE_DECIMALS = 9
# Minimum average cell size, as a multiple of k. Cells also grow with the square root of the number
# of vectors.
_LISTS_PER_CELL = 5


def find_exact_neighbours(factors: Factors, how_many: int) -> DataFrame:
    """Return each vector's exact nearest neighbours, breaking ties by ascending id."""
    unit_vectors = factors.directions().materialized()
    queries = _build_queries(unit_vectors, how_many + 1)
    precision = Precision(decimals=_SCORE_DECIMALS)
    matches = find_top_matches(
        queries, unit_vectors, precision=precision, query_count=unit_vectors.size
    )
    return _drop_self_matches(matches, ["position"], how_many)


def find_approximate_neighbours(
    factors: Factors,
    how_many: int,
    *,
    recall: float = 0.9,
    seed: int = DEFAULT_SEED,
    sample_size: int = 500,
) -> DataFrame:
    """Return each vector's approximate nearest neighbours at roughly the target ``recall``.

    Uses an inverted file (IVF) index: each vector is assigned to the cell of its nearest randomly
    sampled pivot, so cells are small in dense regions. Each query probes only the cells of its
    nearest few pivots. The probe count is calibrated by running an exact search on a sample.

    Args:
        factors: The vectors to search.
        how_many: The number of neighbours per vector.
        recall: The target fraction of true neighbours to retrieve.
        seed: The seed for sampling the pivots and the calibration vectors.
        sample_size: The number of calibration vectors. More give a better recall estimate.
    """
    unit_vectors = factors.directions().materialized()
    k = how_many + 1
    candidates = _cap_duplicate_vectors(unit_vectors, k)
    cell_size = max(_LISTS_PER_CELL * k, math.isqrt(candidates.size // 8))
    pivots = _sample(candidates, math.ceil(candidates.size / cell_size), "pivot", seed)

    def assign_cells() -> DataFrame:
        assignments = (
            _find_nearest_cells(candidates, pivots, 1).drop("probe").toDF("id", "block")
        )
        return materialize(assignments.join(candidates.table, "id"))

    def plan_probes() -> DataFrame:
        sample = _sample(candidates, sample_size, "trial", seed)
        num_probes = _estimate_probe_count(sample, candidates, pivots, k, recall)
        log.info(
            "probing %d of %d cells for a recall of %s", num_probes, pivots.size, recall
        )
        return materialize(_find_nearest_cells(unit_vectors, pivots, num_probes))

    cell_members, probes = run_concurrently(
        unit_vectors.table.sparkSession, assign_cells, plan_probes
    )
    matches = _search_cells(
        _build_queries(unit_vectors, k), probes, cell_members, candidates
    )
    return _drop_self_matches(matches, [F.desc("score"), "id"], how_many)


def _cap_duplicate_vectors(factors: Factors, how_many: int) -> Factors:
    """Keep at most ``how_many`` copies of each vector so that duplicates cannot skew a cell."""
    capped = top_n_per_group(factors.table, ["features"], ["id"], how_many)
    return Factors(capped.select("id", "features"), factors.rank).materialized()


def _estimate_probe_count(
    sample: Factors, candidates: Factors, pivots: Factors, k: int, recall: float
) -> int:
    """Estimate how many of its nearest cells a query must probe to reach the target ``recall``."""
    matches = find_top_matches(_build_queries(sample, k), candidates).filter(
        "id != query_id"
    )
    matches = materialize(matches.join(candidates.table, "id"))
    true_neighbours = Factors(
        matches.select("id", "features").distinct(), candidates.rank
    )
    assignments = (
        _find_nearest_cells(true_neighbours, pivots, 1)
        .drop("probe")
        .toDF("id", "block")
    )
    probe_order = _find_nearest_cells(sample, pivots, pivots.size)
    match_probes = matches.join(assignments, "id").join(
        probe_order, ["query_id", "block"]
    )
    return math.ceil(match_probes.agg(F.percentile("probe", recall)).first()[0] or 1)


def _search_cells(
    queries: DataFrame, probes: DataFrame, cell_members: DataFrame, candidates: Factors
) -> DataFrame:
    """Search each query's nearest cell first to set a score threshold for its other cells."""
    is_first_probe = F.col("probe") == 1
    initial_matches = materialize(
        search_blocks(
            probes.filter(is_first_probe).join(queries, "query_id"), cell_members
        )
    )
    queries = materialize(with_score_thresholds(queries, initial_matches))
    has_k_matches = F.col("floor") > float("-inf")
    other_matches = search_blocks(
        probes.filter(~is_first_probe).join(queries.filter(has_k_matches), "query_id"),
        cell_members,
    )
    # Use exact search for the few queries with under k initial matches, so no result is incomplete.
    fallback_queries = queries.filter(~has_k_matches)
    matches = initial_matches.join(
        fallback_queries, "query_id", "left_anti"
    ).unionByName(other_matches)
    return (
        matches
        if fallback_queries.isEmpty()
        else matches.unionByName(find_top_matches(fallback_queries, candidates))
    )


def _drop_self_matches(
    matches: DataFrame, order: Sequence[Column | str], how_many: int
) -> DataFrame:
    neighbours = matches.filter(F.col("id") != F.col("query_id"))
    top_neighbours = top_n_per_group(neighbours, ["query_id"], order, how_many)
    return top_neighbours.toDF("id", "position", "similar_id", "cosine")


def _build_queries(factors: Factors, how_many: int) -> DataFrame:
    return factors.named("query_id").withColumn("how_many", F.lit(how_many))


def _find_nearest_cells(
    factors: Factors, pivots: Factors, num_probes: int
) -> DataFrame:
    matches = find_top_matches(_build_queries(factors, num_probes), pivots)
    return never_broadcast(matches.drop("score").toDF("query_id", "probe", "block"))


def _sample(factors: Factors, size: int, salt: str, seed: int) -> Factors:
    sampled = factors.table.orderBy(uniform(salt, seed, "id"), "id").limit(size)
    return Factors(sampled, factors.rank, min(size, factors.size)).materialized()
