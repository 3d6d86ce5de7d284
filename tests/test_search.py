"""Tests that pruned top-k search matches brute-force scoring of all pairs."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacitrec.kernels import search
from tacitrec.kernels.search import Candidates, Precision, best_matches
from tacitrec.kernels.vectors import Vectors
from tacitrec.operators.recommend import recommend
from tacitrec.operators.search import find_top_matches
from tests import brute_force
from tests.support import factors, fetch_rows, create_df, model, collect_sorted_rows


def edge_case_vectors(rng, count, rank):
    """Generate random vectors with widely varying norms, including zeros and duplicates."""
    matrix = rng.normal(size=(count, rank)) * rng.lognormal(size=(count, 1))
    if rng.random() < 0.3:
        matrix = np.rint(matrix)
    matrix[rng.random(count) < 0.3] = matrix[0]
    matrix[rng.random(count) < 0.1] = 0
    return matrix


def search_block(queries, how_many, excluded, block, precision):
    query_table = pa.table(
        {
            "query_id": np.arange(len(queries)),
            "features": queries.tolist(),
            "how_many": how_many,
            "floor": np.full(len(queries), -np.inf),
            "excluded": pa.array(excluded, pa.list_(pa.int64())),
        }
    )
    batches = best_matches(query_table, Candidates(block), precision)
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


@settings(deadline=None, max_examples=60, database=None)
@given(seed=st.integers(0, 2**32), count=st.integers(1, 900), rank=st.integers(1, 5))
def test_single_block_search_matches_brute_force(seed, count, rank):
    rng = np.random.default_rng(seed)
    block = Vectors(np.arange(count) * 3 - 50, edge_case_vectors(rng, count, rank))
    queries = edge_case_vectors(rng, 12, rank)
    k_per_query = rng.choice([-1, 0, 1, 5, 5, 5, 200], len(queries))
    exclusion_rates = rng.choice([0, 0.02, 0.99, 1], len(queries))
    excluded = [
        block.ids[rng.random(count) < rate].tolist() for rate in exclusion_rates
    ]

    candidates = dict(zip(block.ids.tolist(), block.matrix))
    assert search_block(queries, k_per_query, excluded, block, Precision()) == [
        (i, *match)
        for i, query in enumerate(queries)
        for match in brute_force.top_k(
            query, candidates, k_per_query[i], set(excluded[i])
        )
    ]


def test_approximate_search_scores_fewer_pairs(sample_data, monkeypatch):
    users = fetch_rows(sample_data, "FROM user_factors")
    videos = fetch_rows(sample_data, "FROM video_factors ORDER BY video_id")
    queries = np.array([vector for _, vector in users])
    block = Vectors(*map(np.array, zip(*videos)))
    scored = Counter()
    monkeypatch.setattr(
        search, "_bar", lambda scores, *_: scored.update({alignment: scores.size})
    )

    for alignment in 1, 0.85:
        precision = Precision(alignment=alignment)
        search_block(queries, [10] * len(users), [[]] * len(users), block, precision)

    assert scored[0.85] < 0.6 * scored[1] < 0.2 * len(users) * len(videos)


def test_approximate_results_are_independent_of_other_queries(spark, any_limits):
    def approx_top_k(query):
        for scanned in 32, 64, 128:
            matches = brute_force.top_k(
                query, {key: items[key] for key in ids_by_norm[:scanned]}, 3
            )
            bound = np.linalg.norm(query) * np.linalg.norm(items[ids_by_norm[scanned]])
            if 0.3 * bound < matches[2][2]:
                return matches
        return brute_force.top_k(query, items, 3)

    rng = np.random.default_rng(3)
    items = dict(enumerate(rng.normal(size=(200, 15))))
    items |= dict.fromkeys(range(200, 220), 1.5 * items[0])
    users = dict(enumerate([*rng.normal(size=(40, 15)), np.zeros(15)]))
    ids_by_norm = sorted(items, key=lambda key: -np.linalg.norm(items[key]))

    recs = collect_sorted_rows(recommend(model(spark, users, items), 3, alignment=0.3))

    assert recs == [
        (user, *match) for user in users for match in approx_top_k(users[user])
    ]
    assert recs != [
        (user, *m) for user in users for m in brute_force.top_k(users[user], items, 3)
    ]


def test_dataframe_search_matches_brute_force(spark, any_limits):
    rng = np.random.default_rng(5)
    candidates = dict(enumerate(edge_case_vectors(rng, 90, 3), start=2**40))
    queries = dict(enumerate(edge_case_vectors(rng, 60, 3).tolist()))
    k_per_query = {query: [1, 4, 4, 30, 200][query % 5] for query in queries}
    excluded = {
        query: set(list(candidates)[query % 3 :: 1 + query % 7]) for query in queries
    }

    matches_df = find_top_matches(
        create_df(
            spark,
            "query_id bigint, features array<double>, how_many int",
            [(query, vector, k_per_query[query]) for query, vector in queries.items()],
        ),
        factors(spark, candidates),
        excluded=create_df(
            spark,
            "query_id bigint, id bigint",
            [
                (query, key)
                for query, keys in excluded.items()
                for key in [*keys, *keys, -1]
            ],
        ),
    )

    assert collect_sorted_rows(matches_df) == [
        (query, *match)
        for query, vector in queries.items()
        for match in brute_force.top_k(
            vector, candidates, k_per_query[query], excluded[query]
        )
    ]


def test_broadcast_raises_above_size_limit(spark, tiny_limits):
    with pytest.raises(ValueError, match="too many to broadcast"):
        factors(spark, {key: [1.0, 2.0] for key in range(31)}).broadcast()
