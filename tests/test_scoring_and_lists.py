"""Tests for scoring, error metrics and recommendations on a model small enough to check by hand."""

import math

import numpy as np
import pytest

from tacitrec.operators import catalog, recommend, scoring
from tacitrec.operators.interactions import user_table
from tests import brute_force
from tests.support import (
    INTERACTIONS_SCHEMA,
    PAIRS_SCHEMA,
    create_df,
    model,
    collect_sorted_rows,
)

USERS = {1: [1, 0.5], 2: [0, 1]}
ITEMS = {10: [1, 0], 11: [0.5, 1], 12: [0, 0.5], 13: [-1, 0.5]}


@pytest.fixture
def small_model(spark):
    return model(spark, USERS, ITEMS)


def test_scoring_drops_or_flags_unknown_ids_and_keeps_duplicates(spark, small_model):
    pairs = create_df(spark, PAIRS_SCHEMA, [(1, 13), (1, 13), (99, 10), (1, None)])

    assert (
        collect_sorted_rows(scoring.score(pairs, small_model)) == [(1, 13, -0.75)] * 2
    )
    flagged_rows = scoring.score_with_cold_start(pairs, small_model).collect()
    assert sorted(
        (row.known_user, row.known_item, math.isnan(row.score)) for row in flagged_rows
    ) == [
        (False, True, True),
        (True, False, True),
        (True, True, False),
        (True, True, False),
    ]


@pytest.mark.parametrize("rank", [1, 10, 50, 200])
def test_pair_score_exactly_matches_recommendation_score(spark, rank):
    user_vector, item_vector = np.random.default_rng(rank).normal(size=(2, rank))
    single_pair_model = model(spark, {1: user_vector}, {10: item_vector})

    score = (
        scoring.score(create_df(spark, PAIRS_SCHEMA, [(1, 10)]), single_pair_model)
        .first()
        .score
    )

    assert (
        score
        == recommend.recommend(single_pair_model, 1).first().score
        == brute_force.dot(user_vector, item_vector)
    )


def test_mse_weights_duplicate_pairs_by_frequency(spark, small_model):
    rows = [(1, 10, 2), (1, 10, 3), (2, 11, 2), (2, 11, None), (99, 10, 7)]
    scorer = scoring.VectorScorer(small_model)

    metrics = scoring.compute_mse(create_df(spark, INTERACTIONS_SCHEMA, rows), scorer)

    assert metrics.first().asDict() == pytest.approx(
        {
            "scored_rows": 3,
            "mse": 2.2,
            "rmse": 2.2**0.5,
            "row_mse": 2.0,
            "row_rmse": 2.0**0.5,
        }
    )


def test_seen_items_are_flagged_after_top_k_but_excluded_before_it(spark, small_model):
    history = create_df(spark, PAIRS_SCHEMA, [(1, 10), (1, 10), (1, 13)])
    users = user_table(spark, [1, 99])

    recommendations = recommend.recommend(small_model, 2, users=users)
    unseen = recommend.recommend(small_model, 2, users=users, excluding=history)

    assert collect_sorted_rows(
        recommend.split_seen_and_new(recommendations, history, users)
    ) == [(1, [10], [11]), (99, [], [])]
    assert collect_sorted_rows(unseen) == [(1, 1, 11, 1.0), (1, 2, 12, 0.25)]


def test_top_k_for_single_user_considers_all_model_items(small_model):
    recommendations = recommend.recommend(
        small_model, 2, users=user_table(small_model.spark, [2, 99])
    )
    assert collect_sorted_rows(recommendations) == [(2, 1, 11, 1.0), (2, 2, 12, 0.5)]


def test_scores_are_paginated_per_user(spark, small_model):
    pairs = create_df(spark, PAIRS_SCHEMA, [(1, 13), (1, 12), (1, 10), (1, 10), (1, 9)])

    pages = scoring.group_scores_by_user(
        pairs, scoring.VectorScorer(small_model), page_size=2
    )

    assert collect_sorted_rows(pages) == [
        (1, 1, [10, 12], [1.0, 0.25], [2, 1]),
        (1, 2, [13], [-0.75], [1]),
    ]


def test_title_lists_preserve_line_order_and_duplicates(spark):
    title_rows = [(9, 10, "a"), (2, 10, "b"), (5, 10, "a"), (1, 12, "unused")]
    titles = create_df(
        spark, "title_line bigint, item_id bigint, title string", title_rows
    )

    pairs_with_titles = catalog.with_title_lists(
        create_df(spark, PAIRS_SCHEMA, [(1, 10), (1, 11)]), titles
    )

    assert collect_sorted_rows(pairs_with_titles) == [
        (1, 10, ["b", "a", "a"]),
        (1, 11, []),
    ]
