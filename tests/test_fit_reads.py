"""ALS training reuses computed counts and factors to avoid redundant scans."""

import pytest

from tacitrec.operators import als, least_squares
from tacitrec.operators.least_squares import AlsSettings, FeedbackMatrix
from tacitrec.runtime.scratch import materialize
from tests.support import (
    INTERACTIONS_SCHEMA,
    create_df,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
)

USERS, ITEMS = 120, 12
ROWS = [
    (user, item, 1 + (user + item) % 3)
    for user in range(USERS)
    for item in range(ITEMS)
]


@pytest.fixture(scope="module")
def stored(spark):
    return materialize(create_df(spark, INTERACTIONS_SCHEMA, ROWS))


def test_lists_item_ids_without_rescanning_feedback(spark, stored):
    by_item = FeedbackMatrix.of(stored).by_item
    assert count_scanned_rows(spark, by_item.ids) <= USERS + ITEMS
    assert by_item.ids().tolist() == list(range(ITEMS))


def test_detects_hot_items_without_recounting_feedback(spark, stored):
    matrices = []
    with settings(spark, {"spark.tacitrec.listLength": USERS - 1}):
        scanned_rows = count_scanned_rows(
            spark, lambda: matrices.append(FeedbackMatrix.of(stored))
        )
    assert matrices[0].by_item.any_split
    assert scanned_rows < 3 * len(ROWS)


@pytest.mark.parametrize("iterations", [1, 3])
def test_only_final_item_factors_are_materialized_and_read_back(
    spark, stored, iterations
):
    matrix = FeedbackMatrix.of(stored)
    als_settings = AlsSettings(iterations=iterations)
    assert (matrix.by_user.rows.count(), len(matrix.by_item.ids())) == (USERS, ITEMS)

    with settings(spark, {"spark.tacitrec.driverValues": ITEMS * als_settings.rank}):
        scanned_rows = count_scanned_rows(
            spark, lambda: als.fit_matrix(matrix, als_settings)
        )

    assert scanned_rows == (iterations + 1) * USERS + 2 * ITEMS


@pytest.mark.parametrize(
    ("list_length", "listed"), [(100, [7, 7, 7, 7, 8]), (3, [7, 8])]
)
def test_counts_exclude_incomplete_rows_and_reflect_merged_duplicates(
    spark, list_length, listed
):
    incomplete_rows = [(None, 9, 1), (3, None, 1), (4, 10, None)]
    rows = [
        *[(1, 7, least_squares.MAX_STRENGTH)] * 4,
        (1, 8, 0),
        (2, 7, -1),
        *incomplete_rows,
    ]

    with settings(spark, {"spark.tacitrec.listLength": list_length}):
        matrix = FeedbackMatrix.of(create_df(spark, INTERACTIONS_SCHEMA, rows))

    assert (matrix.rows, matrix.by_user.size, matrix.by_item.ids().tolist()) == (
        6,
        2,
        [7, 8],
    )
    assert not (matrix.by_user.any_split or matrix.by_item.any_split)
    adjacency_df = matrix.by_user.rows.selectExpr("id", "sort_array(neighbour_ids)")
    assert collect_sorted_rows(adjacency_df) == [(1, listed), (2, [7])]


def test_empty_feedback_has_no_ids(spark):
    matrix = FeedbackMatrix.of(create_df(spark, INTERACTIONS_SCHEMA, []))
    assert (matrix.rows, matrix.by_user.size, len(matrix.by_item.ids())) == (0, 0, 0)
