"""Tests that ALS training minimises the same loss as a dense, row-by-row reference solver."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tacitrec.jobs import training as training_jobs
from tacitrec.jobs.settings import MUSIC_MODEL, VIDEO_MODEL
from tacitrec.operators import als, least_squares
from tacitrec.operators.least_squares import AlsSettings, FeedbackMatrix
from tacitrec.plans import artists_sql, preparation_sql, streams, training
from tacitrec.runtime.limits import TASK_ROWS
from tests import brute_force, support
from tests.conftest import TINY_LIMITS
from tests.support import (
    INTERACTIONS_SCHEMA,
    Stopped,
    factors,
    fetch_rows,
    create_df,
    stopping,
    collect_vectors,
)

SETTINGS = AlsSettings(rank=3, iterations=2, reg_param=0.1, alpha=2.0)

VIEW_STRENGTHS = f"""
    SELECT user_id, video_id, sum(view_count) FROM ({preparation_sql.IDENTIFIED_REPORTS})
    WHERE view_count > 0 GROUP BY ALL
"""


def edge_case_rows():
    """Build rows with hot user and item keys, duplicates, and IDs without positive feedback."""
    rng = np.random.default_rng(1)
    rows = rng.integers([0, 0, -1], [25, 30, 6], size=(150, 3)).tolist()
    rows += [[0, item, 1] for item in range(30)] + [[user, 0, 2] for user in range(25)]
    return [*rows, *[[1, 1, 0.5]] * 110, [90, 3, -2], [90, 4, 0], [3, 91, -1]]


def flatten_vectors(df):
    vectors = defaultdict(lambda: np.full(10, np.nan))
    for key, dimension, value in df.collect():
        vectors[key][dimension - 1] = value
    return vectors


def load_saved_vectors(data_dir, table):
    return {
        key: np.array(vector) for key, vector in fetch_rows(data_dir, f"FROM {table}")
    }


def test_iterations_match_dense_solver(spark, any_limits):
    rows = edge_case_rows()
    init_vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(20, 3)), start=-2)
    )
    matrix = FeedbackMatrix.of(create_df(spark, INTERACTIONS_SCHEMA, rows))

    users = least_squares.warm_start(
        matrix, factors(spark, init_vectors), SETTINGS.rank
    )
    steps = least_squares.iterate(matrix, users, SETTINGS)

    expected = brute_force.iterations(rows, init_vectors, SETTINGS)
    for step, (user_vectors, item_vectors, loss) in zip(steps, expected, strict=True):
        brute_force.assert_close(collect_vectors(step.model.users), user_vectors)
        brute_force.assert_close(collect_vectors(step.model.items), item_vectors)
        assert step.loss == pytest.approx(loss, rel=1e-10)


@pytest.mark.parametrize("reg_param", [1.0, 1e-4])
def test_ids_with_fewer_interactions_than_rank_match_dense_solver(spark, reg_param):
    rows = edge_case_rows()
    settings = AlsSettings(24, 1, reg_param, alpha=40.0)
    init_vectors = dict(enumerate(np.random.default_rng(2).normal(size=(25, 24))))
    matrix = FeedbackMatrix.of(create_df(spark, INTERACTIONS_SCHEMA, rows))

    users = least_squares.warm_start(
        matrix, factors(spark, init_vectors), settings.rank
    )
    (step,) = least_squares.iterate(matrix, users, settings)

    ((user_vectors, _, loss),) = brute_force.iterations(rows, init_vectors, settings)
    brute_force.assert_close(collect_vectors(step.model.users), user_vectors)
    assert step.loss == pytest.approx(loss, rel=1e-9)


def test_seeded_fit_is_deterministic_across_limits_and_partitioning(spark):
    rows = [(2**40 + user, item, strength) for user, item, strength in edge_case_rows()]
    interactions_df = create_df(
        spark, INTERACTIONS_SCHEMA, [*rows, (None, 1, 1), (1, 77, None)]
    )
    models, block_counts = [], set()

    for limits in {}, {TASK_ROWS.setting: 3000}, TINY_LIMITS:
        with support.settings(spark, limits):
            matrix = FeedbackMatrix.of(interactions_df.repartition(2 + len(models)))
            model = als.fit_matrix(matrix, SETTINGS)
        models.append((collect_vectors(model.users), collect_vectors(model.items)))
        block_counts.add(matrix.by_user.blocks)

    (users, items), *other_models = models
    assert len(block_counts) == 3 and items.keys() == {item for _, item, _ in rows}
    brute_force.assert_close(
        users, brute_force.solve_side(rows, items, SETTINGS), tolerance=1e-4
    )
    for other_users, other_items in other_models:
        brute_force.assert_close(other_users, users, tolerance=1e-6)
        brute_force.assert_close(other_items, items, tolerance=1e-6)


def test_spark_estimator_matches_dense_solver(spark):
    rows = edge_case_rows()
    model = als.fit_with_spark_estimator(
        create_df(spark, INTERACTIONS_SCHEMA, rows), SETTINGS, blocks=2
    )
    expected = brute_force.solve_side(rows, collect_vectors(model.items), SETTINGS)
    brute_force.assert_close(collect_vectors(model.users), expected, tolerance=1e-4)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, 10, -1)], [(1, 10, 2), (2, 10, 0), (1, 11, -1)]],
    ids=["none", "silent", "few"],
)
def test_fit_handles_fewer_ids_than_rank(spark, rows):
    model = als.fit(
        create_df(spark, INTERACTIONS_SCHEMA, rows), AlsSettings(rank=8, iterations=1)
    )
    assert {
        user: bool(x.any()) for user, x in collect_vectors(model.users).items()
    } == {user: (user, 10, 2) in rows for user, _, _ in rows}


def test_fit_handles_extreme_strengths(spark):
    rows = [*edge_case_rows(), [2, 2, 1e25], [4, 5, -1e25], [6, 7, 3e38]]
    model = als.fit(create_df(spark, INTERACTIONS_SCHEMA, rows), SETTINGS)
    assert np.isfinite(list(collect_vectors(model.users).values())).all()


@pytest.mark.parametrize("strength", [1e300, float("-inf"), float("nan")])
def test_fit_rejects_strength_outside_float32_range(spark, strength):
    with pytest.raises(ValueError, match="'user_id': 2, 'item_id': 7"):
        als.fit(
            create_df(spark, INTERACTIONS_SCHEMA, [(1, 1, 1), (2, 7, strength)]),
            SETTINGS,
        )


def test_settings_reject_zero_reg_param():
    with pytest.raises(ValueError, match="must be positive"):
        AlsSettings(reg_param=0)


@pytest.mark.parametrize(
    ("query", "sql", "settings"),
    [
        (training.fit_view_factors, VIEW_STRENGTHS, VIDEO_MODEL),
        (
            training.fit_artist_factors,
            f"SELECT user_id, artist_id, play_count FROM ({artists_sql.RESOLVED_PLAYS})",
            MUSIC_MODEL,
        ),
    ],
    ids=["videos", "artists"],
)
def test_fit_loss_is_comparable_to_reference_fit(
    spark, sample_data, query, sql, settings
):
    rows = fetch_rows(sample_data, sql)
    factor_rows = query(spark, sample_data).collect()
    users = {
        row.id: np.array(row.features) for row in factor_rows if row.side == "user"
    }
    items = {
        row.id: np.array(row.features) for row in factor_rows if row.side != "user"
    }

    init_vectors = dict(
        zip(sorted(users), np.random.default_rng(0).normal(0, 0.3, (len(users), 10)))
    )
    *_, (_, _, reference_loss) = brute_force.iterations(rows, init_vectors, settings)

    brute_force.assert_close(
        users, brute_force.solve_side(rows, items, settings), tolerance=1e-3
    )
    assert brute_force.loss(rows, users, items, settings) <= 1.05 * reference_loss


def test_warm_start_matches_dense_solver(spark, odd_data):
    rows = fetch_rows(odd_data, VIEW_STRENGTHS)
    init_vectors = load_saved_vectors(odd_data, "user_factors")
    *_, (users, videos, _) = brute_force.iterations(rows, init_vectors, VIDEO_MODEL)

    result_df = training.als_warm_start(spark, odd_data)

    for side, expected in {"user": users, "video": videos}.items():
        brute_force.assert_close(
            flatten_vectors(result_df[result_df.side == side].drop("side")), expected
        )


def test_loss_curve_stops_at_convergence(spark, odd_data):
    rows = fetch_rows(odd_data, VIEW_STRENGTHS)
    init_vectors = load_saved_vectors(odd_data, "user_factors")
    settings = AlsSettings(rank=10, iterations=20, reg_param=0.01, alpha=40.0)
    losses = [
        loss for _, _, loss in brute_force.iterations(rows, init_vectors, settings)
    ]
    converged = (
        n for n, (prev, curr) in enumerate(pairwise(losses), 2) if curr >= 0.995 * prev
    )

    curve = dict(training.als_loss_curve(spark, odd_data).collect())

    assert curve == pytest.approx(
        dict(enumerate(losses[: next(converged, 20)], start=1)), rel=1e-6
    )


@pytest.mark.parametrize(
    ("query", "only_new"),
    [(training.fold_in_new_users, True), (streams.stream_user_vectors, False)],
)
def test_fold_in_matches_dense_solver(spark, odd_data, any_limits, query, only_new):
    videos = load_saved_vectors(odd_data, "video_factors")
    skipped = load_saved_vectors(odd_data, "user_factors") if only_new else {}
    rows = [row for row in fetch_rows(odd_data, VIEW_STRENGTHS) if row[1] in videos]

    expected = brute_force.solve_side(
        [r for r in rows if r[0] not in skipped], videos, VIDEO_MODEL
    )

    brute_force.assert_close(flatten_vectors(query(spark, odd_data)), expected)


def test_interrupted_retraining_resumes_from_last_checkpoint(spark, tmp_path):
    rows = edge_case_rows()
    settings = AlsSettings(rank=3, iterations=4)
    init_vectors = dict(enumerate(np.random.default_rng(2).normal(size=(20, 3))))
    interactions_df = create_df(spark, INTERACTIONS_SCHEMA, rows)
    output = str(tmp_path)
    with stopping(
        training_jobs, "publish", lambda _, path: path.endswith("iterations/3")
    ):
        with pytest.raises(Stopped):
            training_jobs.retrain(
                interactions_df, factors(spark, init_vectors), output, settings=settings
            )

    # Pass no initial vectors, so the result is only correct if training resumes from a checkpoint.
    model = training_jobs.retrain(
        interactions_df, factors(spark, {}), output, settings=settings
    )

    *_, (users, items, _) = brute_force.iterations(rows, init_vectors, settings)
    brute_force.assert_close(collect_vectors(model.users), users)
    brute_force.assert_close(collect_vectors(model.items), items)
    with pytest.raises(ValueError, match="other parameters"):
        training_jobs.retrain(
            interactions_df, factors(spark, init_vectors), output, settings=SETTINGS
        )
