"""With many users, their factors and baskets stay off the driver and avoid extra data movement."""

from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from tacitrec.operators import als, least_squares, overlap, recommend, scoring
from tacitrec.operators.least_squares import AlsSettings, FeedbackMatrix
from tacitrec.plans import evaluation, related, related_sql, training, whole_jobs
from tacitrec.runtime import scratch
from tests import brute_force, datasets, support
from tests.support import INTERACTIONS_SCHEMA, factors, create_df, collect_vectors

USERS, VIDEOS, ARTISTS = 120, 12, 90
SETTINGS = AlsSettings(rank=10, iterations=3, reg_param=0.1, alpha=2.0)

# Video factors fit within the driver limit at ranks 10 and 50; user and artist factors do not.
LOW_LIMITS = {"spark.tacitrec.driverValues": 600, "spark.tacitrec.taskRows": 5000}


def feedback(num_items):
    """Generate six rows per user, including duplicate pairs and non-positive strengths."""
    samples = (
        np.random.default_rng(4)
        .integers([0, -1], [num_items, 9], size=(6 * USERS, 2))
        .tolist()
    )
    return [(i % USERS, item, strength) for i, (item, strength) in enumerate(samples)]


def lines(template, num_items):
    formatted_lines = [template.format(*row) for row in feedback(num_items)]
    return pa.table({"line_no": range(len(formatted_lines)), "line": formatted_lines})


@pytest.fixture(scope="module")
def crowd_data(tmp_path_factory):
    tables = datasets.edge_case_tables()
    schema = tables["view_log"].schema
    first_day = datetime(2024, 3, 4)
    view_events = [
        dict(zip(schema.names, (i, *row, 60, first_day + timedelta(hours=i))))
        for i, row in enumerate(feedback(VIDEOS))
    ]
    # All of this feedback is synthetic.
    synthetic_tables = {
        "view_log": pa.Table.from_pylist(view_events, schema),
        "view_count_lines": lines("{}\t{}\t{}\t60", VIDEOS),
        "watch_time_lines": lines("{}\t{}\t{}", VIDEOS),
        "clip_count_lines": lines("{},{},{}", VIDEOS),
        "play_count_lines": lines("{} {} {}", ARTISTS),
        "artist_name_lines": lines("{1}\tArtist {1}", ARTISTS),
    }
    return datasets.write(tmp_path_factory.mktemp("crowd"), tables | synthetic_tables)


@pytest.fixture
def collected(spark, monkeypatch):
    """Lower the limits and record the row count of each factor table collected to the driver."""
    df_class, row_counts = type(spark.range(0)), [0]
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        if "features" in table.column_names:
            row_counts.append(len(table))
        return table

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    with support.settings(spark, LOW_LIMITS):
        yield row_counts


@pytest.mark.parametrize("items", [VIDEOS, ARTISTS])
def test_distributed_iterations_match_dense_solver(spark, collected, items):
    rows = [*feedback(items), (2**40, 0, -2)]
    initial_factors = dict(
        enumerate(np.random.default_rng(2).normal(size=(100, 10)), start=-2)
    )
    matrix = FeedbackMatrix.of(create_df(spark, INTERACTIONS_SCHEMA, rows))

    users = least_squares.warm_start(
        matrix, factors(spark, initial_factors), SETTINGS.rank
    )
    steps = least_squares.iterate(matrix, users, SETTINGS)

    expected = brute_force.iterations(rows, initial_factors, SETTINGS)
    for step, (user_vectors, item_vectors, loss) in zip(steps, expected, strict=True):
        brute_force.assert_close(collect_vectors(step.model.users), user_vectors)
        brute_force.assert_close(collect_vectors(step.model.items), item_vectors)
        assert step.loss == pytest.approx(loss, rel=1e-10)
    assert max(collected) <= VIDEOS


def test_same_seed_gives_same_model_regardless_of_driver_limit(spark):
    interactions = create_df(spark, INTERACTIONS_SCHEMA, feedback(VIDEOS))
    default_model = als.fit(interactions, SETTINGS)
    with support.settings(spark, LOW_LIMITS):
        low_limit_model = als.fit(interactions, SETTINGS)
    brute_force.assert_close(
        collect_vectors(low_limit_model.users),
        collect_vectors(default_model.users),
        tolerance=1e-6,
    )
    brute_force.assert_close(
        collect_vectors(low_limit_model.items),
        collect_vectors(default_model.items),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("repeats", [0, 500])
def test_matrix_layout_avoids_full_shuffle_with_hot_key(spark, repeats):
    base_rows = [
        (user, video, 1 + user % 3) for user in range(USERS) for video in range(VIDEOS)
    ]
    rows = [*base_rows, (0, 0, -4), *[(2**40, i % 2, 2) for i in range(repeats)]]
    interactions = create_df(spark, INTERACTIONS_SCHEMA, rows)
    matrices = []
    initial_factors = dict(enumerate(np.random.default_rng(2).normal(size=(USERS, 10))))

    with support.settings(spark, {"spark.tacitrec.listLength": USERS - 1}):
        shuffled_row_count = support.count_shuffled_rows(
            spark, lambda: matrices.append(FeedbackMatrix.of(interactions))
        )
        (matrix,) = matrices
        users = least_squares.warm_start(
            matrix, factors(spark, initial_factors), SETTINGS.rank
        )
        step = next(least_squares.iterate(matrix, users, SETTINGS))

    assert shuffled_row_count < len(base_rows) / 2
    assert matrix.by_item.any_split and not matrix.by_user.any_split
    user_vectors, item_vectors, loss = next(
        iter(brute_force.iterations(rows, initial_factors, SETTINGS))
    )
    brute_force.assert_close(collect_vectors(step.model.users), user_vectors)
    brute_force.assert_close(collect_vectors(step.model.items), item_vectors)
    assert step.loss == pytest.approx(loss, rel=1e-10)


def test_scoring_broadcasts_only_small_factor_table(spark, collected):
    users, videos = (dict.fromkeys(range(size), [1] * 10) for size in (USERS, VIDEOS))
    interactions = create_df(spark, INTERACTIONS_SCHEMA, feedback(VIDEOS))
    scored = scoring.score(interactions, support.model(spark, users, videos))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") == 1
    assert [row.score for row in scored.collect()] == [10] * 6 * USERS


def test_warm_start_does_not_broadcast_saved_user_factors(spark):
    saved_factors = factors(
        spark, dict.fromkeys(range(1, 2 * USERS), [1] * 10)
    ).materialized()
    matrix = FeedbackMatrix.of(create_df(spark, INTERACTIONS_SCHEMA, feedback(VIDEOS)))
    users = least_squares.warm_start(matrix, saved_factors, SETTINGS.rank).table
    assert dict(users.collect()) == {user: [min(user, 1)] * 10 for user in range(USERS)}
    assert (
        "BroadcastExchange" not in users._jdf.queryExecution().executedPlan().toString()
    )


def test_fit_enables_shuffle_cleanup_and_retains_only_model_tables(
    spark, tiny_limits, monkeypatch
):
    conf_key = scratch._SHUFFLE_CLEANUP_SETTING
    original_solve = least_squares._solve
    conf_values = set()

    def spy_solve(*args):
        conf_values.add(spark.conf.get(conf_key))
        return original_solve(*args)

    monkeypatch.setattr(least_squares, "_solve", spy_solve)
    rows = [(key, key, 1) for key in range(20)]
    settings = AlsSettings(iterations=1)
    with scratch.scratch_scope(spark):
        scratch_dir = Path(urlparse(scratch.scratch_path(spark, "unused")).path).parent
        matrix = FeedbackMatrix.of(create_df(spark, INTERACTIONS_SCHEMA, rows))
        als.fit_matrix(matrix, settings)
        existing_paths = set(scratch_dir.iterdir())
        model = als.fit_matrix(matrix, settings)
        assert len(set(scratch_dir.iterdir()) - existing_paths) == 2
        assert model.users.table.count() == model.items.table.count() == 20
    assert conf_values == {"true"}


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_scope_exits(spark):
    first_scope, second_scope = (
        scratch.prompt_shuffle_cleanup(spark) for _ in range(2)
    )
    with support.settings(spark, {scratch._SHUFFLE_CLEANUP_SETTING: "false"}):
        first_scope.__enter__()
        with second_scope:
            first_scope.__exit__(None, None, None)
            assert spark.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == "true"
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == "false"


@pytest.mark.parametrize(
    ("query", "rows", "vectors"),
    [
        (evaluation.compare_strength_signals, 3, VIDEOS),
        (whole_jobs.job_video_tuning, 8, VIDEOS),
        (whole_jobs.job_train_and_save, 1, VIDEOS),
        (whole_jobs.tune_refit_recommend, 10 * USERS, VIDEOS),
        (evaluation.cross_validate_auc, 5, VIDEOS),
        (whole_jobs.job_watch_time_evaluation, 1, VIDEOS),
        (whole_jobs.job_clip_recommendations, 10 * USERS, VIDEOS),
        (whole_jobs.job_music_recommendations, 10 * USERS, ARTISTS),
        (whole_jobs.job_music_history, None, 0),
        (training.fit_artist_factors, None, 0),
        (training.als_loss_curve, None, VIDEOS),
        (training.fit_view_factors, USERS + VIDEOS, VIDEOS),
        (evaluation.backtest_last_week, 2, VIDEOS),
        (whole_jobs.job_video_recommendations, 5 * USERS, VIDEOS),
        (training.als_warm_start, 10 * (USERS + VIDEOS), VIDEOS),
    ],
)
def test_user_factors_are_never_collected_to_driver(
    spark, crowd_data, collected, query, rows, vectors
):
    row_count = len(query(spark, crowd_data).collect())
    assert row_count > 0 and rows in (None, row_count)
    assert max(collected) <= vectors


def test_small_catalog_cooccurrence_avoids_cogroup(spark, crowd_data):
    with support.stopping(overlap, "cogroup", lambda *_: True):
        related_videos = related.also_watched(spark, crowd_data)
    support.assert_matches_sql(
        related_videos, related_sql.AUDIENCE_OVERLAPS, crowd_data
    )


@pytest.mark.parametrize("how_many", [3, 200])
def test_batched_top_k_users_match_brute_force(spark, collected, how_many):
    rng = np.random.default_rng(6)
    users = dict(enumerate(rng.integers(-1, 2, size=(USERS, 10)) * 1.0, start=2**40))
    videos = dict(
        enumerate([np.zeros(10), *rng.integers(-1, 2, size=(VIDEOS - 1, 10))])
    )

    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = support.collect_sorted_rows(
            recommend.recommend_users(support.model(spark, users, videos), how_many)
        )

    expected = {
        video: brute_force.top_k(vector, users, how_many)
        for video, vector in videos.items()
    }
    assert actual == [(video, *match) for video in videos for match in expected[video]]
    assert max(collected) <= VIDEOS
