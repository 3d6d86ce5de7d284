"""Cross-validation, signal comparison and backtests recover known patterns in synthetic feedback."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tacitrec.jobs.settings import VIDEO_GRID
from tacitrec.operators import list_quality, tuning
from tacitrec.operators.least_squares import AlsSettings
from tacitrec.plans import evaluation, preparation_sql
from tests.support import (
    INTERACTIONS_SCHEMA,
    PAIRS_SCHEMA,
    fetch_rows,
    create_df,
    collect_sorted_rows,
)

SETTINGS = AlsSettings(rank=4, iterations=3, reg_param=0.05, alpha=5.0)

# Users and items are clustered by ID modulo 4.
CLUSTERED_PAIRS = [
    (user, item)
    for user in range(100)
    for item in random.Random(user).sample(range(user % 4, 80, 4), 14)
]


def numbered_interactions(spark):
    rows = [(line_no, *pair, 1) for line_no, pair in enumerate(CLUSTERED_PAIRS)]
    return create_df(spark, f"line_no bigint, {INTERACTIONS_SCHEMA}", rows)


def test_param_grid_nests_rank_then_reg_param_then_alpha():
    assert [
        (params.rank, params.reg_param, params.alpha) for params in VIDEO_GRID[2:5]
    ] == [
        (10, 0.0001, 1),
        (10, 0.0001, 40),
        (50, 1, 1),
    ]


def test_leaderboard_ranks_null_auc_last(spark):
    rows = [("a", 0.1), ("b", None), ("c", 0.1)]
    result_dfs = [create_df(spark, "name string, auc double", [row]) for row in rows]
    leaderboard_df = tuning.leaderboard(result_dfs).select("place", "name")
    assert collect_sorted_rows(leaderboard_df) == [(1, "c"), (2, "a"), (3, "b")]


def test_every_fold_is_held_out_once(spark):
    folds = collect_sorted_rows(
        tuning.cross_validate(numbered_interactions(spark), SETTINGS, folds=3)
    )

    assert [fold for fold, *_ in folds] == [1, 2, 3]
    assert sum(row_count for _, row_count, _, _ in folds) == len(CLUSTERED_PAIRS)
    assert all(user_count > 90 and auc > 0.75 for _, _, user_count, auc in folds)


def test_uninformative_signal_has_lower_auc(spark):
    signals = {"presence": F.lit(1), "nothing": F.lit(0)}

    zero_signal_row, presence_row = collect_sorted_rows(
        tuning.compare_signals(numbered_interactions(spark), signals, SETTINGS)
    )

    assert (
        zero_signal_row == ("nothing", presence_row[1], 0.0) and presence_row[2] > 0.8
    )


def test_als_beats_popularity_baseline_on_clustered_preferences(spark):
    first_day = datetime(2024, 3, 4)
    views_df = create_df(
        spark,
        f"log_id bigint, {PAIRS_SCHEMA}, view_count int, viewed_at timestamp_ntz",
        [
            (log_id, *pair, 1, first_day + timedelta(log_id % 14))
            for log_id, pair in enumerate(CLUSTERED_PAIRS)
        ],
    )

    als_row, popularity_row = collect_sorted_rows(
        list_quality.backtest(views_df, SETTINGS, test_days=1, how_many=7)
    )

    assert als_row[:2] == ("als", 100) and als_row[2] > 0.9 > 0.4 > popularity_row[2]


def test_popularity_backtest_matches_reference(spark, odd_data):
    reports = fetch_rows(
        odd_data,
        f"""SELECT user_id, video_id, viewed_at::DATE FROM ({preparation_sql.IDENTIFIED_REPORTS})
            WHERE viewed_at IS NOT NULL AND view_count > 0""",
    )
    last_day = max(day for _, _, day in reports)
    train_views = defaultdict(set)
    test_views = defaultdict(set)
    for user, video, day in reports:
        (train_views if (last_day - day).days > 6 else test_views)[user].add(video)
    viewer_counts = Counter(
        video for videos in train_views.values() for video in videos
    )
    ranked_videos = sorted(
        viewer_counts, key=lambda video: (-viewer_counts[video], video)
    )
    hits = [
        bool(
            test_views[user].intersection(
                [video for video in ranked_videos if video not in watched][:10]
            )
        )
        for user, watched in train_views.items()
        if test_views[user] - watched
    ]

    als_row, popularity_row = collect_sorted_rows(
        evaluation.backtest_last_week(spark, odd_data)
    )

    assert popularity_row == ("popularity", len(hits), sum(hits) / len(hits))
    assert als_row[:2] == ("als", len(hits))
