"""With default settings, the jobs match a dense reference solver initialized independently."""

from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from tacitrec.jobs import settings as usual
from tacitrec.plans import evaluation, whole_jobs
from tacitrec.plans import ingestion_sql as sql
from tacitrec.runtime.parallel import run_concurrently
from tests import brute_force
from tests.support import fetch_rows
from tests.test_whole_jobs import JOBS

VIEWS_SQL_TEMPLATE = (
    f"SELECT user_id, video_id, {{}} FROM ({sql.VIEW_COUNTS}) ORDER BY line_no"
)
VIEW_COUNTS_SQL = VIEWS_SQL_TEMPLATE.format("view_count")
RATINGS_SQL = (
    f"SELECT user_id, video_id, strength FROM ({sql.VIEW_RATINGS}) ORDER BY line_no"
)
WATCH_TIME_SQL = (
    f"SELECT user_id, video_id, strength FROM ({sql.WATCH_TIME}) ORDER BY line_no"
)
CLIP_COUNTS_SQL = (
    f"SELECT user_id, clip_id, play_count FROM ({sql.CLIP_COUNTS}) ORDER BY line_no"
)
PLAY_COUNTS_SQL = f"""
    SELECT user_id, coalesce(target, artist_id), play_count FROM ({sql.PLAY_COUNTS}) LEFT JOIN (
        SELECT alias_id, arg_max(canonical_id, line_no) AS target
        FROM ({sql.TWO_FIELD_ALIAS_LINES}) GROUP BY alias_id
    ) ON alias_id = artist_id ORDER BY line_no
"""


@pytest.fixture(scope="module")
def results(spark, sample_data):
    def run_job(job):
        return job(spark, sample_data).collect()

    training_jobs = [job for job in JOBS if job is not whole_jobs.job_music_history]
    return dict(
        zip(
            training_jobs,
            run_concurrently(spark, *[partial(run_job, job) for job in training_jobs]),
        )
    )


def reference_fit(rows, settings):
    users = sorted({user for user, _, _ in rows})
    initial_factors = np.random.default_rng(0).normal(
        0, settings.rank**-0.5, (len(users), settings.rank)
    )
    *_, (users, items, _) = brute_force.iterations(
        rows, dict(zip(users, initial_factors)), settings
    )
    return users, items


def reference_auc(rows, settings, holdout_fraction=0.1):
    rng = np.random.default_rng(1)
    holdout_mask = rng.random(len(rows)) < holdout_fraction
    holdout_items = defaultdict(list)
    users, items = reference_fit(
        [row for row, held_out in zip(rows, holdout_mask) if not held_out], settings
    )
    for user, item, _ in (
        row for row, held_out in zip(rows, holdout_mask) if held_out and row[0] in users
    ):
        holdout_items[user].append(item)
    item_pool = sorted({item for _, item, _ in rows})
    aucs = []
    for user, positives in holdout_items.items():
        negatives = rng.choice(np.setdiff1d(item_pool, positives), len(set(positives)))
        pos_scores, neg_scores = (
            [users[user] @ items[i] for i in ids if i in items]
            for ids in (positives, negatives)
        )
        aucs += (
            [np.greater.outer(pos_scores, neg_scores).mean()]
            if pos_scores and neg_scores
            else []
        )
    return np.mean(aucs)


def assert_auc_near_reference(row, *args):
    assert row.auc == pytest.approx(reference_auc(*args), abs=0.01 + 2 / row.users**0.5)


@pytest.mark.parametrize(
    ("job", "feedback", "candidates", "share"),
    [
        (
            whole_jobs.job_video_recommendations,
            VIEW_COUNTS_SQL,
            [usual.VIDEO_MODEL],
            0.85,
        ),
        (
            whole_jobs.job_music_recommendations,
            PLAY_COUNTS_SQL,
            [usual.MUSIC_MODEL],
            0.85,
        ),
        (whole_jobs.job_clip_recommendations, CLIP_COUNTS_SQL, [usual.CLIP_MODEL], 0.7),
        (
            whole_jobs.tune_refit_recommend,
            WATCH_TIME_SQL,
            [usual.WATCH_TIME_MODEL, usual.LARGE_MODEL],
            0.8,
        ),
    ],
    ids=["videos", "artists", "clips", "watch time"],
)
def test_recommendations_score_well_under_reference_model(
    results, sample_data, job, feedback, candidates, share
):
    rows = fetch_rows(sample_data, feedback)
    recommendations = results[job]
    (settings,) = (
        config
        for config in candidates
        if config.rank == recommendations[0].asDict().get("rank", 10)
    )
    users, items = reference_fit(rows, settings)
    item_ids = list(items)
    item_matrix = np.array(list(items.values()))
    k = len(recommendations) // len(users)
    top_k_pairs = [
        (user, item_ids[idx])
        for user, x in users.items()
        for idx in np.argsort(item_matrix @ x)[-k:]
    ]

    actual_score, reference_score = (
        np.mean([users[user] @ items[item] for user, item in pairs])
        for pairs in ([(row[0], row[2]) for row in recommendations], top_k_pairs)
    )

    assert actual_score >= share * reference_score
    if "seen" in recommendations[0]:
        seen_fraction = len(set(top_k_pairs) & {row[:2] for row in rows}) / len(
            top_k_pairs
        )
        assert np.mean([row.seen for row in recommendations]) == pytest.approx(
            seen_fraction, abs=0.1
        )


def test_leaderboard_aucs_match_reference(results, sample_data):
    rows = fetch_rows(sample_data, VIEW_COUNTS_SQL)
    leaderboard = {row[:3]: row for row in results[whole_jobs.job_video_tuning]}
    for config in usual.VIDEO_GRID:
        assert_auc_near_reference(
            leaderboard[config.rank, config.reg_param, config.alpha], rows, config
        )


def test_evaluation_aucs_match_reference(results, sample_data):
    (report,) = results[whole_jobs.job_watch_time_evaluation]
    assert_auc_near_reference(
        report, fetch_rows(sample_data, WATCH_TIME_SQL), usual.WATCH_TIME_MODEL
    )
    for fold in results[evaluation.cross_validate_auc]:
        assert_auc_near_reference(
            fold, fetch_rows(sample_data, CLIP_COUNTS_SQL), usual.CLIP_MODEL, 0.2
        )
    for row in results[evaluation.compare_strength_signals]:
        rows = fetch_rows(
            sample_data, VIEWS_SQL_TEMPLATE.format(row.signal.replace("presence", "1"))
        )
        assert_auc_near_reference(row, rows, replace(usual.VIDEO_MODEL, iterations=10))


def test_training_mse_matches_reference(results, sample_data):
    rows = fetch_rows(sample_data, RATINGS_SQL)
    users, items = reference_fit(rows, usual.LARGE_MODEL)
    pair_counts = Counter(row[:2] for row in rows)
    squared_errors = [
        (strength - users[user] @ items[item]) ** 2 for user, item, strength in rows
    ]
    mse = np.average(squared_errors, weights=[pair_counts[row[:2]] for row in rows])
    assert results[whole_jobs.job_train_and_save][0].mse == pytest.approx(
        mse, rel=0.005
    )
