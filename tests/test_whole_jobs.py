"""End-to-end tests that jobs with default settings cover every user and line of edge-case data."""

from collections import defaultdict
from functools import partial

import pytest

from tacitrec.plans import evaluation, whole_jobs
from tacitrec.plans import ingestion_sql as sql
from tacitrec.runtime.parallel import run_concurrently
from tests.support import assert_matches_sql, fetch_rows, collect_sorted_rows

JOBS = [
    whole_jobs.job_video_tuning,
    whole_jobs.tune_refit_recommend,
    whole_jobs.job_video_recommendations,
    whole_jobs.job_clip_recommendations,
    whole_jobs.job_music_recommendations,
    whole_jobs.job_music_history,
    whole_jobs.job_watch_time_evaluation,
    whole_jobs.job_train_and_save,
    evaluation.cross_validate_auc,
    evaluation.compare_strength_signals,
]

PLAYS_BY_TWO_FIELD_ALIASES = f"""
    SELECT line_no, user_id, coalesce(target, artist_id) FROM ({sql.PLAY_COUNTS}) LEFT JOIN (
        SELECT alias_id, arg_max(canonical_id, line_no) AS target
        FROM ({sql.TWO_FIELD_ALIAS_LINES}) GROUP BY alias_id
    ) ON alias_id = artist_id
"""


@pytest.fixture(scope="module")
def results(spark, odd_data):
    return dict(
        zip(
            JOBS,
            run_concurrently(spark, *[partial(job, spark, odd_data) for job in JOBS]),
        )
    )


@pytest.mark.parametrize(
    ("job", "how_many", "feedback", "catalog"),
    [
        (whole_jobs.job_video_recommendations, 5, sql.VIEW_COUNTS, sql.VIDEO_TITLES),
        (whole_jobs.job_clip_recommendations, 10, sql.CLIP_COUNTS, sql.CLIP_TITLES),
        (
            whole_jobs.job_music_recommendations,
            10,
            PLAYS_BY_TWO_FIELD_ALIASES,
            sql.ARTIST_NAMES,
        ),
    ],
    ids=["videos", "clips", "artists"],
)
def test_every_user_gets_top_k_with_seen_flags(
    results, odd_data, job, how_many, feedback, catalog
):
    seen_pairs = {row[1:3] for row in fetch_rows(odd_data, feedback)}
    titles = defaultdict(list)
    for _, item, title, *_ in sorted(fetch_rows(odd_data, catalog)):
        titles[item].append(title)

    recs = collect_sorted_rows(results[job])

    users = sorted({user for user, _ in seen_pairs})
    assert [row[:2] for row in recs] == [
        (u, n + 1) for u in users for n in range(how_many)
    ]
    assert recs == sorted(recs, key=lambda row: (row[0], -row[3], row[2]))
    for user, _, item, _, seen, actual_titles in recs:
        assert (seen, actual_titles) == ((user, item) in seen_pairs, titles[item])


def test_music_history_includes_all_name_records_for_played_artists(results, odd_data):
    expected_sql = f"""
        SELECT DISTINCT user_id, n.line_no AS name_line, artist_id, name
        FROM ({sql.PLAY_COUNTS}) JOIN ({sql.ARTIST_NAMES}) n USING (artist_id)
    """
    assert_matches_sql(results[whole_jobs.job_music_history], expected_sql, odd_data)


def test_candidate_models_are_evaluated_on_same_users(results):
    leaderboard = results[whole_jobs.job_video_tuning].collect()
    signals = results[evaluation.compare_strength_signals].collect()

    assert [row.place for row in leaderboard] == list(range(1, 9))
    assert [row.auc for row in leaderboard] == sorted(
        (row.auc for row in leaderboard), reverse=True
    )
    assert {row.signal for row in signals} == {
        "view_count",
        "watch_seconds",
        "presence",
    }
    assert len({row.users for row in leaderboard + signals}) == 1


def test_reports_count_every_accepted_line(results, odd_data):
    counts_sql = (
        "SELECT count(*), count(DISTINCT user_id), count(DISTINCT video_id) FROM ({})"
    )
    (rating_counts,) = fetch_rows(odd_data, counts_sql.format(sql.VIEW_RATINGS))
    ((num_watch_lines, num_users, _),) = fetch_rows(
        odd_data, counts_sql.format(sql.WATCH_TIME)
    )
    folds = results[evaluation.cross_validate_auc].collect()

    assert results[whole_jobs.job_train_and_save].first()[:3] == rating_counts
    assert (
        results[whole_jobs.job_watch_time_evaluation].first().lines == num_watch_lines
    )
    assert results[whole_jobs.tune_refit_recommend].count() == 10 * num_users
    assert sum(fold.held_out_lines for fold in folds) == len(
        fetch_rows(odd_data, sql.CLIP_COUNTS)
    )
