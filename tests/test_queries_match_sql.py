"""Every deterministic named query returns the same result as its reference SQL."""

from functools import partial

import pytest

from tacitrec.plans import (
    artists,
    artists_sql,
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    recommending,
    recommending_sql,
    related,
    related_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tacitrec.runtime.parallel import run_concurrently
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.ingest_view_counts: ingestion_sql.VIEW_COUNTS,
    ingestion.ingest_ratings: ingestion_sql.VIEW_RATINGS,
    ingestion.ingest_watch_time: ingestion_sql.WATCH_TIME,
    ingestion.ingest_play_counts: ingestion_sql.PLAY_COUNTS,
    ingestion.ingest_clip_counts: ingestion_sql.CLIP_COUNTS,
    ingestion.ingest_video_titles: ingestion_sql.VIDEO_TITLES,
    ingestion.ingest_catalog_exact: ingestion_sql.CLIP_TITLES,
    ingestion.ingest_artist_names: ingestion_sql.ARTIST_NAMES,
    ingestion.ingest_artist_aliases: ingestion_sql.CURRENT_ALIASES,
    ingestion.ingest_aliases_exact: ingestion_sql.TWO_FIELD_ALIAS_LINES,
    ingestion.validate_feeds: ingestion_sql.FEED_VALIDATION_COUNTS,
    ingestion.preview: ingestion_sql.FIRST_CLIP_COUNTS,
    artists.resolve_aliases: artists_sql.RESOLVED_PLAYS,
    artists.alias_collisions: artists_sql.ALIAS_COLLISIONS,
    artists.alias_chain_roots: artists_sql.ALIAS_CHAIN_ROOTS,
    artists.artist_play_chart: artists_sql.ARTIST_PLAY_CHART,
    artists.table_counts: artists_sql.NAME_AND_ALIAS_COUNTS,
    preparation.matrix_profile: preparation_sql.MATRIX_PROFILES,
    preparation.catalog_gaps: preparation_sql.CATALOG_GAPS,
    preparation.user_item_sets: preparation_sql.WATCHED_SETS,
    preparation.user_history: preparation_sql.REQUESTERS_VIEW_COUNTS,
    preparation.history_titles: preparation_sql.REQUESTERS_TITLES,
    preparation.item_universe: preparation_sql.ARTIST_POOL,
    preparation.merge_view_totals: preparation_sql.MERGED_VIEW_TOTALS,
    training.model_save_and_load: training_sql.MODEL_SUMMARY,
    recommending.score_pairs: recommending_sql.SCORED_REPORTS,
    recommending.score_pairs_keep_cold: recommending_sql.REPORTS_WITH_COLD_SCORES,
    recommending.scores_by_user: recommending_sql.SCORE_LISTS,
    recommending.top_k_scores: recommending_sql.TOP_TEN_WATCHED,
    recommending.recommend_all_users: recommending_sql.TOP_TEN,
    recommending.recommend_unseen: recommending_sql.TOP_TEN_UNSEEN,
    recommending.recommendation_titles: recommending_sql.TOP_TEN_WITH_TITLES,
    recommending.catalog_lookup: recommending_sql.RECOMMENDED_TITLES,
    recommending.recommended_seen: recommending_sql.SEEN_IN_TOP_TEN,
    recommending.recommended_new: recommending_sql.NEW_IN_TOP_TEN,
    recommending.recommendations_seen_or_new: recommending_sql.SEEN_AND_NEW_LISTS,
    recommending.recommend_for_requests: recommending_sql.REQUEST_RECOMMENDATIONS_WITH_TITLES,
    recommending.recommend_cold_users: recommending_sql.COLD_START_RECOMMENDATIONS,
    recommending.top_users_per_video: recommending_sql.TOP_HUNDRED_USERS,
    recommending.merge_recommendation_changes: recommending_sql.LAST_DAY_RECOMMENDATION_CHANGES,
    related.similar_videos: related_sql.SIMILAR_VIDEOS,
    related.also_watched: related_sql.AUDIENCE_OVERLAPS,
    related.adjacent_pairs: related_sql.ADJACENT_VIEWS,
    related.next_videos: related_sql.TOP_SUCCESSORS,
    evaluation.model_rmse: evaluation_sql.SQUARED_ERRORS,
    evaluation.model_coverage_by_day: evaluation_sql.DAILY_COVERAGE,
    evaluation.auc_all_negatives: evaluation_sql.EXACT_AUC_PER_USER,
    evaluation.auc_by_scorer: evaluation_sql.EXACT_AUC_PER_SCORER,
    evaluation.ranking_metrics: evaluation_sql.RANKING_METRICS,
    evaluation.recommendation_exposure: evaluation_sql.VIDEO_EXPOSURE,
    streams.stream_ingest_clip_counts: streams_sql.CLIP_TOTALS,
    streams.stream_artist_plays: streams_sql.ARTIST_TOTALS,
    streams.stream_view_totals: streams_sql.VIEW_TOTALS,
    streams.stream_daily_model_error: streams_sql.DAILY_MODEL_ERROR,
    streams.stream_daily_top_videos: streams_sql.DAILY_TOP_VIDEOS,
    streams.stream_video_transitions: streams_sql.VIDEO_TRANSITIONS,
    streams.stream_recommendation_requests: streams_sql.UNSEEN_REQUEST_RECOMMENDATIONS,
}

# Queries that use a different code path for hot keys or models too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    recommending.recommend_unseen,
    recommending.recommend_for_requests,
    recommending.top_users_per_video,
    related.similar_videos,
    related.also_watched,
    related.adjacent_pairs,
    evaluation.auc_all_negatives,
    streams.stream_video_transitions,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_data, odd_data, empty_data, query):
    def check_query(data_dir):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    run_concurrently(
        spark,
        *[
            partial(check_query, folder)
            for folder in (sample_data, odd_data, empty_data)
        ]
    )


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_with_low_size_limits(
    spark, tiny_limits, odd_data, query
):
    assert_matches_sql(query(spark, odd_data), SQL_BY_QUERY[query], odd_data)
