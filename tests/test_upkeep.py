"""Tests that incremental merges into stored tables are idempotent and recover from failures."""

import pytest
from pyspark.sql import functions as F

from tacitrec.jobs.upkeep import UnseenRecommendations, ViewTotals
from tacitrec.plans import preparation_sql, recommending_sql
from tacitrec.sources import batch_tables
from tacitrec.sources.dataset import Dataset, with_video_column_names
from tests.support import Stopped, assert_matches_sql, stopping


def test_overlapping_and_interrupted_merges_do_not_double_count(
    spark, odd_data, tmp_path
):
    data = Dataset(spark, odd_data)
    totals = ViewTotals(spark, str(tmp_path))
    log_offset = F.col("log_id") - 10**10
    totals.create(data.accepted("view_count_lines"))
    with stopping(batch_tables, "publish", lambda _, path: "/totals/" in path):
        with pytest.raises(Stopped):
            totals.merge(data.views().filter(log_offset < 400))

    totals = ViewTotals(spark, str(tmp_path))
    totals.create(data.accepted("view_count_lines"))
    for _ in range(2):
        totals.merge(data.views().filter(log_offset > 300))

    assert_matches_sql(
        with_video_column_names(totals.read()),
        preparation_sql.MERGED_VIEW_TOTALS,
        odd_data,
    )


def test_merge_requires_existing_table(spark, odd_data, tmp_path):
    with pytest.raises(ValueError, match="create the table"):
        ViewTotals(spark, str(tmp_path)).merge(Dataset(spark, odd_data).views())


def test_refresh_resumes_after_failure_and_is_idempotent(spark, odd_data, tmp_path):
    data = Dataset(spark, odd_data)
    views_df = data.views()
    is_old = F.col("log_id") < 10**10 + 300
    recs = UnseenRecommendations(data.model(), 10, str(tmp_path))
    recs.create(views_df.filter(is_old))
    with stopping(batch_tables, "publish", lambda _, path: "/lists/" in path):
        with pytest.raises(Stopped):
            recs.refresh(views_df, views_df.filter(~is_old))

    for is_replay in False, True:
        changes_df = recs.refresh(views_df, views_df.filter(~is_old))
        assert changes_df.isEmpty() == is_replay
        assert_matches_sql(
            with_video_column_names(recs.read()),
            recommending_sql.TOP_TEN_UNSEEN,
            odd_data,
        )
