"""Scores and recommendations from the saved video model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.jobs.upkeep import UnseenRecommendations
from tacitrec.operators import catalog, recommend, requests, scoring
from tacitrec.operators.interactions import distinct_pairs, exclude_users
from tacitrec.operators.windows import top_n_per_group
from tacitrec.runtime.scratch import materialize, scratch_path
from tacitrec.sources.dataset import Dataset, with_video_column_names

TOP_K = 10


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable view report with its score and the error against its view count."""
    data = Dataset(spark, data_dir)
    scored = scoring.score(
        data.views().drop("watch_seconds", "viewed_at"), data.model()
    )
    return with_video_column_names(
        scored.withColumn("error", F.col("view_count") - F.col("score"))
    )


def score_pairs_keep_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every view report, using NaN for cold-start users or videos."""
    data = Dataset(spark, data_dir)
    reports = data.views().select("log_id", "user_id", "item_id")
    return with_video_column_names(scoring.score_with_cold_start(reports, data.model()))


def scores_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's scorable videos, scores and report counts into paginated arrays."""
    data = Dataset(spark, data_dir)
    scorer = scoring.VectorScorer(data.model())
    return with_video_column_names(
        scoring.group_scores_by_user(data.views(), scorer, page_size=100)
    )


def top_k_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-scoring videos in each user's history as rewatch recommendations."""
    data = Dataset(spark, data_dir)
    scored = scoring.score(distinct_pairs(data.views()), data.model())
    top_videos = top_n_per_group(
        scored, ["user_id"], [F.desc("score"), "item_id"], TOP_K
    )
    return with_video_column_names(
        top_videos.select("user_id", "position", "item_id", "score")
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 videos for each user in the model."""
    return with_video_column_names(
        recommend.recommend(Dataset(spark, data_dir).model(), TOP_K)
    )


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 10 videos, with early termination calibrated to 95% recall."""
    model = Dataset(spark, data_dir).model()
    alignment = recommend.calibrate_alignment(model, TOP_K, recall=0.95)
    return with_video_column_names(
        recommend.recommend(model, TOP_K, alignment=alignment)
    )


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unwatched videos for each user."""
    data = Dataset(spark, data_dir)
    return with_video_column_names(
        recommend.recommend(data.model(), TOP_K, excluding=data.views())
    )


def recommendation_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles to each user's top 10, dropping unmatched videos without re-ranking."""
    data = Dataset(spark, data_dir)
    recommendations = recommend.recommend(data.model(), TOP_K)
    return with_video_column_names(
        catalog.with_titles(recommendations, data.catalog("video_title_lines"))
    )


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows for videos recommended to at least one user."""
    data = Dataset(spark, data_dir)
    recommendations = recommend.recommend(data.model(), TOP_K)
    return with_video_column_names(
        catalog.look_up(data.catalog("video_title_lines"), recommendations)
    )


def recommended_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each user's top 10 to videos they have already watched."""
    return (
        _recommend_with_seen_flag(Dataset(spark, data_dir))
        .filter(F.col("seen"))
        .drop("seen")
    )


def recommended_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each user's top 10 to unwatched videos, without replacing the removed ones."""
    return (
        _recommend_with_seen_flag(Dataset(spark, data_dir))
        .filter(~F.col("seen"))
        .drop("seen")
    )


def recommendations_seen_or_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's top 10 into arrays of watched and unwatched video IDs."""
    data = Dataset(spark, data_dir)
    model = data.model()
    recommendations = recommend.recommend(model, TOP_K)
    return recommend.split_seen_and_new(
        recommendations, data.views(), model.users.named("user_id")
    )


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top N joined to titles, dropping unmatched videos without re-ranking."""
    data = Dataset(spark, data_dir)
    recommendations = requests.serve_requests(
        data.table("recommendation_requests"), data.model()
    )
    return with_video_column_names(
        catalog.with_titles(recommendations, data.catalog("video_title_lines"))
    ).select(
        "request_id", "title_line", "user_id", "position", "video_id", "score", "title"
    )


def recommend_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 most popular videos that each cold-start user has not watched."""
    data = Dataset(spark, data_dir)
    history = materialize(distinct_pairs(data.views()))
    cold_user_history = exclude_users(history, data.table("user_factors"))
    recommendations = recommend.recommend_popular(history, cold_user_history, TOP_K)
    return recommendations.toDF("user_id", "position", "video_id", "viewers")


def top_users_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring users for each video."""
    return with_video_column_names(
        recommend.recommend_users(Dataset(spark, data_dir).model(), 100)
    )


def merge_recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store unseen recommendations from before the log's last day, refresh them and return the diff."""
    data = Dataset(spark, data_dir)
    views = data.views()
    view_date = F.to_date("viewed_at")
    before_last_day = view_date < views.agg(F.max(view_date)).first()[0]
    store = UnseenRecommendations(
        data.model(), TOP_K, scratch_path(spark, "unseen-lists")
    )
    store.create(views.filter(before_last_day))
    changes = store.refresh(
        views, new_views=views.filter(~before_last_day | before_last_day.isNull())
    )
    return with_video_column_names(changes.drop("score"))


def _recommend_with_seen_flag(data: Dataset) -> DataFrame:
    recommendations = recommend.recommend(data.model(), TOP_K)
    return with_video_column_names(recommend.with_seen(recommendations, data.views()))
