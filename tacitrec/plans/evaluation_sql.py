"""Brute-force DuckDB reference queries for :mod:`tacitrec.plans.evaluation`."""

from tacitrec.plans.ingestion_sql import VIEW_COUNTS
from tacitrec.plans.preparation_sql import (
    IDENTIFIED_REPORTS,
    DEDUPLICATED_REPORTS,
    WATCHED_PAIRS,
)
from tacitrec.plans.recommending_sql import ALL_SCORES, SCORED_REPORTS, TOP_TEN

SQUARED_ERRORS = f"""
    SELECT count(*) AS scored_rows, sum(k * error * error) / sum(k) AS mse, sqrt(mse) AS rmse,
           avg(error * error) AS row_mse, sqrt(row_mse) AS row_rmse
    FROM (
        SELECT error, count(*) OVER (PARTITION BY user_id, video_id) AS k
        FROM ({SCORED_REPORTS}) WHERE view_count IS NOT NULL
    )
"""

DAILY_COVERAGE = f"""
    SELECT viewed_at::DATE AS day, count(*) AS reports,
           count(*) FILTER (NOT identified) AS missing_id,
           count(*) FILTER (identified AND known_user AND known_video) AS scorable,
           count(*) FILTER (identified AND NOT known_user AND known_video) AS cold_user,
           count(*) FILTER (identified AND known_user AND NOT known_video) AS cold_video,
           count(*) FILTER (identified AND NOT known_user AND NOT known_video) AS cold_both
    FROM (
        SELECT viewed_at, user_id IS NOT NULL AND video_id IS NOT NULL AS identified,
               user_id IN (SELECT user_id FROM user_factors) AS known_user,
               video_id IN (SELECT video_id FROM video_factors) AS known_video
        FROM ({DEDUPLICATED_REPORTS}) WHERE viewed_at IS NOT NULL
    )
    GROUP BY day
"""

_POPULARITY_SCORES = f"""
    SELECT user_id, video_id, coalesce(total, 0) AS score
    FROM (SELECT DISTINCT user_id FROM ({WATCHED_PAIRS})), (
        SELECT * FROM (SELECT DISTINCT video_id FROM ({WATCHED_PAIRS}))
        LEFT JOIN (SELECT video_id, sum(view_count) AS total FROM ({VIEW_COUNTS}) GROUP BY 1)
        USING (video_id)
    )
"""


def _auc_per_user_sql(scores_sql: str) -> str:
    return f"""
        WITH reports AS (
            SELECT user_id, video_id, count(*) AS n FROM ({IDENTIFIED_REPORTS}) GROUP BY ALL
        ),
        levels AS (
            SELECT user_id, score, coalesce(sum(n), 0) AS own, count(*) FILTER (n IS NULL) AS other
            FROM ({scores_sql}) LEFT JOIN reports USING (user_id, video_id)
            WHERE video_id IN (SELECT video_id FROM reports) GROUP BY user_id, score
        ),
        beaten AS (
            SELECT *, sum(other) OVER (PARTITION BY user_id ORDER BY score) - other AS lower
            FROM levels
        )
        SELECT user_id, sum(own)::BIGINT AS positives, sum(other)::BIGINT AS negatives,
               sum(own * lower)::BIGINT AS wins, wins / (positives * negatives) AS auc
        FROM beaten GROUP BY user_id HAVING positives > 0 AND negatives > 0
    """


EXACT_AUC_PER_USER = _auc_per_user_sql(ALL_SCORES)

EXACT_AUC_PER_SCORER = f"""
    SELECT 'factors' AS scorer, count(*) AS users, avg(auc) AS auc FROM ({EXACT_AUC_PER_USER})
    UNION ALL SELECT 'popularity', count(*), avg(auc) FROM ({_auc_per_user_sql(_POPULARITY_SCORES)})
"""

RANKING_METRICS = f"""
    WITH cutoffs (k) AS (VALUES (5), (10)),
    per_user AS (
        SELECT k, user_id, count(*) AS n, count(*) FILTER (position <= k) AS hits,
               coalesce(sum(1 / log2(position + 1)) FILTER (position <= k), 0) AS gain
        FROM cutoffs, (
            SELECT * FROM ({WATCHED_PAIRS}) LEFT JOIN ({TOP_TEN}) USING (user_id, video_id)
            WHERE user_id IN (SELECT user_id FROM user_factors)
        )
        GROUP BY k, user_id
    )
    SELECT k, count(user_id) AS users, avg(hits / k) AS precision_at_k,
           avg(hits / n) AS recall_at_k, avg((hits > 0)::INT) AS hit_rate,
           avg(gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(k, n))]))
               AS ndcg_at_k
    FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k
"""

VIDEO_EXPOSURE = f"""
    WITH listed AS (
        SELECT video_id, count(*) AS lists, avg(position) AS mean_position, count(seen) AS watched
        FROM ({TOP_TEN})
        LEFT JOIN (SELECT *, true AS seen FROM ({WATCHED_PAIRS})) USING (user_id, video_id)
        GROUP BY video_id
    ),
    audiences AS (SELECT video_id, count(*) AS viewers FROM ({WATCHED_PAIRS}) GROUP BY video_id)
    SELECT video_id, coalesce(lists, 0) AS lists, mean_position, coalesce(viewers, 0) AS viewers,
           coalesce(watched, 0) AS listed_viewers
    FROM video_factors LEFT JOIN listed USING (video_id) LEFT JOIN audiences USING (video_id)
"""
