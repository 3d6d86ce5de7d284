"""Brute-force DuckDB reference queries for :mod:`tacitrec.plans.recommending`."""

from tacitrec.plans.ingestion_sql import VIDEO_TITLES
from tacitrec.plans.preparation_sql import WATCHED_PAIRS

_DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], v.features::DOUBLE[])"

ALL_SCORES = f"SELECT user_id, video_id, {_DOT_PRODUCT} AS score FROM user_factors u, video_factors v"


def _top_ten_sql(scores_sql: str) -> str:
    return f"""
        SELECT user_id,
               row_number() OVER (PARTITION BY user_id ORDER BY score DESC, video_id)::INT
                   AS position,
               video_id, score
        FROM ({scores_sql}) QUALIFY position <= 10
    """


def _unseen_scores_sql(views_sql: str) -> str:
    return f"SELECT * FROM ({ALL_SCORES}) ANTI JOIN ({views_sql}) USING (user_id, video_id)"


SCORED_REPORTS = f"""
    SELECT log_id, user_id, video_id, view_count, {_DOT_PRODUCT} AS score, view_count - score AS error
    FROM view_log JOIN user_factors u USING (user_id) JOIN video_factors v USING (video_id)
"""

REPORTS_WITH_COLD_SCORES = f"""
    SELECT log_id, user_id, video_id, u.features IS NOT NULL AS known_user,
           v.features IS NOT NULL AS known_video, coalesce({_DOT_PRODUCT}, 'NaN'::DOUBLE) AS score
    FROM view_log
    LEFT JOIN user_factors u USING (user_id) LEFT JOIN video_factors v USING (video_id)
"""

SCORE_LISTS = f"""
    SELECT user_id, (nth + 99) // 100 AS page, list(video_id ORDER BY nth) AS video_ids,
           list(score ORDER BY nth) AS scores, list(n ORDER BY nth) AS counts
    FROM (
        SELECT user_id, video_id, score, count(*) AS n,
               row_number() OVER (PARTITION BY user_id ORDER BY video_id) AS nth
        FROM ({SCORED_REPORTS}) GROUP BY user_id, video_id, score
    )
    GROUP BY user_id, page
"""

TOP_TEN_WATCHED = _top_ten_sql(
    f"SELECT DISTINCT user_id, video_id, score FROM ({SCORED_REPORTS})"
)
TOP_TEN = _top_ten_sql(ALL_SCORES)
TOP_TEN_UNSEEN = _top_ten_sql(_unseen_scores_sql(WATCHED_PAIRS))

TOP_TEN_WITH_TITLES = f"""
    SELECT t.*, line_no AS title_line, title
    FROM ({TOP_TEN}) t JOIN ({VIDEO_TITLES}) USING (video_id)
"""

RECOMMENDED_TITLES = (
    f"SELECT DISTINCT title_line, video_id, title FROM ({TOP_TEN_WITH_TITLES})"
)

SEEN_IN_TOP_TEN = (
    f"SELECT * FROM ({TOP_TEN}) SEMI JOIN view_log USING (user_id, video_id)"
)
NEW_IN_TOP_TEN = (
    f"SELECT * FROM ({TOP_TEN}) ANTI JOIN view_log USING (user_id, video_id)"
)

SEEN_AND_NEW_LISTS = f"""
    SELECT user_id,
           coalesce(list(video_id ORDER BY position) FILTER (seen), []) AS seen_ids,
           coalesce(list(video_id ORDER BY position) FILTER (seen IS NULL AND position > 0), [])
               AS new_ids
    FROM user_factors LEFT JOIN ({TOP_TEN}) USING (user_id)
    LEFT JOIN (SELECT *, true AS seen FROM ({WATCHED_PAIRS})) USING (user_id, video_id)
    GROUP BY user_id
"""

REQUEST_RECOMMENDATIONS_WITH_TITLES = f"""
    WITH answers AS (
        SELECT request_id, user_id, video_id, score,
               row_number() OVER (PARTITION BY request_id ORDER BY score DESC, video_id)::INT
                   AS position
        FROM (SELECT DISTINCT * FROM recommendation_requests) JOIN ({ALL_SCORES}) USING (user_id)
        QUALIFY position <= coalesce(how_many, 10)
    )
    SELECT request_id, line_no AS title_line, user_id, position, video_id, score, title
    FROM answers JOIN ({VIDEO_TITLES}) USING (video_id)
"""

COLD_START_RECOMMENDATIONS = f"""
    WITH watched AS ({WATCHED_PAIRS}),
    cold AS (SELECT DISTINCT user_id FROM watched ANTI JOIN user_factors USING (user_id)),
    audiences AS (SELECT video_id, count(*) AS viewers FROM watched GROUP BY video_id)
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY viewers DESC, video_id)::INT
               AS position,
           video_id, viewers
    FROM (SELECT * FROM cold, audiences) ANTI JOIN watched USING (user_id, video_id)
    QUALIFY position <= 10
"""

TOP_HUNDRED_USERS = f"""
    SELECT video_id,
           row_number() OVER (PARTITION BY video_id ORDER BY score DESC, user_id)::INT AS position,
           user_id, score
    FROM ({ALL_SCORES}) QUALIFY position <= 100
"""

_VIEWS_BEFORE_LAST_DAY = """
    SELECT * FROM view_log WHERE viewed_at::DATE < (SELECT max(viewed_at)::DATE FROM view_log)
"""

LAST_DAY_RECOMMENDATION_CHANGES = f"""
    WITH o AS ({_top_ten_sql(_unseen_scores_sql(_VIEWS_BEFORE_LAST_DAY))}), n AS ({TOP_TEN_UNSEEN})
    SELECT user_id, video_id, o.position AS old_position, n.position AS new_position,
           CASE WHEN o.position IS NULL THEN 'added' WHEN n.position IS NULL THEN 'removed'
                ELSE 'moved' END AS change
    FROM o FULL JOIN n USING (user_id, video_id) WHERE o.position IS DISTINCT FROM n.position
"""
