"""DuckDB SQL equivalents of the final tables produced by :mod:`tacitrec.plans.streams`."""

from tacitrec.plans.artists_sql import RESOLVED_PLAYS
from tacitrec.plans.ingestion_sql import CLIP_COUNTS
from tacitrec.plans.preparation_sql import IDENTIFIED_REPORTS, DEDUPLICATED_REPORTS
from tacitrec.plans.recommending_sql import ALL_SCORES
from tacitrec.plans.related_sql import ADJACENT_VIEWS

CLIP_TOTALS = f"""
    SELECT clip_id, count(*) AS lines, count(DISTINCT user_id) AS users,
           sum(play_count)::BIGINT AS play_count
    FROM ({CLIP_COUNTS}) GROUP BY clip_id
"""

ARTIST_TOTALS = f"""
    SELECT artist_id, count(*) AS lines, sum(play_count)::BIGINT AS play_count,
           count(*) FILTER (played_id <> artist_id) AS rewritten_lines
    FROM ({RESOLVED_PLAYS}) GROUP BY artist_id
"""

VIEW_TOTALS = f"""
    SELECT user_id, video_id, count(*) AS reports,
           coalesce(sum(view_count), 0)::BIGINT AS view_count,
           coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds,
           min(viewed_at) AS first_viewed_at, max(viewed_at) AS last_viewed_at
    FROM ({IDENTIFIED_REPORTS}) GROUP BY user_id, video_id
"""

DAILY_MODEL_ERROR = f"""
    SELECT viewed_at::DATE AS day, count(*) AS reports, avg(score) AS mean_score,
           sqrt(avg((view_count - score) ** 2)) AS rmse
    FROM ({DEDUPLICATED_REPORTS}) JOIN ({ALL_SCORES}) USING (user_id, video_id)
    WHERE viewed_at IS NOT NULL AND view_count IS NOT NULL GROUP BY day
"""

DAILY_TOP_VIDEOS = f"""
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY total DESC, video_id)::INT AS position,
           video_id, total AS view_count
    FROM (
        SELECT viewed_at::DATE AS day, video_id, sum(view_count)::BIGINT AS total
        FROM ({DEDUPLICATED_REPORTS})
        WHERE video_id IS NOT NULL AND viewed_at IS NOT NULL AND view_count > 0 GROUP BY ALL
    )
    QUALIFY position <= 10
"""

VIDEO_TRANSITIONS = f"""
    SELECT previous_video_id, video_id, count(*) AS transitions FROM ({ADJACENT_VIEWS}) GROUP BY ALL
"""

UNSEEN_REQUEST_RECOMMENDATIONS = f"""
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY score DESC, video_id)::INT
               AS position,
           user_id, video_id, score
    FROM (SELECT DISTINCT * FROM recommendation_requests) r JOIN ({ALL_SCORES}) s USING (user_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM view_log l
        WHERE l.user_id = r.user_id AND l.video_id = s.video_id AND l.viewed_at < r.requested_at
    )
    QUALIFY position <= coalesce(how_many, 10)
"""
