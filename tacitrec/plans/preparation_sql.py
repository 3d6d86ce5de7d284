"""DuckDB reference queries for :mod:`tacitrec.plans.preparation`."""

from tacitrec.plans.ingestion_sql import (
    ARTIST_NAMES,
    CLIP_COUNTS,
    PLAY_COUNTS,
    VIDEO_TITLES,
    VIEW_COUNTS,
    WATCH_TIME,
)

DEDUPLICATED_REPORTS = "SELECT DISTINCT * FROM view_log"
IDENTIFIED_REPORTS = (
    f"{DEDUPLICATED_REPORTS} WHERE user_id IS NOT NULL AND video_id IS NOT NULL"
)
WATCHED_PAIRS = f"SELECT DISTINCT user_id, video_id FROM ({IDENTIFIED_REPORTS})"

ALL_FEEDBACK = f"""
    SELECT 'view_count_lines' AS feed, user_id, video_id AS item_id, view_count::DOUBLE AS strength
    FROM ({VIEW_COUNTS})
    UNION ALL SELECT 'watch_time_lines', user_id, video_id, strength FROM ({WATCH_TIME})
    UNION ALL SELECT 'clip_count_lines', user_id, clip_id, play_count FROM ({CLIP_COUNTS})
    UNION ALL SELECT 'play_count_lines', user_id, artist_id, play_count FROM ({PLAY_COUNTS})
"""

MATRIX_PROFILES = f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY feed, user_id) AS user_lines,
               count(*) OVER (PARTITION BY feed, item_id) AS item_lines,
               row_number() OVER (PARTITION BY feed, user_id, item_id) AS nth
        FROM ({ALL_FEEDBACK})
    ),
    feeds (feed) AS (
        VALUES ('view_count_lines'), ('watch_time_lines'), ('clip_count_lines'),
               ('play_count_lines')
    )
    SELECT feed, count(nth) AS lines, count(DISTINCT user_id) AS user_count,
           count(DISTINCT item_id) AS item_count, count(*) FILTER (nth = 1) AS pair_count,
           count(*) FILTER (nth = 2) AS repeated_pairs,
           count(*) FILTER (strength <= 0) AS nonpositive_lines,
           coalesce(max(user_lines), 0) AS max_user_lines,
           coalesce(max(item_lines), 0) AS max_item_lines,
           pair_count / nullif(user_count * item_count, 0) AS density
    FROM feeds LEFT JOIN counted USING (feed) GROUP BY feed
"""

CATALOG_GAPS = f"""
    WITH titles AS (
        SELECT false AS music, video_id AS id, max(title) AS title FROM ({VIDEO_TITLES}) GROUP BY id
        UNION ALL SELECT true, artist_id, max(name) FROM ({ARTIST_NAMES}) GROUP BY artist_id
    )
    SELECT feed, item_id, if(title IS NULL, 'missing', 'empty') AS gap, count(*) AS lines,
           count(DISTINCT user_id) AS users
    FROM ({ALL_FEEDBACK}) LEFT JOIN titles ON id = item_id AND music = (feed = 'play_count_lines')
    WHERE coalesce(title, '') = '' GROUP BY ALL
"""

WATCHED_SETS = f"""
    SELECT user_id, list(video_id ORDER BY video_id) AS video_ids, count(*) AS videos
    FROM ({WATCHED_PAIRS}) GROUP BY user_id
"""

REQUESTERS_VIEW_COUNTS = f"""
    SELECT * FROM ({VIEW_COUNTS}) WHERE user_id IN (SELECT user_id FROM recommendation_requests)
"""

REQUESTERS_TITLES = f"""
    SELECT user_id, line_no AS title_line, video_id, title
    FROM ({WATCHED_PAIRS}) JOIN ({VIDEO_TITLES}) USING (video_id)
    WHERE user_id IN (SELECT user_id FROM recommendation_requests)
"""

ARTIST_POOL = f"""
    SELECT artist_id, row_number() OVER (ORDER BY artist_id) - 1 AS idx
    FROM ({PLAY_COUNTS}) GROUP BY artist_id
"""

MERGED_VIEW_TOTALS = f"""
    SELECT user_id, video_id, coalesce(sum(view_count), 0)::BIGINT AS view_count,
           coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds,
           max(viewed_at) AS last_viewed_at,
           CASE WHEN count(line_no) = 0 THEN 'inserted' WHEN count(log_id) = 0 THEN 'unchanged'
                ELSE 'updated' END AS change
    FROM (({VIEW_COUNTS}) UNION ALL BY NAME ({IDENTIFIED_REPORTS})) GROUP BY user_id, video_id
"""
