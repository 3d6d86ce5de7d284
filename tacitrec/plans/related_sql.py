"""Brute-force DuckDB reference queries for :mod:`tacitrec.plans.related`."""

from tacitrec.plans.preparation_sql import IDENTIFIED_REPORTS, WATCHED_PAIRS

SIMILAR_VIDEOS = """
    WITH vectors AS (
        SELECT video_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
        FROM video_factors WHERE norm > 0
    ),
    cosines AS (
        SELECT a.video_id, b.video_id AS similar_id,
               list_dot_product(a.v, b.v) / (a.norm * b.norm) AS cosine
        FROM vectors a JOIN vectors b ON a.video_id <> b.video_id
    )
    SELECT video_id,
           row_number() OVER (PARTITION BY video_id ORDER BY round(cosine, 9) DESC, similar_id)::INT
               AS position,
           similar_id, cosine
    FROM cosines QUALIFY position <= 10
"""

AUDIENCE_OVERLAPS = f"""
    WITH watched AS (
        SELECT *, count(*) OVER (PARTITION BY video_id) AS audience FROM ({WATCHED_PAIRS})
    ),
    shares AS (
        SELECT a.video_id, b.video_id AS other_id, count(*) AS shared_viewers,
               count(*) / (a.audience + b.audience - count(*)) AS jaccard
        FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.video_id <> b.video_id
        GROUP BY a.video_id, b.video_id, a.audience, b.audience
    )
    SELECT video_id,
           row_number() OVER (PARTITION BY video_id ORDER BY jaccard DESC, other_id)::INT
               AS position,
           other_id, shared_viewers, jaccard
    FROM shares QUALIFY position <= 10
"""

ADJACENT_VIEWS = f"""
    SELECT log_id, user_id, video_id, lag(log_id) OVER viewing AS previous_log_id,
           lag(video_id) OVER viewing AS previous_video_id
    FROM ({IDENTIFIED_REPORTS}) WHERE viewed_at IS NOT NULL
    WINDOW viewing AS (PARTITION BY user_id ORDER BY viewed_at, log_id)
    QUALIFY previous_log_id IS NOT NULL
"""

TOP_SUCCESSORS = f"""
    WITH moves AS (
        SELECT previous_video_id AS video_id, a.video_id AS next_id, count(*) AS transitions
        FROM ({ADJACENT_VIEWS}) a WHERE previous_video_id <> a.video_id GROUP BY 1, 2
    )
    SELECT video_id,
           row_number() OVER (PARTITION BY video_id ORDER BY transitions DESC, next_id)::INT
               AS position,
           next_id, transitions,
           transitions / sum(transitions) OVER (PARTITION BY video_id) AS share
    FROM moves QUALIFY position <= 5
"""
