"""DuckDB SQL equivalents of the results of :mod:`tacitrec.plans.training`."""

MODEL_SUMMARY = """
    WITH vectors AS (
        SELECT 'user' AS side, user_id AS id, features FROM user_factors
        UNION ALL SELECT 'video', video_id, features FROM video_factors
    ),
    elements AS (
        SELECT side, id, generate_subscripts(features, 1)::INT AS dimension,
               unnest(features)::DOUBLE AS x
        FROM vectors
    )
    SELECT side, dimension, count(*) AS vectors, min(id) AS min_id, max(id) AS max_id,
           sum(x) AS total, sum(x * x) AS total_squares
    FROM elements GROUP BY side, dimension
"""
