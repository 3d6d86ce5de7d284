"""DuckDB reference queries for :mod:`tacitrec.plans.artists`."""

from tacitrec.plans.ingestion_sql import ARTIST_NAMES, CURRENT_ALIASES, PLAY_COUNTS

RESOLVED_PLAYS = f"""
    SELECT p.line_no, user_id, p.artist_id AS played_id,
           coalesce(canonical_id, p.artist_id) AS artist_id, play_count
    FROM ({PLAY_COUNTS}) p LEFT JOIN ({CURRENT_ALIASES}) a ON p.artist_id = a.alias_id
"""

ALIAS_COLLISIONS = f"""
    SELECT user_id, artist_id, list_sort(list(DISTINCT played_id)) AS played_ids,
           count(*) AS lines, sum(play_count)::BIGINT AS play_count
    FROM ({RESOLVED_PLAYS}) GROUP BY user_id, artist_id HAVING count(DISTINCT played_id) > 1
"""

ALIAS_CHAIN_ROOTS = f"""
    WITH RECURSIVE aliases AS ({CURRENT_ALIASES}),
    onward AS (SELECT alias_id, canonical_id FROM aliases WHERE alias_id <> canonical_id),
    walks (alias_id, reached, passed) AS (
        SELECT alias_id, alias_id, []::BIGINT[] FROM aliases
        UNION ALL
        SELECT w.alias_id, o.canonical_id, list_append(w.passed, w.reached)
        FROM walks w JOIN onward o ON w.reached = o.alias_id
        WHERE NOT list_contains(w.passed, w.reached)
    ),
    roots AS (SELECT * FROM walks WHERE reached NOT IN (SELECT alias_id FROM onward))
    SELECT alias_id, reached AS root_id, len(passed)::INT AS hops, reached IS NULL AS looped
    FROM aliases LEFT JOIN roots USING (alias_id)
"""

ARTIST_PLAY_CHART = f"""
    WITH totals AS (
        SELECT artist_id, sum(play_count)::BIGINT AS play_count,
               count(DISTINCT user_id) AS listeners
        FROM ({RESOLVED_PLAYS}) GROUP BY artist_id
    ),
    latest AS (SELECT artist_id, arg_max(name, line_no) AS name FROM ({ARTIST_NAMES}) GROUP BY 1)
    SELECT row_number() OVER (ORDER BY play_count DESC, artist_id)::INT AS position,
           artist_id, name, play_count, listeners
    FROM totals LEFT JOIN latest USING (artist_id) QUALIFY position <= 100
"""

NAME_AND_ALIAS_COUNTS = f"""
    SELECT (SELECT count(*) FROM ({ARTIST_NAMES})) AS name_lines,
           (SELECT count(*) FROM ({CURRENT_ALIASES})) AS aliases
"""
