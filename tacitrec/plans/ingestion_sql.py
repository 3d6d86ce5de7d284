"""DuckDB reference queries for :mod:`tacitrec.plans.ingestion`."""


def _split_fields(table: str, delimiter: str = "chr(9)") -> str:
    fields = f"string_split(rtrim(line, {delimiter}), {delimiter})"
    return f"(SELECT line_no, line, {fields} AS f FROM {table})"


def _parse_int(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS INT) END"


def _id(field: str) -> str:
    return f"({_parse_int(field)})::BIGINT"


def _trim(field: str) -> str:
    return rf"regexp_replace({field}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_number(field: str) -> str:
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({_trim(field)} AS DOUBLE)"
    is_number = (
        f"regexp_full_match({_trim(field)}, '{decimal_pattern}') AND isfinite({value})"
    )
    return f"CASE WHEN {is_number} THEN {value} END"


def _parse_truncated_id(field: str) -> str:
    return f"TRY_CAST(trunc({_parse_number(field)}) AS INT)::BIGINT"


def _drop_nulls(query: str) -> str:
    return f"SELECT * FROM ({query}) WHERE COLUMNS(*) IS NOT NULL"


VIEW_COUNTS = _drop_nulls(f"""
    SELECT line_no, {_id("f[1]")} AS user_id, {_id("f[2]")} AS video_id,
           {_parse_int("f[3]")} AS view_count, {_parse_int("f[4]")} AS watch_seconds
    FROM {_split_fields("view_count_lines")} WHERE len(f) = 4
""")

VIEW_RATINGS = _drop_nulls(f"""
    SELECT line_no, {_id("f[1]")} AS user_id, {_id("f[2]")} AS video_id,
           {_parse_number("f[3]")} AS strength
    FROM {_split_fields("view_count_lines")} WHERE len(f) = 4
""")

WATCH_TIME = _drop_nulls(f"""
    SELECT line_no, {_parse_truncated_id("f[1]")} AS user_id, {_parse_truncated_id("f[2]")} AS video_id,
           {_parse_number("f[3]")} * 10 AS strength
    FROM {_split_fields("watch_time_lines")} WHERE len(f) = 3
""")

PLAY_COUNTS = _drop_nulls(f"""
    SELECT line_no, {_id("f[1]")} AS user_id, {_id("f[2]")} AS artist_id,
           {_parse_int("f[3]")} AS play_count
    FROM {_split_fields("play_count_lines", "' '")} WHERE len(f) = 3
""")

CLIP_COUNTS = _drop_nulls(f"""
    SELECT line_no, {_id("f[1]")} AS user_id, {_id("f[2]")} AS clip_id,
           {_parse_int("f[3]")} AS play_count
    FROM {_split_fields("clip_count_lines", "','")} WHERE len(f) = 3
""")

VIDEO_TITLES = _drop_nulls(f"""
    SELECT line_no, {_id("f[1]")} AS video_id, {_trim("f[2]")} AS title,
           len(f) = 2 AS exact_fields
    FROM {_split_fields("video_title_lines")}
""")

CLIP_TITLES = f"SELECT line_no, video_id AS clip_id, title FROM ({VIDEO_TITLES}) WHERE exact_fields"

ARTIST_NAMES = _drop_nulls(f"""
    SELECT line_no, {_id("line[:tab - 1]")} AS artist_id, {_trim("line[tab + 1:]")} AS name
    FROM (SELECT *, strpos(line, chr(9)) AS tab FROM artist_name_lines) WHERE tab > 1
""")

ALIAS_LINES = _drop_nulls(f"""
    SELECT line_no, {_id("f[1]")} AS alias_id, {_id("f[2]")} AS canonical_id, len(f) AS fields
    FROM {_split_fields("artist_alias_lines")}
""")

TWO_FIELD_ALIAS_LINES = (
    f"SELECT * EXCLUDE (fields) FROM ({ALIAS_LINES}) WHERE fields = 2"
)

CURRENT_ALIASES = f"""
    SELECT alias_id, arg_max(canonical_id, line_no) AS canonical_id, max(line_no) AS line_no,
           count(*) AS lines, count(DISTINCT canonical_id) AS targets
    FROM ({ALIAS_LINES}) GROUP BY alias_id
"""

FIRST_CLIP_COUNTS = f"{CLIP_COUNTS} ORDER BY line_no LIMIT 20"


def _validation_counts_sql(
    table: str, accepted_sql: str, drop_condition: str, delimiter: str = "chr(9)"
) -> str:
    return f"""
        SELECT '{table}' AS feed, count(*) AS lines, count(*) FILTER (ok) AS accepted,
               count(*) FILTER (NOT ok AND noise) AS dropped,
               count(*) FILTER (NOT ok AND NOT noise) AS fatal,
               min(line_no) FILTER (NOT ok AND NOT noise) AS first_fatal_line
        FROM (
            SELECT line_no, line_no IN (SELECT line_no FROM ({accepted_sql})) AS ok, {drop_condition} AS noise
            FROM {_split_fields(table, delimiter)}
        )
    """


FEED_VALIDATION_COUNTS = " UNION ALL ".join(
    [
        _validation_counts_sql("view_count_lines", VIEW_COUNTS, "false"),
        _validation_counts_sql("watch_time_lines", WATCH_TIME, "false"),
        _validation_counts_sql("clip_count_lines", CLIP_COUNTS, "len(f) = 3", "','"),
        _validation_counts_sql("play_count_lines", PLAY_COUNTS, "false"),
        _validation_counts_sql("video_title_lines", VIDEO_TITLES, "true"),
        _validation_counts_sql("artist_name_lines", ARTIST_NAMES, "true"),
        _validation_counts_sql("artist_alias_lines", ALIAS_LINES, "f[1] = ''"),
    ]
)
