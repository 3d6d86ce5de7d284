"""A small edge-case dataset for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

HOT_USER, HOT_VIDEO = 7, 103
USERS = [-3, 0, *range(1, 25), 2**31 - 1]
WIDE_USERS = [2**40, 2**40 + 2**32]
VIDEOS = [-1, *range(100, 130)]
START_TIME = datetime(2024, 3, 30)

BAD_FIELDS = [
    "",
    " 7",
    "7 ",
    "7.5",
    "1e1",
    "x",
    "\\N",
    "NaN",
    "Infinity",
    "３",
    "2147483648",
    "1d",
]


def write(folder, tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def part(table, part_index, num_parts):
    return table.take(pa.array(range(part_index, len(table), num_parts), pa.int64()))


def add_file(folder, name, part_index, rows):
    """Atomically add a file to a table's folder, so that no stream reads a partial file."""
    temp_path = folder / f"{name}.parquet" / f".part-{part_index}"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, temp_path)
    temp_path.rename(temp_path.with_name(f"part-{part_index}.parquet"))


def edge_case_tables():
    rng = random.Random(1)
    return {
        "view_count_lines": _feedback_lines(rng, "\t", 4),
        "watch_time_lines": _feedback_lines(rng, "\t", 3),
        "clip_count_lines": _feedback_lines(rng, ",", 3),
        "play_count_lines": _feedback_lines(rng, " ", 3),
        "video_title_lines": _catalog_lines(),
        "artist_name_lines": _catalog_lines(),
        "artist_alias_lines": _alias_lines(),
        "view_log": _view_log(rng),
        "recommendation_requests": _requests(rng),
        "user_factors": _factors(rng, "user_id", [*USERS[:20], WIDE_USERS[0], 999]),
        "video_factors": _factors(rng, "video_id", [*VIDEOS[:26], 999]),
    }


def _skewed_choice(rng, hot_key, keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(keys)


def _lines_table(lines):
    rows = [{"line_no": 3 * i + 1, "line": line} for i, line in enumerate(lines)]
    random.Random(2).shuffle(rows)
    return pa.Table.from_pylist(rows)


def _feedback_lines(rng, delimiter, width):
    def make_fields():
        user = _skewed_choice(rng, HOT_USER, USERS)
        item = _skewed_choice(rng, HOT_VIDEO, VIDEOS)
        count = rng.choice([-2, 0, 1, 1, 1, 2, 3, 40])
        return [str(value) for value in (user, item, count, 2**31 - 1)][:width]

    lines = [make_fields() for _ in range(300)]
    for bad_index in range(width):
        for bad_value in BAD_FIELDS:
            lines.append(
                [
                    bad_value if i == bad_index else value
                    for i, value in enumerate(make_fields())
                ]
            )
    lines += [
        [],
        [""] * width,
        make_fields()[:-1],
        [*make_fields(), "9"],
        [*make_fields(), "", ""],
    ]
    lines += [
        ["+007", "0103", "-0", "5"][:width],
        ["user", "item", "count", "time"][:width],
    ]
    return _lines_table([delimiter.join(line) for line in lines])


def _catalog_lines():
    valid_lines = [f"{video}\tTitle {video}" for video in VIDEOS[:20]]
    edge_cases = [
        "103\t 영화\x01 ",
        "103\tTitle 103",
        "104\ta\tb",
        "120\t",
        "121\t ",
        "122\t\tb",
        "123",
    ]
    return _lines_table(
        [
            *valid_lines,
            *edge_cases,
            "124\t é\t",
            "x\ty",
            "\tz",
            " 125\tpadded",
            "",
            "\t",
        ]
    )


def _alias_lines():
    chain = [f"{video}\t{video + 1}" for video in range(105, 124)]
    cycles = ["125\t126", "126\t127", "127\t125", "128\t125", "129\t129", "-1\t129"]
    overrides = [
        "100\t101",
        "100\t103",
        "0100\t103",
        "100\tx",
        "101\t103",
        "102\t103\textra",
    ]
    return _lines_table(
        [*chain, *cycles, *overrides, "\t103", "\t1\t2", "", "\t", "104", "104\t"]
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.05 else value


def _random_timestamp(rng):
    return START_TIME + timedelta(hours=6 * rng.randrange(48))


def _table_with_duplicates(rng, rows, schema):
    rows = [*rows, *rng.choices(rows, k=len(rows) // 10), *[rows[0]] * 30]
    rng.shuffle(rows)
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )


def _view_log(rng):
    rows = [(10**10 + i, HOT_USER, VIDEOS[i], 1, 1, START_TIME) for i in range(9)]
    for i in range(100, 700):
        values = (
            _skewed_choice(rng, HOT_USER, USERS + WIDE_USERS),
            _skewed_choice(rng, HOT_VIDEO, VIDEOS),
            rng.choice([-1, 0, 1, 1, 1, 2, 300]),
            rng.choice([0, 60, 2**31 - 1]),
            _random_timestamp(rng),
        )
        rows.append((10**10 + i, *(_maybe_null(rng, value) for value in values)))
    schema = dict.fromkeys(["log_id", "user_id", "video_id"], pa.int64())
    schema |= dict.fromkeys(["view_count", "watch_seconds"], pa.int32())
    return _table_with_duplicates(rng, rows, schema | {"viewed_at": pa.timestamp("us")})


def _requests(rng):
    rows = [
        (
            request_id,
            _maybe_null(rng, _skewed_choice(rng, HOT_USER, USERS + WIDE_USERS)),
            rng.choice([None, -1, 0, 1, 3, 3, 3, 3, 2**31 - 1]),
            _random_timestamp(rng),
        )
        for request_id in range(120)
    ]
    schema = {"request_id": pa.int64(), "user_id": pa.int64(), "how_many": pa.int32()}
    return _table_with_duplicates(
        rng, rows, schema | {"requested_at": pa.timestamp("us")}
    )


def _factors(rng, id_col, ids):
    vectors = [[rng.gauss(0, 0.5) for _ in range(10)] for _ in ids]
    vectors[2] = vectors[11] = [0.0] * 10
    vectors[5] = vectors[6] = vectors[17] = vectors[3]
    vectors[9] = [2 * value for value in vectors[3]]
    return pa.table(
        {id_col: ids, "features": pa.array(vectors, pa.list_(pa.float32()))}
    )
