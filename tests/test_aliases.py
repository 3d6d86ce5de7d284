"""Tests for alias resolution, collision detection and alias chains."""

import pyarrow as pa
import pytest

from tacitrec.operators import aliases
from tacitrec.plans import artists
from tests import datasets
from tests.support import (
    INTERACTIONS_SCHEMA,
    create_df,
    collect_sorted_rows,
    count_shuffled_rows,
    settings,
)

ALIASES_SCHEMA = "alias_id bigint, canonical_id bigint"


def test_resolves_one_hop_using_latest_alias(spark):
    aliases_df = create_df(
        spark,
        f"line_no int, {ALIASES_SCHEMA}",
        [(4, 8, 2), (1, 5, 6), (2, 6, 7), (3, 8, 1)],
    )
    plays_df = create_df(
        spark, INTERACTIONS_SCHEMA, [(1, 5, 3), (1, 6, 2), (1, 7, 4), (2, 8, 1)]
    )

    resolved_df = aliases.resolve(plays_df, aliases.current_aliases(aliases_df))

    assert collect_sorted_rows(resolved_df) == [
        (1, 6, 3, 5),
        (1, 7, 2, 6),
        (1, 7, 4, 7),
        (2, 2, 1, 8),
    ]
    assert collect_sorted_rows(aliases.find_collisions(resolved_df)) == [
        (1, 7, [6, 7], 2, 6)
    ]


def test_shuffles_only_collision_candidates_once(spark, tmp_path):
    # The plays and the alias are synthetic test data.
    plays = [f"{user} {artist} 1" for user in range(100) for artist in range(10)]
    exports = {
        "play_count_lines": plays + ["0 1 1"] * 500,
        "artist_alias_lines": ["1\t2"],
    }
    tables = {
        name: pa.table({"line_no": range(len(lines)), "line": lines})
        for name, lines in exports.items()
    }
    collisions_df = artists.alias_collisions(spark, datasets.write(tmp_path, tables))

    assert count_shuffled_rows(spark, collisions_df.collect) < 110
    other_user_rows = [(user, 2, [1, 2], 2, 2) for user in range(1, 100)]
    assert collect_sorted_rows(collisions_df) == [
        (0, 2, [1, 2], 502, 502),
        *other_user_rows,
    ]


@pytest.mark.parametrize("buckets", [1, 1000])
def test_edge_case_collisions_are_independent_of_bucket_count(spark, buckets):
    aliases_df = create_df(
        spark, ALIASES_SCHEMA, [(5, 6), (4, 6), (6, 7), (8, 8), (9, None), (None, 3)]
    )
    rows = [
        (1, 5, 3),
        (1, 5, 3),
        (1, 4, -1),
        (1, 4, None),
        (1, 6, 0),
        (2, 5, 1),
        (2, 5, 1),
    ]
    rows += [
        (None, 6, None),
        (None, 7, None),
        (3, None, 1),
        (3, 3, 1),
        (3, 8, 1),
        (3, 9, 1),
    ]

    def collect_collisions(plays, current_aliases_df):
        resolved_df = aliases.resolve(
            create_df(spark, INTERACTIONS_SCHEMA, plays), current_aliases_df
        )
        return collect_sorted_rows(
            aliases.find_collisions(
                aliases.collision_candidates(resolved_df, current_aliases_df)
            )
        )

    with settings(spark, {"spark.tacitrec.driverValues": buckets}):
        assert collect_collisions(rows, aliases_df) == [
            (1, 6, [4, 5], 4, 5),
            (None, 7, [6, 7], 2, None),
        ]
        assert (
            collect_collisions([], aliases_df)
            == collect_collisions(rows, aliases_df.limit(0))
            == []
        )


def test_finds_roots_of_long_chains_and_flags_cycles(spark):
    chain = {alias: alias + 1 for alias in range(300)}
    cycle = {1000 + step: 1000 + (step + 1) % 8 for step in range(8)}
    alias_map = chain | cycle | {999: 1000, 2000: 2000, 2001: 2000}

    roots_df = aliases.find_chain_roots(
        create_df(spark, ALIASES_SCHEMA, alias_map.items())
    )

    expected = {alias: (300, 300 - alias, False) for alias in chain}
    expected |= dict.fromkeys([999, *cycle], (None, None, True))
    expected |= {2000: (2000, 0, False), 2001: (2000, 1, False)}
    assert {row.alias_id: row[1:] for row in roots_df.collect()} == expected
