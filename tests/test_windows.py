"""Tests for window operators and row indexing, including skewed keys split across partitions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tacitrec.operators.indexing import index_by
from tacitrec.operators.windows import (
    find_hot_keys,
    top_n_per_group,
    with_adjacent_row,
    with_running_total,
)
from tacitrec.runtime.limits import HOT_KEY_ROWS
from tests.support import create_df, collect_sorted_rows, settings

GROUP_SIZES = {"hot": 150, "warm": 90, "mild": 30, "pair": 2, "single": 1}


def value_at(step):
    return step * step % 11


@pytest.fixture
def rows(spark):
    values = [
        (key, step, value_at(step))
        for key, size in GROUP_SIZES.items()
        for step in range(size)
    ]
    random.Random(0).shuffle(values)
    return create_df(spark, "key string, step int, value int", values)


def test_hot_keys_exceed_row_limit_and_average_partition_size(spark, rows):
    with settings(spark, {HOT_KEY_ROWS.setting: 100}):
        assert find_hot_keys(rows, "key") == ["hot"]
        assert find_hot_keys(rows, "key", weight=10) == ["hot", "warm"]


@pytest.mark.parametrize("following", [False, True])
def test_adjacent_rows_do_not_cross_key_boundaries(rows, any_limits, following):
    adjacent_df = with_adjacent_row(
        rows, "key", ["step"], ["step"], following=following
    )

    offset = 1 if following else -1
    assert {(row.key, row.step): row.neighbour for row in adjacent_df.collect()} == {
        (key, step): (step + offset,) if 0 <= step + offset < size else None
        for key, size in GROUP_SIZES.items()
        for step in range(size)
    }


def test_running_totals_accumulate_across_range_partitions(rows, any_limits):
    totals_df = with_running_total(rows, "key", ["step"], F.col("value"))
    assert collect_sorted_rows(
        totals_df.select("key", "step", "running_total")
    ) == sorted(
        (key, step, total)
        for key, size in GROUP_SIZES.items()
        for step, total in enumerate(itertools.accumulate(map(value_at, range(size))))
    )


@pytest.mark.parametrize("order", ["step", "key"], ids=["distinct", "all ties"])
def test_hot_key_is_sorted_across_multiple_partitions(spark, rows, tiny_limits, order):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_running_total(
            rows.repartition(8, "step"), "key", [order], F.lit(1)
        )
        hot_rows = (
            numbered_df.withColumn("task", F.spark_partition_id())
            .filter("key = 'hot'")
            .collect()
        )

    assert len({row.task for row in hot_rows}) > 1
    assert sorted(row.running_total for row in hot_rows) == list(
        range(1, GROUP_SIZES["hot"] + 1)
    )


def test_top_n_per_group_keeps_all_rows_of_small_groups(rows):
    top_df = top_n_per_group(rows, ["key"], [F.desc("step")], 2).select(
        "key", "position", "step"
    )
    assert collect_sorted_rows(top_df.filter(~F.col("key").isin("warm", "mild"))) == [
        ("hot", 1, 149),
        ("hot", 2, 148),
        ("pair", 1, 1),
        ("pair", 2, 0),
        ("single", 1, 0),
    ]


def test_index_is_contiguous_across_range_partitions(spark, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        indexed = index_by(rows, "key", F.desc("step"))

    expected = [
        (key, step)
        for key in sorted(GROUP_SIZES)
        for step in reversed(range(GROUP_SIZES[key]))
    ]
    assert indexed.size == len(expected)
    assert collect_sorted_rows(indexed.rows.select("idx", "key", "step")) == [
        (idx, *row) for idx, row in enumerate(expected)
    ]
