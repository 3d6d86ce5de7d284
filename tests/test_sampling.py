"""Data splits and negative samples are unbiased and deterministic for a given seed."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tacitrec.functions.randomness import uniform_index
from tacitrec.operators import sampling
from tacitrec.plans import ingestion_sql, preparation
from tests.support import PAIRS_SCHEMA, fetch_rows, create_df, collect_sorted_rows

POOL = [5 * item for item in range(30)]
# Positives per user range from a single item to the entire pool.
POSITIVES = {user: set((POOL * 2)[user % 7 :][: 1 + user % 30]) for user in range(90)}


def held_out_lines(lines_df, seed):
    split_df = sampling.with_holdout(lines_df, seed=seed)
    return {row.line_no for row in split_df.filter("held_out").collect()}


def test_split_holds_out_ten_percent_regardless_of_partitioning(spark):
    lines_df = spark.range(20_000).toDF("line_no")

    held_out = held_out_lines(lines_df, seed=1)

    assert abs(len(held_out) - 2000) < 200
    assert abs(sum(line_no < 10_000 for line_no in held_out) - 1000) < 150
    assert held_out_lines(lines_df.repartition(7), seed=1) == held_out
    assert abs(len(held_out_lines(lines_df, seed=2) & held_out) - 200) < 70


def test_fold_sizes_are_balanced(spark):
    folds_df = sampling.with_folds(spark.range(10_000).toDF("line_no"), 5)
    assert dict(folds_df.groupBy("fold").count().collect()) == pytest.approx(
        dict.fromkeys(range(1, 6), 2000), abs=200
    )


def test_saved_split_assigns_each_line_to_exactly_one_partition(spark, odd_data):
    split_df = preparation.holdout_split(spark, odd_data)

    valid_rows = fetch_rows(odd_data, ingestion_sql.VIEW_COUNTS)
    assert collect_sorted_rows(split_df.drop("held_out")) == sorted(
        row[:4] for row in valid_rows
    )
    partition_dirs = {path.split("/")[-2] for path in split_df.inputFiles()}
    assert partition_dirs == {"held_out=true", "held_out=false"}


def reference_negative_samples(spark, positives, seed):
    attempts = create_df(
        spark,
        "user_id bigint, attempt bigint",
        [(user, attempt) for user in positives for attempt in range(len(POOL))],
    ).withColumn(
        "idx", uniform_index(len(POOL), "negative", seed, "user_id", "attempt")
    )
    negatives = defaultdict(list)
    for user, _, idx in collect_sorted_rows(attempts):
        if POOL[idx] not in positives[user] and len(negatives[user]) < len(
            positives[user]
        ):
            negatives[user].append(POOL[idx])
    return [
        (user, *sample)
        for user, items in negatives.items()
        for sample in enumerate(items, start=1)
    ]


def draw(spark, positives, seed, **options):
    pairs = create_df(
        spark,
        PAIRS_SCHEMA,
        [(user, item) for user in positives for item in positives[user]],
    )
    item_pool = sampling.build_item_pool(create_df(spark, "item_id bigint", zip(POOL)))
    return collect_sorted_rows(
        sampling.sample_negative_items(pairs, item_pool, seed, **options)
    )


@pytest.mark.parametrize("margin", [0, 5])
def test_negatives_match_sequential_rejection_sampling(spark, any_limits, margin):
    assert draw(spark, POSITIVES, 7, margin=margin) == reference_negative_samples(
        spark, POSITIVES, 7
    )


def test_hot_user_samples_are_numbered_consecutively_across_tasks(spark, tiny_limits):
    positives = {1: set(POOL[:13]), 2: set(POOL[:1]), 3: set(POOL[5:7])}
    assert draw(spark, positives, 7) == reference_negative_samples(spark, positives, 7)


def test_negatives_are_uniform_over_unseen_items(spark):
    positives = spark.range(20_000).select(
        F.col("id").alias("user_id"), F.least(F.col("id"), F.lit(20)).alias("item_id")
    )

    negatives = sampling.sample_negative_items(
        positives, sampling.build_item_pool(positives)
    )

    counts = Counter(
        row.item_id for row in negatives.filter(F.col("user_id") >= 20).collect()
    )
    assert counts == pytest.approx(dict.fromkeys(range(20), 999), abs=150)


def test_negatives_exclude_artists_played_by_user(spark, sample_data):
    played = {row[1:3] for row in fetch_rows(sample_data, ingestion_sql.PLAY_COUNTS)}

    negatives = collect_sorted_rows(preparation.sample_negatives(spark, sample_data))

    assert negatives and not {(user, artist) for user, _, artist in negatives} & played
    assert {artist for _, _, artist in negatives} <= {artist for _, artist in played}
    assert Counter(user for user, _, _ in negatives) <= Counter(
        user for user, _ in played
    )
