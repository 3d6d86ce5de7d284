"""Approximate results stay within their stated error bounds."""

import bisect
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tacitrec.operators import profiles, similarity
from tacitrec.operators.factors import FactorModel, Factors
from tacitrec.operators.recommend import calibrate_alignment
from tacitrec.operators.search import search_blocks
from tacitrec.plans import (
    artists,
    artists_sql,
    preparation,
    preparation_sql,
    recommending,
    recommending_sql,
    related,
)
from tests.support import factors, fetch_rows, collect_sorted_rows, settings


def neighbour_recall(neighbours_df, vectors, how_many):
    """Assert that neighbour lists are complete, sorted and correctly scored; return their recall."""
    ids = [key for key, vector in vectors.items() if np.any(vector)]
    unit_vectors = np.array(
        [vectors[key] / np.linalg.norm(vectors[key]) for key in ids]
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    index_by_id = {key: index for index, key in enumerate(ids)}
    neighbours_by_id = defaultdict(list)
    for key, rank, neighbour_id, cosine in collect_sorted_rows(neighbours_df):
        assert abs(cosine - cosines[index_by_id[key], index_by_id[neighbour_id]]) < 1e-9
        assert rank == len(neighbours_by_id[key]) + 1
        neighbours_by_id[key].append((neighbour_id, cosine))
    assert neighbours_by_id.keys() == index_by_id.keys()
    hits = 0
    for key, neighbours in neighbours_by_id.items():
        neighbour_ids, scores = zip(*neighbours)
        assert len(set(neighbour_ids)) == how_many and np.all(np.diff(scores) <= 1e-9)
        hits += np.sum(
            np.array(scores) >= np.sort(cosines[index_by_id[key]])[-how_many] - 1e-9
        )
    return hits / (how_many * len(ids))


@pytest.mark.parametrize("shape", ["even", "clustered with copies"])
def test_approximate_neighbours_have_high_recall(spark, shape):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(3000, 10))
    if shape != "even":
        matrix = 0.2 * matrix + rng.normal(size=(6, 10))[rng.integers(6, size=3000)]
        matrix[::3], matrix[1::100] = matrix[0], 0
    vectors = dict(enumerate(matrix))

    neighbours_df = similarity.find_approximate_neighbours(
        factors(spark, vectors), 5, recall=0.9
    )

    assert neighbour_recall(neighbours_df, vectors, 5) >= 0.85


def test_similar_user_search_prunes_pairs_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    def search_blocks_spy(probes_df, members_df):
        pair_counts.append(probes_df.select("block").join(members_df, "block").count())
        return search_blocks(probes_df, members_df)

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pair_counts = []
    vectors = {
        user: np.array(vector)
        for user, vector in fetch_rows(data_dir, "FROM user_factors")
    }
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        repartitioned = Factors(factors(spark, vectors).table.repartition(5))
        expected = collect_sorted_rows(
            similarity.find_approximate_neighbours(repartitioned, 10)
        )
    monkeypatch.setattr(similarity, "search_blocks", search_blocks_spy)

    neighbours_df = related.approx_similar_users(spark, data_dir)

    assert (
        collect_sorted_rows(neighbours_df) == expected
        and neighbour_recall(neighbours_df, vectors, 10) >= 0.85
    )
    assert sum(pair_counts) < 0.5 * len(vectors) ** 2


def test_neighbours_are_exact_when_users_fit_in_one_cell(spark, odd_data):
    vectors = {
        user: np.array(vector)
        for user, vector in fetch_rows(odd_data, "FROM user_factors")
    }
    assert (
        neighbour_recall(related.approx_similar_users(spark, odd_data), vectors, 10)
        == 1
    )


def test_approximate_recommendations_have_high_recall(spark, sample_data):
    exact = fetch_rows(sample_data, recommending_sql.TOP_TEN)

    approximate = collect_sorted_rows(
        recommending.approx_recommend_all_users(spark, sample_data)
    )

    assert [row[:2] for row in approximate] == sorted(row[:2] for row in exact)
    hits = {(row[0], *row[2:]) for row in approximate} & {
        (row[0], *row[2:]) for row in exact
    }
    assert len(hits) >= 0.95 * len(exact)


def test_recall_stays_high_when_video_vectors_have_equal_norms(spark, monkeypatch):
    user_vectors, video_vectors = np.random.default_rng(5).normal(size=(2, 1000, 4))
    video_vectors /= np.linalg.norm(video_vectors, axis=1, keepdims=True)
    model = FactorModel(
        *(
            factors(spark, dict(enumerate(matrix)))
            for matrix in (user_vectors, video_vectors)
        )
    )
    monkeypatch.setattr(recommending.Dataset, "model", lambda _: model)
    score_thresholds = np.sort(user_vectors @ video_vectors.T)[:, -10]

    recommendations = recommending.approx_recommend_all_users(spark, "unused").collect()

    assert len(recommendations) == 10 * len(user_vectors)
    assert (
        np.mean(
            [
                row.score >= score_thresholds[row.user_id] - 1e-9
                for row in recommendations
            ]
        )
        >= 0.95
    )


def test_search_stays_approximate_when_calibration_succeeds(spark, sample_data):
    assert calibrate_alignment(recommending.Dataset(spark, sample_data).model(), 10) < 1


def test_small_audiences_are_estimated_exactly(spark, odd_data):
    exact_sql = f"""
        SELECT artist_id, count(*), count(DISTINCT user_id) FROM ({artists_sql.RESOLVED_PLAYS})
        GROUP BY artist_id ORDER BY artist_id
    """
    assert collect_sorted_rows(
        artists.approx_artist_audiences(spark, odd_data)
    ) == fetch_rows(odd_data, exact_sql)


def test_large_audiences_are_estimated_within_five_percent(spark):
    listeners_df = spark.range(600_000).selectExpr("id div 2 AS user_id")
    plays_df = listeners_df.withColumn(
        "item_id", F.floor(F.log10(F.col("user_id") + 1))
    )
    for item in profiles.estimated_audiences(plays_df).collect():
        assert item.users == pytest.approx(item.lines / 2, rel=0.05)


def test_quantiles_are_observed_strengths_within_rank_tolerance(spark, sample_data):
    strengths = defaultdict(list)
    for feed, _, _, strength in fetch_rows(
        sample_data, f"{preparation_sql.ALL_FEEDBACK} ORDER BY 4"
    ):
        strengths[feed].append(strength)

    estimates = collect_sorted_rows(
        preparation.approx_strength_quantiles(spark, sample_data)
    )

    assert len(estimates) == 16
    for feed, quantile, row_count, strength in estimates:
        assert row_count == len(strengths[feed]) and strength in strengths[feed]
        assert (
            bisect.bisect_left(strengths[feed], strength)
            <= (quantile + 0.0005) * row_count + 1
        )
        assert (
            bisect.bisect_right(strengths[feed], strength)
            >= (quantile - 0.0005) * row_count - 1
        )


def test_quantiles_stay_accurate_when_many_summaries_are_merged(spark):
    # Multiplication modulo a prime permutes the range, so each value equals its rank.
    row_count = 1_000_003
    strengths_df = spark.range(0, row_count, 1, 50).selectExpr(
        f"id * 7919 % {row_count} AS strength"
    )
    for estimate in profiles.strength_quantiles(
        strengths_df, [0.5, 0.9, 0.999]
    ).collect():
        assert estimate.strength / row_count == pytest.approx(
            estimate.quantile, abs=0.0005
        )


def test_empty_feeds_have_no_quantiles(spark, empty_data):
    assert preparation.approx_strength_quantiles(spark, empty_data).isEmpty()
