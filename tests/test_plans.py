"""Tests for physical plans: predicate pushdown, column pruning and skew join handling."""

import re

import pytest
from pyspark.sql import functions as F

from tacitrec.operators import aliases, catalog, scoring
from tacitrec.operators.factors import FactorModel, Factors
from tacitrec.operators.interactions import filter_users
from tacitrec.plans import evaluation, preparation, recommending, related
from tests import datasets
from tests.support import settings

SMALL_SKEW_THRESHOLDS = {
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2000,
}


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def vectors(ids):
    return Factors(ids.withColumn("features", F.array(F.col("id") / 7)), rank=1)


def titles(ids):
    return ids.selectExpr(
        "id AS title_line", "id div 2 AS item_id", "string(id) AS title"
    )


def make_aliases(ids):
    return ids.selectExpr("id AS line_no", "id div 2 AS alias_id", "id AS canonical_id")


LOOKUPS = {
    "scores": (
        lambda df, ids: scoring.score(df, FactorModel(vectors(ids), vectors(ids))),
        2,
    ),
    "aliases": (
        lambda df, ids: aliases.resolve(df, aliases.current_aliases(make_aliases(ids))),
        1,
    ),
    "title lists": (lambda df, ids: catalog.with_title_lists(df, titles(ids)), 1),
    "gaps": (lambda df, ids: catalog.gaps(df, titles(ids)), 1),
    "chosen users": (
        lambda df, ids: filter_users(df, ids.toDF("user_id")).distinct(),
        1,
    ),
}


@pytest.mark.parametrize(("lookup", "joins"), LOOKUPS.values(), ids=LOOKUPS)
def test_skewed_partitions_are_split_in_every_join(spark, tiny_limits, lookup, joins):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS user_id",
        "if(id % 3 = 1, 0, id % 991) AS item_id",
        "xxhash64(id) AS strength",
    )
    with settings(spark, SMALL_SKEW_THRESHOLDS):
        assert (
            final_plan(lookup(skewed_df, spark.range(1000))).count("skew=true") == joins
        )


def test_view_log_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    plan = final_plan(preparation.user_item_sets(spark, sample_data))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(video_id)]" in plan
    assert "ReadSchema: struct<user_id:bigint,video_id:bigint>" in plan


def test_coverage_prunes_features_column(spark, sample_data):
    assert "features" not in final_plan(
        evaluation.model_coverage_by_day(spark, sample_data)
    )


def test_top_k_search_keeps_default_parallelism_after_small_join(spark, sample_data):
    recommendations = recommending.recommend_unseen(spark, sample_data)
    partition_ids = {
        row.task
        for row in recommendations.withColumn("task", F.spark_partition_id()).collect()
    }
    assert len(partition_ids) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (recommending.score_pairs, 0),
        (recommending.recommend_all_users, 1),
        (related.adjacent_pairs, 1),
    ],
)
def test_queries_avoid_unnecessary_shuffles(spark, sample_data, query, shuffles):
    plan = final_plan(query(spark, sample_data))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_partition_id_column_matches_actual_partition(spark, tmp_path):
    view_log = datasets.edge_case_tables()["view_log"]
    for file_index in range(3):
        datasets.add_file(
            tmp_path, "view_log", file_index, datasets.part(view_log, file_index, 3)
        )

    partitions = preparation.tag_partitions(spark, str(tmp_path)).rdd.glom().collect()

    assert [{row.partition_id for row in rows} for rows in partitions] == [
        {0},
        {1},
        {2},
    ]
    log_ids = [row.log_id for rows in partitions for row in rows]
    assert sorted(log_ids) == sorted(view_log["log_id"].to_pylist())
