"""Tests for exact deduplication with a digest index that persists across batches and applications."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tacitrec.llm import queries, queries_sql
from tacitrec.llm.exact_dedup import DigestIndex, drop_duplicates, find_duplicates
from tests.llm.corpora import documents, edge_case_documents, edge_case_rows
from tests.support import assert_matches_sql, collect_sorted_rows, settings


def collect_dedup_results(result):
    return collect_sorted_rows(result.select("doc_id", "keep_id", "group_size", "kept"))


def test_query_matches_reference_sql(spark, sample_data):
    result = queries.exact_dedup(spark, sample_data)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATE_GROUPS, sample_data)


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a \t\r\n\x0b\x0c b", "a\nb", " a b", "A b", "a b"]
    result = find_duplicates(
        documents(spark, list(enumerate(texts))), DigestIndex(spark)
    )
    rows = result.orderBy("doc_id").collect()
    assert [row.keep_id for row in rows] == [0, 0, 0, 3, 4, 5]
    assert rows[1].digest == hashlib.sha256(b"a b").digest()


def test_incremental_dedup_prefers_indexed_documents_and_is_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    find_duplicates(
        documents(spark, [(10, "old"), (11, "other")]), DigestIndex(spark, index_dir, 3)
    )
    next_batch = documents(spark, [(1, "old"), (2, "new"), (3, "new")])

    for _ in range(2):
        reopened = DigestIndex(spark.newSession(), index_dir, buckets=7)
        result = find_duplicates(next_batch, DigestIndex(spark, index_dir))
        assert collect_dedup_results(result) == [
            (1, 10, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]

    stored = [
        pq.read_table(part)["digest"].to_pylist()
        for part in tmp_path.rglob("*.parquet")
    ]
    assert reopened.buckets == 3 and sum(map(len, stored)) == 3
    assert all(digests == sorted(digests) for digests in stored)


def test_bucketed_join_does_not_shuffle_index(spark):
    index = DigestIndex(spark, buckets=3)
    rows = (
        find_duplicates(documents(spark, [(1, "a")]), index).select("digest").collect()
    )
    with index.table() as table_name:
        unmatched_df = index.merge(spark.createDataFrame(rows), table_name, "left_anti")
        plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_large_duplicate_group_triggers_skew_join(spark):
    text_expr = "CASE WHEN id % 3 = 0 THEN 'same' ELSE CAST(id AS STRING) END AS text"
    docs = spark.range(0, 30_000, numPartitions=4).selectExpr("id AS doc_id", text_expr)
    skew_conf = {
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_conf):
        result = find_duplicates(docs, DigestIndex(spark, buckets=2))
        assert sum(row.kept for row in result.collect()) == 20_001
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("increments", [1, 3])
def test_edge_cases_keep_exactly_one_row_per_text(spark, increments):
    result = collect_dedup_results(
        find_duplicates(edge_case_documents(spark), DigestIndex(spark), increments)
    )

    assert len(result) == len(edge_case_rows())
    assert Counter(row[:3] for row in result if not row[3]) == Counter(
        [(3, 2, 3), (None, 2, 3), (7, 7, 2), (2**63 - 1, 1, 3), (None, 1, 3)]
    )


def test_drop_duplicates_preserves_full_rows(spark):
    rows = [
        (2, "a  b", "fr", "x"),
        (3, "a b"),
        (1, "c"),
        (1, "c"),
        (1, "d"),
        (None, "e"),
    ]
    deduplicated_df = drop_duplicates(documents(spark, rows), DigestIndex(spark))
    assert {row[:3] for row in deduplicated_df.collect()} == {
        (2, "a  b", "fr"),
        (1, "c", "en"),
        (1, "d", "en"),
        (None, "e", "en"),
    }
    assert deduplicated_df.count() == 4
