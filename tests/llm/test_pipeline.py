"""Tests for corpus pipeline stage chaining and the handling of edge-case rows and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tacitrec.llm import queries
from tacitrec.llm.__main__ import REPORTS
from tacitrec.llm.documents import read_table
from tacitrec.llm.fingerprints import merkle_tree
from tacitrec.runtime.scratch import materialize
from tests.llm.corpora import documents, edge_case_documents
from tests.support import fetch_rows, create_df


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    documents(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, "doc_id bigint, quality int", []).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, sample_data):
    sql = "SELECT DISTINCT text FROM documents JOIN labels USING (doc_id) WHERE quality = {}"
    good_texts = [
        text
        for (text,) in fetch_rows(
            sample_data, sql.format(1) + " ORDER BY length(text) DESC"
        )
    ]
    (spam_text,) = fetch_rows(
        sample_data, sql.format(0) + " AND text LIKE '%!!%!!%' ORDER BY text"
    )[0]
    rows = [
        (n, f"{good_texts[n][:400]} {n}", "en", "hot" if n < 20 else f"s{n}")
        for n in range(30)
    ]
    rows += [
        (30, good_texts[0], "en", "s30"),
        (31, spam_text),
        (32, good_texts[0].replace(" ", "  ", 1)),
    ]
    docs, ids_by_stage = documents(spark, [*rows, (33, good_texts[0] + " more")]), []

    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_data))
        ids_by_stage.append({row.doc_id for row in docs.collect()})

    assert [set(range(34)) - ids for ids in ids_by_stage[:3]] == [
        {31},
        {31, 32},
        {31, 32, 33},
    ]
    # The "hot" source gets six slots in the first period, plus the first slot of the next.
    assert (
        ids_by_stage[3] == ids_by_stage[4] >= set(range(20, 31))
        and len(ids_by_stage[3] & set(range(20))) == 6 + 1
    )


def test_pipeline_packs_complete_documents(spark, sample_data):
    chunks = corpus_pipeline.run(spark, sample_data).collect()
    ids = {row.doc_id for row in chunks}
    all_chunks = queries.packed_sequences(spark, sample_data).collect()
    assert 0.6 < len(ids) / read_table(spark, sample_data).count() < 0.95
    assert sorted(row[:5] for row in chunks) == sorted(
        r[:5] for r in all_chunks if r.doc_id in ids
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_does_not_modify_retained_edge_case_rows(spark, sample_data, stage):
    docs = edge_case_documents(spark)
    result = stage(spark, docs, sample_data)
    assert result.dtypes == docs.dtypes
    assert Counter() < Counter(result.collect()) <= Counter(docs.collect())


@pytest.mark.parametrize("query", [*REPORTS.values(), corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.exact_dedup,
        queries.licence_scan,
        lambda spark, data_dir: read_table(spark, data_dir).select(
            merkle_tree(F.col("text"))
        ),
    ],
)
def test_column_expressions_need_no_python_worker(spark, sample_data, query):
    plan = query(spark, sample_data)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
