"""Test that the corpus CLI commands publish complete tables."""

import os

import pytest

from tacitrec.llm import __main__ as commands
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    def run_command(rows, *args):
        documents(spark, rows).write.mode("overwrite").parquet(
            f"{tmp_path}/documents.parquet"
        )
        commands.main(
            [*args, "--data-dir", str(tmp_path), "--output", f"{tmp_path}/out"]
        )
        return spark.read.parquet(f"{tmp_path}/out")

    monkeypatch.setattr(commands, "start_session", lambda _: spark)
    return run_command


def test_admit_deduplicates_batches_against_shared_index(run, tmp_path):
    run([(5, "old")], "admit", "--index", f"{tmp_path}/index")
    second_batch = run(
        [(1, "old"), (2, "new")], "admit", "--index", f"{tmp_path}/index"
    )
    assert collect_sorted_rows(second_batch.select("doc_id", "text")) == [(2, "new")]


def test_shard_partitions_output_by_shard(run):
    assert collect_sorted_rows(
        run([(1, "a"), (2, "b")], "shard", "--shards", "2")[["shard"]]
    ) == [(0,), (1,)]


def test_pack_writes_sequences_with_token_ids(run):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = run(
        [(1, ""), (2, None)], "pack", "--tokenizer", tokenizer_path, "--end-id", "9"
    )
    assert collect_sorted_rows(packed.select("lengths", "ids")) == [
        ([1, 1], b"\x09\0\0\0" * 2)
    ]


def test_report_publishes_licence_scan(run):
    report = run([(1, "Released under the MIT License.")], "report", "licence-scan")
    assert report.first().licence == "MIT"
