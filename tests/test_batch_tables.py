"""Batch tables apply each batch exactly once, before and after compaction."""

import random
from collections import Counter
from types import SimpleNamespace

from pyspark.sql import functions as F

from tacitrec.runtime.limits import GRACE_SECONDS
from tacitrec.sources import batch_tables
from tacitrec.sources.batch_tables import AppendTable, TotalsTable, UpsertTable
from tacitrec.sources.ledger import DeduplicationStore
from tests.support import create_df, collect_sorted_rows, count_scanned_rows

SCHEMA = "key bigint, value bigint"


def write(table, batch_id, rows, schema=SCHEMA):
    table.write(batch_id, lambda: create_df(table.spark, schema, rows))


def test_writes_are_idempotent_and_incomplete_batches_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    write(table, 0, [(1, 1)])
    write(table, 0, [(1, 2)])
    incomplete_dir = tmp_path / "batches-0000000001-0000000001"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_text(
        "made up: a file that a stopped write left behind"
    )
    assert collect_sorted_rows(table.read()) == [(1, 1)]

    write(table, 1, [(2, 2)])

    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(table.read(before=1)) == [(1, 1)]


def test_compaction_preserves_totals(spark, tmp_path):
    schema = f"{SCHEMA}, latest int"
    table = TotalsTable(
        spark, str(tmp_path), schema, ["key"], {"latest": F.max}, fold_every=2
    )
    totals, latest = Counter(), {}
    for batch_id in range(7):
        keys = [batch_id % 3, 10 + batch_id]
        write(table, batch_id, [(key, batch_id, batch_id) for key in keys], schema)
        totals.update(dict.fromkeys(keys, batch_id))
        latest.update(dict.fromkeys(keys, batch_id))

    assert collect_sorted_rows(table.read()) == sorted(
        (key, totals[key], latest[key]) for key in latest
    )
    assert collect_sorted_rows(table.read_touched(6)) == [(0, 9, 6), (16, 6, 6)]
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert len(input_dirs) == 3
    superseded_dirs = {path.split("/")[-1] for path in table.superseded()}
    assert (
        superseded_dirs
        == {batch_dir.name for batch_dir in tmp_path.iterdir()} - input_dirs
    )


def test_upserts_and_deletes_match_reference_dict(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], fold_every=2)
    rng, expected = random.Random(0), {}
    for batch_id in range(8):
        previous_snapshot = sorted(expected.items())
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(12), 5)
        ]
        write(table, batch_id, changes, f"{SCHEMA}, deleted boolean")
        for key, value, deleted in changes:
            expected[key] = value
            if deleted:
                del expected[key]
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(table.read(before=7)) == previous_snapshot
    subset_df = table.read_keys(spark.range(6).toDF("key"))
    assert collect_sorted_rows(subset_df) == sorted(
        item for item in expected.items() if item[0] < 6
    )


def test_long_run_prunes_scans_and_deletes_superseded_batches(
    spark, tmp_path, monkeypatch
):
    fake_time = SimpleNamespace(monotonic=lambda: batch_id * GRACE_SECONDS.default / 2)
    monkeypatch.setattr(batch_tables, "time", fake_time)
    initial_df, batch_id = (
        spark.range(0, 100_000, numPartitions=2).selectExpr("id AS key", "1L AS value"),
        0,
    )
    TotalsTable(spark, str(tmp_path), SCHEMA, ["key"]).write(0, lambda: initial_df)
    table = TotalsTable(spark, str(tmp_path), SCHEMA, ["key"], fold_every=4)

    for batch_id in range(1, 23):
        snapshot_df = table.read()
        write(table, batch_id, [(1000 * batch_id, 1)])
        assert batch_id % 4 or snapshot_df.count() == 100_000

    assert collect_sorted_rows(table.read_touched(22)) == [(22_000, 2)]
    assert count_scanned_rows(spark, lambda: table.read_touched(22).collect()) < 2000
    # The only superseded directory left is the one written by the previous run.
    assert table.superseded() == [str(tmp_path / "batches-0000000000-0000000000")]
    assert len(list(tmp_path.iterdir())) == 6


def test_deduplication_store_accepts_each_key_once_and_replays_idempotently(
    spark, tmp_path
):
    store = DeduplicationStore(spark, str(tmp_path), SCHEMA, "key")

    def deduplicate(batch_id, *keys):
        new_records_df = store.admit(
            create_df(spark, SCHEMA, [(key, -key) for key in keys]), batch_id
        )
        return [key for key, _ in collect_sorted_rows(new_records_df)]

    assert deduplicate(0, 1, 2, 2) == [1, 2]
    assert deduplicate(1) == []
    assert deduplicate(2, 1, 3) == [3]
    assert deduplicate(2, 1, 3) == [3]
    assert deduplicate(3, 3, 2) == []
