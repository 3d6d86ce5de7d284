"""Tests that streaming results are unaffected by batching, input order, duplicates and restarts."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tacitrec.jobs.settings import VIDEO_MODEL
from tacitrec.operators.factors import Factors
from tacitrec.operators.least_squares import fold_in
from tacitrec.operators.views import deduplicate_reports, view_strengths
from tacitrec.plans import ingestion_sql, streams_sql
from tacitrec.sources import batch_tables, feeds
from tacitrec.sources.dataset import Dataset, with_video_column_names
from tacitrec.sources.ingest import read_quarantine
from tacitrec.sources.lines import stream_text_lines
from tacitrec.streaming import exports, requests, transitions, views
from tests import brute_force, datasets
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    count_scanned_rows,
    stopping,
    collect_vectors,
    write_lines,
)

NUM_FILES = 3


class StreamCase(NamedTuple):
    source: str
    start: Callable
    last_table: str
    sql: str | None = None


CASES = {
    "view totals": StreamCase(
        "view_log",
        lambda df, data, output: views.start_view_totals(df, output),
        "view_totals",
        streams_sql.VIEW_TOTALS,
    ),
    "daily error": StreamCase(
        "view_log",
        lambda df, data, output: views.start_daily_error(df, data.model(), output),
        "daily_error",
        streams_sql.DAILY_MODEL_ERROR,
    ),
    "daily top": StreamCase(
        "view_log",
        lambda df, data, output: views.start_daily_top(df, 10, output),
        "daily_top",
        streams_sql.DAILY_TOP_VIDEOS,
    ),
    "transitions": StreamCase(
        "view_log",
        lambda df, data, output: transitions.start_transitions(df, output),
        "transitions",
        streams_sql.VIDEO_TRANSITIONS,
    ),
    "artist plays": StreamCase(
        "play_count_lines",
        lambda df, data, output: exports.start_artist_plays(df, data.aliases(), output),
        "artist_plays",
        streams_sql.ARTIST_TOTALS,
    ),
    "answers": StreamCase(
        "recommendation_requests",
        lambda df, data, output: requests.start_answers(
            df, data.views(), data.model(), output
        ),
        "answers",
        streams_sql.UNSEEN_REQUEST_RECOMMENDATIONS,
    ),
}


def add_files_and_read_stream(spark, data_dir, table, file_indices):
    """Add files from an edge-case table, then stream all files present, one per micro-batch."""
    for file_index in file_indices:
        rows = datasets.part(datasets.edge_case_tables()[table], file_index, NUM_FILES)
        datasets.add_file(data_dir, table, file_index, rows)
    stream_df = Dataset(spark, str(data_dir)).stream(table, files_per_batch=1)
    return stream_df.withColumnRenamed("video_id", "item_id")


def run_with_crash_and_restart(case, data, work_dir):
    """Crash before the second micro-batch's final write, then add another file and restart."""
    output = str(work_dir / "output")
    stream_df = add_files_and_read_stream(
        data.spark, work_dir, case.source, range(NUM_FILES - 1)
    )
    second_batch_path = f"output/{case.last_table}/batches-0000000001"
    with stopping(batch_tables, "publish", lambda _, path: second_batch_path in path):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            case.start(stream_df, data, output).wait()
    return case.start(
        add_files_and_read_stream(data.spark, work_dir, case.source, [NUM_FILES - 1]),
        data,
        output,
    ).wait()


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_stream_restarts_without_data_loss_or_duplicates(
    spark, odd_data, tmp_path, case
):
    result_df = run_with_crash_and_restart(case, Dataset(spark, odd_data), tmp_path)
    assert_matches_sql(with_video_column_names(result_df), case.sql, odd_data)


def test_transition_counts_handle_out_of_order_events(spark, tmp_path):
    log = datasets.edge_case_tables()["view_log"].sort_by("viewed_at")
    # Write eight files in rough event-time order, each containing some very early or late events.
    arrival_order = np.argsort(
        np.arange(len(log)) + np.random.default_rng(0).normal(0, 60, len(log))
    )
    for file_index, row_indices in enumerate(np.array_split(arrival_order, 8)):
        datasets.add_file(tmp_path, "view_log", file_index, log.take(row_indices))
    stream_df = Dataset(spark, str(tmp_path)).view_stream(files_per_batch=1)

    counts_df = transitions.start_transitions(
        stream_df, str(tmp_path / "output")
    ).wait()

    assert_matches_sql(
        with_video_column_names(counts_df), streams_sql.VIDEO_TRANSITIONS, tmp_path
    )


def test_streaming_user_vectors_match_batch_fold_in(spark, odd_data, tmp_path):
    def start(df, data, output):
        return views.start_user_vectors(df, data.video_factors(), VIDEO_MODEL, output)

    data = Dataset(spark, odd_data)
    result_df = run_with_crash_and_restart(
        StreamCase("view_log", start, "user_vectors"), data, tmp_path
    )

    strengths_df = view_strengths(deduplicate_reports(data.views()))
    expected = collect_vectors(fold_in(strengths_df, data.video_factors(), VIDEO_MODEL))
    brute_force.assert_close(
        collect_vectors(Factors.from_table(result_df, "user_id")), expected
    )


def test_ingest_and_quarantine_are_exactly_once_across_restarts(
    spark, odd_data, tmp_path
):
    output = str(tmp_path / "output")
    for file_indices in [2], [], [0, 1]:
        lines_df = add_files_and_read_stream(
            spark, tmp_path, "clip_count_lines", file_indices
        )
        parsed_df = exports.start_ingest(lines_df, feeds.CLIP_COUNTS, output).wait()

    assert_matches_sql(parsed_df, ingestion_sql.CLIP_COUNTS, odd_data)
    malformed_sql = (
        "FROM clip_count_lines WHERE len(string_split(rtrim(line, ','), ',')) <> 3"
    )
    assert_matches_sql(
        read_quarantine(spark, output, feeds.CLIP_COUNTS), malformed_sql, odd_data
    )


def test_stream_ingests_plain_text_files(spark, tmp_path):
    (tmp_path / "arriving").mkdir()
    write_lines(tmp_path / "arriving" / "clips.txt", ["1,10,3", ",10,3"])
    lines_df = stream_text_lines(spark, tmp_path / "arriving")

    parsed_df = exports.start_ingest(
        lines_df, feeds.CLIP_COUNTS, str(tmp_path / "output")
    ).wait()

    assert collect_sorted_rows(parsed_df) == [(None, 1, 10, 3)]


def test_malformed_plays_are_quarantined(spark, odd_data, tmp_path):
    data = Dataset(spark, odd_data)
    output = str(tmp_path)

    exports.start_artist_plays(
        data.stream("play_count_lines"), data.aliases(), output
    ).wait()

    malformed_sql = (
        f"FROM play_count_lines ANTI JOIN ({ingestion_sql.PLAY_COUNTS}) USING (line_no)"
    )
    assert_matches_sql(
        exports.play_quarantine(spark, output).read(), malformed_sql, odd_data
    )


def test_running_stream_processes_new_files(spark, odd_data, tmp_path):
    views_df = add_files_and_read_stream(spark, tmp_path, "view_log", [0])
    stream = views.start_view_totals(
        views_df, str(tmp_path / "output"), every="100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        initial_count = stream.table().count()
        add_files_and_read_stream(spark, tmp_path, "view_log", [1, 2])
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()

    assert 0 < initial_count < stream.table().count()
    assert_matches_sql(
        with_video_column_names(stream.table()), streams_sql.VIEW_TOTALS, odd_data
    )


@pytest.mark.parametrize("name", ["transitions", "vectors", "answers"])
def test_single_user_batch_avoids_full_state_scan(spark, odd_data, tmp_path, name):
    def append_rows(table, ids_df):
        timestamp_expr = "timestamp_ntz '2024-03-04' + make_dt_interval(0, 0, 0, id)"
        exprs = {
            "view_log": [
                "id",
                "id % 10000",
                "100 + id div 10000",
                "1",
                "1",
                timestamp_expr,
            ],
            "recommendation_requests": ["id", "id % 10000", "3", timestamp_expr],
        }
        df = ids_df.selectExpr(*exprs[table]).toDF(
            *Dataset(spark, odd_data).table(table).columns
        )
        df.coalesce(1).write.mode("append").parquet(data.path(table))

    data = Dataset(spark, str(tmp_path))
    model = Dataset(spark, odd_data).model()
    append_rows("view_log", spark.range(200_000))
    append_rows("recommendation_requests", spark.range(1))
    if name == "answers":
        source = "recommendation_requests"
        start = partial(
            requests.start_answers, data.stream(source), data.views(), model
        )
    elif name == "vectors":
        source = "view_log"
        start = partial(
            views.start_user_vectors, data.view_stream(), model.items, VIDEO_MODEL
        )
    else:
        source, start = "view_log", partial(
            transitions.start_transitions, data.view_stream()
        )

    def process_single_row_batch():
        append_rows(source, spark.range(200_005, 200_006))
        query.processAllAvailable()

    query = start(str(tmp_path / "output"), every="100 milliseconds").query
    try:
        query.processAllAvailable()
        assert 0 < count_scanned_rows(spark, process_single_row_batch) < 20_000
    finally:
        query.stop()
