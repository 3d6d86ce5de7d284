"""Tests for running jobs through the CLI. The exports are synthetic test data."""

import pytest

from tacitrec import cli
from tacitrec.plans import streams_sql
from tests.support import assert_matches_sql, collect_sorted_rows, write_lines


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)


@pytest.fixture
def views(tmp_path):
    return write_lines(
        tmp_path / "views.txt", ["1\t10\t2\t60", "2\t11\t1\t60", "broken"]
    )


def test_passes_options_to_job(spark, views, tmp_path):
    titles_path = write_lines(tmp_path / "titles.txt", ["10\tTen"])
    path_args = [
        "--view-counts",
        views,
        "--titles",
        titles_path,
        "--output",
        str(tmp_path),
    ]
    options = ["--user-ids", "1", "--how-many", "1", "--settings", "2,2,0.1,1"]

    cli.main(["recommend-videos", *path_args, *options])

    recommendations_df = spark.read.parquet(str(tmp_path / "recommendations")).drop(
        "score"
    )
    assert collect_sorted_rows(recommendations_df) == [(1, 1, 10, True, ["Ten"])]


def test_strict_load_fails_and_reports_malformed_line(views, tmp_path, capsys):
    path_args = ["--export", views, "--output", str(tmp_path)]
    with pytest.raises(SystemExit, match="1"):
        cli.main(["load-export", "--feed", "view_counts", *path_args, "--strict"])
    assert "the first at line 3: 'broken'" in capsys.readouterr().err


def test_named_streaming_query_checkpoints_to_output_dir(spark, odd_data, tmp_path):
    path_args = ["--data-dir", odd_data, "--output", str(tmp_path)]
    for _ in range(2):
        cli.main(["run-query", "--query", "streams.stream_view_totals", *path_args])

    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result_df, streams_sql.VIEW_TOTALS, odd_data)
    assert len(list((tmp_path / "view_totals").iterdir())) == 1


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run-query", "--query", "related.nothing"], "has no query"),
        (["check-export", "--feed", "nothing"], "no export format"),
        (["train-and-save", "--settings", "10,5"], "expected RANK"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
