"""Tests for reading text files and publishing typed tables. Malformed lines are synthetic."""

import codecs
import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from tacitrec.sources import feeds
from tacitrec.sources.ingest import Export, MalformedLinesError, ingest, read_quarantine
from tacitrec.sources.lines import read_lines
from tests.support import fetch_rows, collect_sorted_rows, settings, write_lines


@pytest.mark.parametrize("split_bytes", [300, 1 << 27])
def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, split_bytes
):
    lines = ["" if i % 7 == 0 else f"줄 {i}\t" for i in range(500)]
    write_lines(tmp_path / "part-2.txt", lines[150:])
    write_lines(tmp_path / "part-0.txt", lines[:100])
    (tmp_path / "part-1.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[100:150]).encode())
    )

    split_conf = {"spark.sql.files.maxPartitionBytes": split_bytes}
    with settings(spark, split_conf | {"spark.sql.files.openCostInBytes": 1}):
        assert collect_sorted_rows(read_lines(spark, tmp_path)) == list(
            enumerate(lines, start=1)
        )


def test_real_export_is_numbered_without_copy_or_shuffle(spark, sample_data, tmp_path):
    export_sql = (
        "SELECT file_name, content FROM export_files WHERE feed = 'video_title_lines'"
    )
    lines = []
    for name, content in sorted(fetch_rows(sample_data, export_sql)):
        (tmp_path / name).write_bytes(content)
        text = gzip.decompress(content) if name.endswith(".gz") else content
        lines += (
            [] if name[0] in "_." else text.removeprefix(codecs.BOM_UTF8).splitlines()
        )

    lines_df = read_lines(spark, tmp_path)

    assert collect_sorted_rows(lines_df) == [
        (line_no, line.decode()) for line_no, line in enumerate(lines, 1)
    ]
    assert all(str(tmp_path) in path for path in lines_df.inputFiles())
    assert " Exchange" not in lines_df._jdf.queryExecution().executedPlan().toString()


def test_read_lines_raises_if_input_splits_change(spark, tmp_path):
    lines_df = read_lines(
        spark, write_lines(tmp_path / "lines.txt", map(str, range(500)))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        with pytest.raises(SparkRuntimeException, match="split differently"):
            lines_df.collect()


def test_empty_file_has_no_lines(spark, tmp_path):
    assert read_lines(spark, write_lines(tmp_path / "empty.txt", [])).count() == 0


def test_ingest_publishes_typed_rows_and_quarantines_malformed_lines(spark, tmp_path):
    source = write_lines(tmp_path / "clips.txt", ["1,10,3", ",10,3", "1,10", "1,10,3"])
    output = str(tmp_path / "out")

    (typed_df,) = ingest(spark, output, Export(feeds.CLIP_COUNTS, source))

    assert collect_sorted_rows(typed_df) == [(1, 1, 10, 3), (4, 1, 10, 3)]
    assert collect_sorted_rows(read_quarantine(spark, output, feeds.CLIP_COUNTS)) == [
        (3, "1,10")
    ]


def test_rerun_overwrites_table_and_quarantine(spark, tmp_path):
    output = str(tmp_path / "out")
    for lines in ["1 10 3", "broken"], ["2 20 4"]:
        source = write_lines(tmp_path / "plays.txt", lines)
        (typed_df,) = ingest(spark, output, Export(feeds.PLAY_COUNTS, source))

    assert collect_sorted_rows(typed_df) == [(1, 2, 20, 4)]
    assert read_quarantine(spark, output, feeds.PLAY_COUNTS).isEmpty()


@pytest.mark.parametrize("folder", ["play_counts", "play_counts/day=1"])
def test_ingest_does_not_overwrite_non_table_folder(spark, tmp_path, folder):
    (tmp_path / folder).mkdir(parents=True)
    source = write_lines(tmp_path / folder / "part-00000", ["1 10 3"])

    with pytest.raises(FileExistsError, match="no table"):
        ingest(spark, str(tmp_path), Export(feeds.PLAY_COUNTS, source))

    assert collect_sorted_rows(read_lines(spark, source)) == [(1, "1 10 3")]


def test_strict_ingest_publishes_nothing_if_any_export_is_malformed(spark, tmp_path):
    valid_export = Export(
        feeds.PLAY_COUNTS, write_lines(tmp_path / "plays.txt", ["1 10 3"])
    )
    malformed_export = Export(
        feeds.ARTIST_ALIASES, write_lines(tmp_path / "aliases.txt", ["5\t6", "x\t6"])
    )

    with pytest.raises(MalformedLinesError, match="artist_aliases has 1 .* at line 2"):
        ingest(
            spark, str(tmp_path / "out"), valid_export, malformed_export, strict=True
        )

    assert not (tmp_path / "out").exists()


def test_strict_ingest_skips_header_line(spark, tmp_path):
    source = write_lines(tmp_path / "clips.txt", ["user,clip,count", "1,10,3"])
    (typed_df,) = ingest(
        spark, str(tmp_path / "out"), Export(feeds.CLIP_COUNTS, source), strict=True
    )
    assert collect_sorted_rows(typed_df) == [(2, 1, 10, 3)]
