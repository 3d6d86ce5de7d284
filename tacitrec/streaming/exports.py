"""Streaming jobs over the ``(line_no, line)`` rows of incoming export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.operators.aliases import resolve
from tacitrec.runtime import files
from tacitrec.runtime.scratch import materialize
from tacitrec.sources.batch_tables import AppendTable, TotalsTable
from tacitrec.sources.feeds import ACCEPTED, PLAY_COUNTS, Feed, select_accepted_rows
from tacitrec.sources.lines import LINES_SCHEMA
from tacitrec.streaming.running import Stream, for_each_batch, start


def start_ingest(
    lines: DataFrame, feed: Feed, output: str, *, every: str | None = None
) -> Stream:
    """Append typed rows and quarantined lines, laid out as in :mod:`tacitrec.sources.ingest`."""
    parsed = feed.kept(lines)
    path = files.join(output, feed.name)
    writer = (
        parsed.writeStream.format("parquet").partitionBy("verdict").option("path", path)
    )
    reader = lines.sparkSession.read.schema(parsed.schema)
    return Stream(
        start(writer, output, every), lambda: select_accepted_rows(reader.parquet(path))
    )


def start_artist_plays(
    lines: DataFrame, aliases: DataFrame, output: str, *, every: str | None = None
) -> Stream:
    """Maintain ``(artist_id, lines, play_count, rewritten_lines)`` from incoming play counts.

    ``aliases`` is read once at startup. ``rewritten_lines`` counts the lines whose id it remapped.
    Malformed lines go to :func:`play_quarantine`.
    """
    spark, aliases = lines.sparkSession, materialize(aliases)
    quarantine = play_quarantine(spark, output)
    totals = TotalsTable(
        spark,
        files.join(output, "artist_plays"),
        "artist_id bigint, lines bigint, play_count bigint, rewritten_lines bigint",
        keys=["artist_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # In a single pass, sum the plays per id and keep each malformed line in its own group.
        is_accepted = F.col("verdict") == ACCEPTED
        groups = materialize(
            batch_df.withColumn("line_no", F.when(~is_accepted, F.col("line_no")))
            .groupBy("verdict", F.col("artist_id").alias("item_id"), "line_no", "line")
            .agg(F.count("*").alias("lines"), F.sum("play_count").alias("play_count"))
        )
        quarantine.write(batch_id, lambda: groups.filter(~is_accepted))
        totals.write(
            batch_id,
            lambda: _aggregate_by_canonical_artist(groups.filter(is_accepted), aliases),
        )

    return Stream(
        for_each_batch(PLAY_COUNTS.kept(lines), output, process_batch, every),
        totals.read,
    )


def play_quarantine(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of ``(line_no, line)`` rows quarantined by :func:`start_artist_plays`."""
    return AppendTable(spark, files.join(output, "quarantine"), LINES_SCHEMA)


def _aggregate_by_canonical_artist(
    play_counts: DataFrame, aliases: DataFrame
) -> DataFrame:
    is_rewritten = (F.col("item_id") != F.col("original_id")).cast("int")
    return (
        resolve(play_counts, aliases)
        .groupBy(F.col("item_id").alias("artist_id"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("play_count").alias("play_count"),
            F.sum(F.col("lines") * is_rewritten).alias("rewritten_lines"),
        )
    )
