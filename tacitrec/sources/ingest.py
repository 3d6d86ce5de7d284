"""Validate raw exports and ingest them into typed tables.

Each export is written to one Parquet table, ``<output>/<feed>``, with two partitions: typed rows in
``verdict=accepted`` and the raw text of malformed lines in ``verdict=quarantined``. This way the
export is parsed only once, and both partitions always come from the same load.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.runtime import files
from tacitrec.runtime.parallel import run_concurrently
from tacitrec.runtime.scratch import scratch_scope
from tacitrec.sources.feeds import (
    ACCEPTED,
    DROPPED,
    QUARANTINED,
    Feed,
    select_accepted_rows,
)
from tacitrec.sources.lines import read_lines
from tacitrec.sources.tables import publish


class Export(NamedTuple):
    """An export's format and path; see :func:`tacitrec.sources.lines.read_lines`."""

    feed: Feed
    path: str


class MalformedLinesError(ValueError):
    """Raised when a strict load finds lines that would otherwise be quarantined."""


def ingest(
    spark: SparkSession, output: str, *exports: Export, strict: bool = False
) -> list[DataFrame]:
    """Load ``exports``, overwriting previous loads, and return their typed rows in the same order.

    Raises:
        MalformedLinesError: If ``strict`` is set and any export has a line to quarantine. In that
            case nothing is written.
    """

    def load(feed: Feed, lines: DataFrame) -> DataFrame:
        path = files.join(output, feed.name)
        return select_accepted_rows(
            publish(feed.kept(lines), path, partition_by=["verdict"])
        )

    with scratch_scope(spark):
        sources = [(export.feed, read_lines(spark, export.path)) for export in exports]
        if strict:
            run_concurrently(
                spark, *[partial(_require_well_formed, *source) for source in sources]
            )
        return run_concurrently(spark, *[partial(load, *source) for source in sources])


def read_quarantine(spark: SparkSession, output: str, feed: Feed) -> DataFrame:
    """Return the ``(line_no, line)`` rows quarantined while loading ``feed`` into ``output``."""
    reader = spark.read.schema("line_no bigint, line string, verdict string")
    ingested = reader.parquet(files.join(output, feed.name))
    return ingested.filter(F.col("verdict") == QUARANTINED).drop("verdict")


def count_validation_results(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return one row of line counts by validation result; ``fatal`` lines fail a strict load."""
    verdict = F.col("verdict")
    return feed.classify(lines).agg(
        F.count("*").alias("lines"),
        F.count_if(verdict == ACCEPTED).alias("accepted"),
        F.count_if(verdict == DROPPED).alias("dropped"),
        F.count_if(verdict == QUARANTINED).alias("fatal"),
        F.min(F.when(verdict == QUARANTINED, F.col("line_no"))).alias(
            "first_fatal_line"
        ),
    )


def _require_well_formed(feed: Feed, lines: DataFrame) -> None:
    malformed = feed.classify(lines).filter(F.col("verdict") == QUARANTINED)
    count, line_no, line = malformed.agg(
        F.count("*"), F.min("line_no"), F.min_by("line", "line_no")
    ).first()
    if count:
        raise MalformedLinesError(
            f"{feed.name} has {count} malformed lines, the first at line {line_no}: {line!r:.200}"
        )
