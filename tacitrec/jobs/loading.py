"""Jobs that validate exports or load them into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.operators.aliases import alias_history
from tacitrec.runtime import files
from tacitrec.sources.feeds import ARTIST_ALIASES, Feed
from tacitrec.sources.ingest import Export, ingest, count_validation_results
from tacitrec.sources.lines import read_lines
from tacitrec.sources.tables import publish


def load_export(
    spark: SparkSession, feed: Feed, export: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load one export into a typed table, quarantining malformed lines."""
    (typed_df,) = ingest(spark, output, Export(feed, export), strict=strict)
    return typed_df


def load_aliases(
    spark: SparkSession, aliases: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load the alias export and publish the latest mapping per alias as ``current_aliases``."""
    alias_lines = load_export(spark, ARTIST_ALIASES, aliases, output, strict=strict)
    return publish(alias_history(alias_lines), files.join(output, "current_aliases"))


def check_export(spark: SparkSession, feed: Feed, export: str) -> DataFrame:
    """Count the lines of an export that would be loaded, be skipped, or fail a strict load."""
    return count_validation_results(feed, read_lines(spark, export))
