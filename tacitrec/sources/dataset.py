"""Access to a video and music service's tables, stored in one directory as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tacitrec.operators.aliases import current_aliases
from tacitrec.operators.catalog import as_catalog
from tacitrec.operators.factors import FactorModel, Factors
from tacitrec.operators.interactions import as_interactions
from tacitrec.runtime import files
from tacitrec.sources import feeds
from tacitrec.sources.lines import LINES_SCHEMA
from tacitrec.sources.tables import file_stream_reader

# Maps each export's table of numbered raw lines to its feed format.
EXPORTS = {
    "view_count_lines": feeds.VIEW_COUNTS,
    "watch_time_lines": feeds.WATCH_TIME,
    "clip_count_lines": feeds.CLIP_COUNTS,
    "play_count_lines": feeds.PLAY_COUNTS,
    "video_title_lines": feeds.VIDEO_TITLES,
    "artist_name_lines": feeds.ARTIST_NAMES,
    "artist_alias_lines": feeds.ARTIST_ALIASES,
}

# Maps each feedback export to the catalog export containing its item names.
CATALOG_BY_EXPORT = {
    "view_count_lines": "video_title_lines",
    "watch_time_lines": "video_title_lines",
    "clip_count_lines": "video_title_lines",
    "play_count_lines": "artist_name_lines",
}

SCHEMAS = {
    **dict.fromkeys(EXPORTS, LINES_SCHEMA),
    "view_log": (
        "log_id bigint, user_id bigint, video_id bigint, view_count int, watch_seconds int, "
        "viewed_at timestamp_ntz"
    ),
    "recommendation_requests": (
        "request_id bigint, user_id bigint, how_many int, requested_at timestamp_ntz"
    ),
    "user_factors": "user_id bigint, features array<float>",
    "video_factors": "video_id bigint, features array<float>",
}


@dataclass(frozen=True)
class Dataset:
    """Reads a directory's tables, either as stored or mapped to the schemas operators expect."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of ``table``."""
        return files.join(self.folder, f"{table}.parquet")

    def table(self, table: str) -> DataFrame:
        """Read ``table`` with its stored schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a streaming file source."""
        reader = file_stream_reader(self.spark, files_per_batch).schema(SCHEMAS[table])
        # The file source treats a plain path as a directory; a glob can also match a single file.
        return reader.parquet(files.join(self.folder, f"{{{table}.parquet}}"))

    def accepted(self, export: str) -> DataFrame:
        """Return the well-formed lines of ``export`` as typed rows."""
        return EXPORTS[export].accepted(self.table(export))

    def interactions(self, export: str) -> DataFrame:
        """Return a feedback export as ``(line_no, user_id, item_id, strength)``."""
        user, item, strength = list(EXPORTS[export].columns)[:3]
        return as_interactions(
            self.accepted(export), item=item, strength=strength, user=user
        )

    def catalog(self, export: str) -> DataFrame:
        """Return a title or name export as ``(title_line, item_id, title)``."""
        item, title = EXPORTS[export].columns
        return as_catalog(self.accepted(export), item=item, title=title)

    def aliases(self) -> DataFrame:
        """Return the current mapping from artist ``alias_id`` to ``canonical_id``."""
        return current_aliases(self.accepted("artist_alias_lines"))

    def views(self) -> DataFrame:
        """Return the view log, including duplicates, with ``video_id`` renamed to ``item_id``."""
        return self.table("view_log").withColumnRenamed("video_id", "item_id")

    def view_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return :meth:`views` as a stream."""
        return self.stream("view_log", files_per_batch).withColumnRenamed(
            "video_id", "item_id"
        )

    def user_factors(self) -> Factors:
        """Return the user factors of the saved video model."""
        return Factors.from_table(self.table("user_factors"), "user_id")

    def video_factors(self) -> Factors:
        """Return the item factors of the saved video model."""
        return Factors.from_table(self.table("video_factors"), "video_id")

    def model(self) -> FactorModel:
        """Return the saved video model."""
        return FactorModel(self.user_factors(), self.video_factors())


def with_video_column_names(df: DataFrame) -> DataFrame:
    """Replace 'item' with 'video' in column names to match the dataset's naming."""
    return df.toDF(*[column.replace("item", "video") for column in df.columns])
