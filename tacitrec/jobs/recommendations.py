"""Jobs that build per-user history and recommendations from exports, enriched with titles.

``user_ids`` only filters the published per-user tables. The model is always fitted on all users.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.functions.randomness import DEFAULT_SEED
from tacitrec.jobs.settings import CLIP_MODEL, MUSIC_MODEL, VIDEO_MODEL
from tacitrec.operators import als
from tacitrec.operators.aliases import current_aliases, resolve
from tacitrec.operators.catalog import as_catalog, titled_history, with_title_lists
from tacitrec.operators.factors import FactorModel
from tacitrec.operators.interactions import (
    as_interactions,
    filter_users,
    preview,
    user_table,
)
from tacitrec.operators.least_squares import AlsSettings
from tacitrec.operators.profiles import table_counts
from tacitrec.operators.recommend import recommend, with_seen
from tacitrec.runtime import files
from tacitrec.runtime.parallel import run_concurrently
from tacitrec.runtime.scratch import materialize, scratch_scope
from tacitrec.sources import feeds
from tacitrec.sources.ingest import Export, ingest
from tacitrec.sources.models import save_model
from tacitrec.sources.tables import publish

_VIDEO_COLUMNS = {"item_id": "video_id"}
_CLIP_COLUMNS = {"item_id": "clip_id"}
_ARTIST_COLUMNS = {
    "item_id": "artist_id",
    "title_line": "name_line",
    "title": "name",
    "titles": "names",
}


def recommend_videos(
    spark: SparkSession,
    view_counts: str,
    titles: str,
    output: str,
    *,
    user_ids: Iterable[int] | None = None,
    how_many: int = 5,
    settings: AlsSettings = VIDEO_MODEL,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Recommend videos from view counts.

    Publishes ``history`` (each user's watched titles) and ``recommendations`` (their top videos,
    with ``seen`` and ``titles`` columns).
    """
    with scratch_scope(spark):
        exports = Export(feeds.VIEW_COUNTS, view_counts), Export(
            feeds.VIDEO_TITLES, titles
        )
        counts, title_lines = ingest(spark, output, *exports, strict=strict)
        history = as_interactions(counts, item="video_id", strength="view_count")
        catalog = as_catalog(title_lines, item="video_id", title="title")
        writer = _ReportWriter(
            output,
            history,
            catalog,
            _optional_user_table(spark, user_ids),
            _VIDEO_COLUMNS,
        )
        recs, _ = run_concurrently(
            spark,
            lambda: writer.publish_lists(als.fit(history, settings, seed), how_many),
            writer.publish_history,
        )
        return recs


def recommend_clips(
    spark: SparkSession,
    clip_counts: str,
    titles: str,
    output: str,
    *,
    user_ids: Iterable[int] | None = None,
    how_many: int = 10,
    settings: AlsSettings = CLIP_MODEL,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Recommend clips from the leniently parsed comma-separated export.

    Publishes a ``preview`` of the parsed rows, the ``model``, ``history`` and ``recommendations``.
    Recommendations that have a title are also split into ``seen`` and ``new`` tables.
    """
    with scratch_scope(spark):
        exports = Export(feeds.CLIP_COUNTS, clip_counts), Export(
            feeds.CLIP_TITLES, titles
        )
        counts, title_lines = ingest(spark, output, *exports, strict=strict)
        history = as_interactions(counts, item="clip_id", strength="play_count")
        catalog = as_catalog(title_lines, item="clip_id", title="title")
        writer = _ReportWriter(
            output,
            history,
            catalog,
            _optional_user_table(spark, user_ids),
            _CLIP_COLUMNS,
        )
        model, *_ = run_concurrently(
            spark,
            lambda: als.fit(history, settings, seed),
            writer.publish_history,
            lambda: writer.publish("preview", preview(counts)),
        )
        recs, _ = run_concurrently(
            spark,
            lambda: writer.publish_seen_and_new(model, how_many),
            lambda: save_model(
                model, files.join(output, "model"), overwrite=True, is_stored=True
            ),
        )
        return recs


def recommend_artists(
    spark: SparkSession,
    play_counts: str,
    names: str,
    aliases: str,
    model_folder: str,
    output: str,
    *,
    user_ids: Iterable[int] | None = None,
    how_many: int = 10,
    settings: AlsSettings = MUSIC_MODEL,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Recommend artists from play counts, resolving artist aliases to canonical IDs.

    Saves the model, overwriting any existing one. Publishes ``history`` and ``recommendations``.
    Recommendations that have an artist name are also split into ``seen`` and ``new`` tables.
    """
    with scratch_scope(spark):
        alias_export = Export(feeds.TWO_FIELD_ARTIST_ALIASES, aliases)
        music = _MusicExports.load(
            spark, play_counts, names, alias_export, output, strict
        )
        users = _optional_user_table(spark, user_ids)
        writer = _ReportWriter(
            output, music.resolved, music.catalog, users, _ARTIST_COLUMNS
        )
        model, _ = run_concurrently(
            spark,
            lambda: als.fit(music.resolved, settings, seed),
            writer.publish_history,
        )
        recs, _ = run_concurrently(
            spark,
            lambda: writer.publish_seen_and_new(model, how_many),
            lambda: save_model(model, model_folder, overwrite=True, is_stored=True),
        )
        return recs


def list_music_history(
    spark: SparkSession,
    play_counts: str,
    names: str,
    aliases: str,
    output: str,
    *,
    user_ids: Iterable[int] | None = None,
    settings: AlsSettings = MUSIC_MODEL,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Publish each user's listening ``history`` with artist names, without resolving aliases.

    Also publishes ``table_counts`` and a ``model`` fitted on the canonical artist IDs.
    """
    with scratch_scope(spark):
        alias_export = Export(feeds.ARTIST_ALIASES, aliases)
        music = _MusicExports.load(
            spark, play_counts, names, alias_export, output, strict
        )
        users = _optional_user_table(spark, user_ids)
        writer = _ReportWriter(
            output, music.played, music.catalog, users, _ARTIST_COLUMNS
        )
        model, history, _ = run_concurrently(
            spark,
            lambda: als.fit(music.resolved, settings, seed),
            writer.publish_history,
            lambda: writer.publish(
                "table_counts", table_counts(music.catalog, music.aliases)
            ),
        )
        save_model(model, files.join(output, "model"), overwrite=True, is_stored=True)
        return history


def _optional_user_table(
    spark: SparkSession, user_ids: Iterable[int] | None
) -> DataFrame | None:
    return None if user_ids is None else user_table(spark, user_ids)


@dataclass(frozen=True)
class _MusicExports:
    """DataFrames built from the play-count, artist-name and alias exports."""

    played: DataFrame
    resolved: DataFrame
    catalog: DataFrame
    aliases: DataFrame

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        play_counts: str,
        names: str,
        aliases: Export,
        output: str,
        strict: bool,
    ) -> _MusicExports:
        exports = (
            Export(feeds.PLAY_COUNTS, play_counts),
            Export(feeds.ARTIST_NAMES, names),
            aliases,
        )
        counts, name_lines, alias_lines = ingest(spark, output, *exports, strict=strict)
        interactions = as_interactions(counts, item="artist_id", strength="play_count")
        latest_aliases = materialize(current_aliases(alias_lines))
        catalog = as_catalog(name_lines, item="artist_id", title="name")
        return cls(
            interactions, resolve(interactions, latest_aliases), catalog, latest_aliases
        )


@dataclass(frozen=True)
class _ReportWriter:
    """Publishes report tables for the selected ``users`` with service-specific column names."""

    output: str
    history: DataFrame
    catalog: DataFrame
    users: DataFrame | None
    columns: dict[str, str]

    def publish(self, table_name: str, df: DataFrame) -> DataFrame:
        return publish(
            df.withColumnsRenamed(self.columns), files.join(self.output, table_name)
        )

    def publish_history(self) -> DataFrame:
        filtered_history = filter_users(self.history, self.users)
        return self.publish("history", titled_history(filtered_history, self.catalog))

    def publish_lists(self, model: FactorModel, how_many: int) -> DataFrame:
        recs = materialize(recommend(model, how_many, users=self.users))
        titled_recs = with_title_lists(recs, self.catalog)
        flagged_recs = with_seen(titled_recs, filter_users(self.history, self.users))
        return self.publish(
            "recommendations", flagged_recs.select(*recs.columns, "seen", "titles")
        )

    def publish_seen_and_new(self, model: FactorModel, how_many: int) -> DataFrame:
        recs = self.publish_lists(model, how_many)
        titled_recs = recs.filter(F.size(self.columns.get("titles", "titles")) > 0)
        run_concurrently(
            model.spark,
            lambda: self.publish("seen", titled_recs.filter("seen").drop("seen")),
            lambda: self.publish(
                "new", titled_recs.filter(~F.col("seen")).drop("seen")
            ),
        )
        return recs
