"""Tables that are updated incrementally, in place, by idempotent merges."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.operators.factors import FactorModel
from tacitrec.operators.interactions import PAIR_KEY, has, filter_users, pairs
from tacitrec.operators.recommend import diff_recommendations, recommend
from tacitrec.operators.views import view_totals
from tacitrec.runtime import files
from tacitrec.runtime.scratch import materialize, scratch_scope
from tacitrec.sources.batch_tables import AppendTable, TotalsTable, UpsertTable
from tacitrec.sources.ledger import DeduplicationStore


class ViewTotals:
    """Training totals per user-item pair, seeded from an export and updated from the view log."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._totals = TotalsTable(
            spark,
            files.join(base_dir, "totals"),
            "user_id bigint, item_id bigint, view_count bigint, watch_seconds bigint, "
            "last_viewed_at timestamp_ntz, lines bigint, reports bigint",
            keys=PAIR_KEY,
            merge={"last_viewed_at": F.max},
        )
        self._ledger = DeduplicationStore(
            spark,
            files.join(base_dir, "ledger"),
            "log_id bigint, user_id bigint, item_id bigint, view_count int, watch_seconds int, "
            "viewed_at timestamp_ntz",
            key="log_id",
        )

    def create(self, view_counts: DataFrame) -> None:
        """Initialize the totals from the typed view-count export, unless the table exists."""
        initial_totals = view_counts.groupBy(
            "user_id", F.col("video_id").alias("item_id")
        ).agg(
            F.sum("view_count").alias("view_count"),
            F.sum("watch_seconds").alias("watch_seconds"),
            F.lit(None).alias("last_viewed_at"),
            F.count("*").alias("lines"),
            F.lit(0).alias("reports"),
        )
        self._totals.write(0, lambda: initial_totals)

    def merge(self, views: DataFrame) -> None:
        """Merge the events in ``views`` that are not yet included in the totals.

        Events are first written to a deduplication store and merged from there. Events stored by
        an interrupted merge are applied by the next one, and none is counted twice.
        """
        if self._totals.next_batch() == 0:
            raise ValueError(
                f"create the table in {self._totals.path} before merging into it"
            )
        ledger_batch_id = self._ledger.next_batch()
        self._ledger.admit(views.filter(has(*PAIR_KEY)), ledger_batch_id)
        # The export is batch 0 of the totals, so their batch IDs are one ahead of the ledger's.
        for batch_id in range(self._totals.next_batch(), ledger_batch_id + 2):
            self._totals.write(batch_id, partial(self._logged, entry=batch_id - 1))

    def read(self) -> DataFrame:
        """Return the totals with the log's ``change``: 'inserted', 'updated' or 'unchanged'."""
        change_type = (
            F.when(F.col("lines") == 0, "inserted")
            .when(F.col("reports") == 0, "unchanged")
            .otherwise("updated")
        )
        return (
            self._totals.read()
            .withColumn("change", change_type)
            .drop("lines", "reports")
        )

    def _logged(self, entry: int) -> DataFrame:
        return view_totals(self._ledger.read_batch(entry)).withColumn("lines", F.lit(0))


class UnseenRecommendations:
    """Top unwatched items per user for a fixed model, refreshed incrementally as views arrive."""

    def __init__(self, model: FactorModel, how_many: int, base_dir: str) -> None:
        self._model, self._how_many = model, how_many
        self._lists = UpsertTable(
            model.spark,
            files.join(base_dir, "lists"),
            "user_id bigint, position int, item_id bigint, score double",
            keys=PAIR_KEY,
        )
        self._changes = AppendTable(
            model.spark,
            files.join(base_dir, "changes"),
            "user_id bigint, item_id bigint, old_position int, new_position int, change string, "
            "score double",
        )

    def create(self, history: DataFrame) -> None:
        """Write the initial recommendations, excluding ``history``, unless the table exists."""
        with scratch_scope(self._model.spark):
            self._lists.write(
                0, lambda: recommend(self._model, self._how_many, excluding=history)
            )

    def refresh(self, history: DataFrame, new_views: DataFrame) -> DataFrame:
        """Update the recommendations and return the changes.

        Args:
            history: All views, including the new ones.
            new_views: Views since the last refresh. Only users with a new view of one of their
                recommended items are re-ranked.

        Returns:
            The stored output of :func:`tacitrec.operators.recommend.diff_recommendations`, plus
            any changes that an interrupted refresh recorded but did not apply.
        """
        if self._lists.next_batch() == 0:
            raise ValueError(
                f"create the table in {self._lists.path} before refreshing it"
            )
        recovered_changes = self._apply_stored_changes()
        batch_id = self._lists.next_batch()
        with scratch_scope(self._model.spark):
            self._changes.write(batch_id, lambda: self._changes_by(history, new_views))
        changes = self._apply_stored_changes()
        return (
            changes
            if recovered_changes is None
            else recovered_changes.unionByName(changes)
        )

    def read(self) -> DataFrame:
        """Return the current recommendations as ``(user_id, position, item_id, score)``."""
        return self._lists.read()

    def _changes_by(self, history: DataFrame, new_views: DataFrame) -> DataFrame:
        old_recs = self._lists.read()
        watched_recs = old_recs.join(pairs(new_views), PAIR_KEY, "left_semi")
        affected_users = materialize(watched_recs.select("user_id").distinct())
        new_recs = recommend(
            self._model, self._how_many, users=affected_users, excluding=history
        )
        return diff_recommendations(filter_users(old_recs, affected_users), new_recs)

    def _apply_stored_changes(self) -> DataFrame | None:
        batch_id = self._lists.next_batch()
        position = F.col("new_position")
        if batch_id >= self._changes.next_batch():
            return None
        changes = self._changes.read_batch(batch_id)
        updates = changes.withColumns(
            {"position": position, "deleted": position.isNull()}
        )
        self._lists.write(batch_id, lambda: updates)
        return changes
