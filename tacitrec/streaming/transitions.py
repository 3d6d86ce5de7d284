"""Count item-to-item transitions incrementally, inserting late views in event-time order.

A link connects two consecutive views of a user. A new view either follows the user's latest view
or splits an existing link, which must end at or after the new view. A batch therefore needs only
its users' latest views and the links that end at or after its earliest view; Parquet statistics
skip the rest. Links are append-only: if several start at the same view, the newest is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.operators.interactions import PAIR_KEY, has
from tacitrec.operators.joins import join_skewed
from tacitrec.operators.sequences import VIEWING_ORDER
from tacitrec.operators.windows import with_adjacent_row
from tacitrec.runtime import files
from tacitrec.runtime.parallel import run_concurrently
from tacitrec.runtime.scratch import materialize
from tacitrec.sources.batch_tables import AppendTable, TotalsTable, UpsertTable
from tacitrec.streaming.running import Stream, for_each_deduplicated_batch

_VIEW_COLUMNS = [*VIEWING_ORDER, *PAIR_KEY]
_VIEW_SCHEMA = "viewed_at timestamp_ntz, log_id bigint, user_id bigint, item_id bigint"


def start_transitions(
    views: DataFrame, output: str, *, every: str | None = None
) -> Stream:
    """Maintain ``(previous_item_id, item_id, transitions)`` over all users' consecutive views."""
    spark = views.sparkSession
    latest = UpsertTable(
        spark, files.join(output, "latest_views"), _VIEW_SCHEMA, keys=["user_id"]
    )
    links = AppendTable(
        spark,
        files.join(output, "links"),
        f"{_VIEW_SCHEMA}, next_viewed_at timestamp_ntz, next_item_id bigint, "
        "former_item_id bigint, batch bigint",
        lookup_key="user_id",
    )
    counts = TotalsTable(
        spark,
        files.join(output, "transitions"),
        "previous_item_id bigint, item_id bigint, transitions bigint",
        keys=["previous_item_id", "item_id"],
    )

    def build_batch_links(batch_df: DataFrame, batch_id: int) -> DataFrame:
        user_links = links.read_keys(batch_df, before=batch_id)
        predecessors = _find_predecessor_views(
            batch_df, user_links, latest.read_keys(batch_df, before=batch_id)
        )
        return _build_new_links(batch_df, materialize(predecessors)).withColumn(
            "batch", F.lit(batch_id)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        links.write(batch_id, lambda: build_batch_links(batch_df, batch_id))
        new_links = links.read_batch(batch_id)
        run_concurrently(
            spark,
            lambda: latest.write(
                batch_id, lambda: new_links.filter(~has("next_item_id"))
            ),
            lambda: counts.write(
                batch_id, lambda: _compute_transition_deltas(new_links)
            ),
        )

    valid_views = views.select(*_VIEW_COLUMNS).filter(has(*_VIEW_COLUMNS))
    query = for_each_deduplicated_batch(
        valid_views, "log_id", output, process_batch, every
    )
    return Stream(query, lambda: counts.read().filter(F.col("transitions") > 0))


def _find_predecessor_views(
    new_views: DataFrame, links: DataFrame, latest: DataFrame
) -> DataFrame:
    """Find stored views that may precede a new view, with each successor as ``former_item_id``."""
    link_end = F.col("next_viewed_at")
    recent_links = links.filter(link_end >= new_views.agg(F.min("viewed_at")).scalar())
    earliest_per_user = new_views.groupBy("user_id").agg(
        F.min("viewed_at").alias("earliest")
    )
    linked = (
        join_skewed(recent_links, earliest_per_user, "user_id")
        .filter(link_end >= F.col("earliest"))
        .groupBy(*_VIEW_COLUMNS)
        .agg(F.max_by("next_item_id", "batch").alias("former_item_id"))
    )
    return linked.unionByName(latest, allowMissingColumns=True)


def _build_new_links(new_views: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Link each user's consecutive views and return the links that start or end at a new view."""
    timeline = predecessors.withColumn("new", F.lit(False)).unionByName(
        new_views.withColumn("new", F.lit(True)), allowMissingColumns=True
    )
    linked = with_adjacent_row(
        timeline,
        "user_id",
        VIEWING_ORDER,
        ["viewed_at", "item_id", "new"],
        following=True,
    )
    return linked.filter(F.col("new") | F.col("neighbour.new")).withColumns(
        {
            "next_viewed_at": F.col("neighbour.viewed_at"),
            "next_item_id": F.col("neighbour.item_id"),
        }
    )


def _compute_transition_deltas(links: DataFrame) -> DataFrame:
    def build_deltas(successor_col: str, sign: int) -> DataFrame:
        signed = links.filter(has(successor_col)).select(
            "item_id", successor_col, F.lit(sign)
        )
        return signed.toDF("previous_item_id", "item_id", "transitions")

    deltas = build_deltas("next_item_id", 1).unionByName(
        build_deltas("former_item_id", -1)
    )
    net_delta = F.sum("transitions").alias("transitions")
    return deltas.groupBy("previous_item_id", "item_id").agg(net_delta)
