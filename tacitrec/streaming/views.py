"""Streaming jobs over the view log that deduplicate on ``log_id`` and never drop late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.operators.factors import FactorModel, Factors
from tacitrec.operators.interactions import PAIR_KEY, has
from tacitrec.operators.least_squares import AlsSettings, fold_in
from tacitrec.operators.monitoring import daily_error, daily_error_sums
from tacitrec.operators.views import view_strengths, view_totals
from tacitrec.operators.windows import top_n_per_group
from tacitrec.runtime import files
from tacitrec.sources.batch_tables import TotalsTable, UpsertTable
from tacitrec.streaming.running import Stream, for_each_deduplicated_batch


def start_view_totals(
    views: DataFrame, output: str, *, every: str | None = None
) -> Stream:
    """Incrementally maintain the training matrix, :func:`tacitrec.operators.views.view_totals`."""
    totals = TotalsTable(
        views.sparkSession,
        files.join(output, "view_totals"),
        "user_id bigint, item_id bigint, reports bigint, view_count bigint, watch_seconds bigint, "
        "first_viewed_at timestamp_ntz, last_viewed_at timestamp_ntz",
        keys=PAIR_KEY,
        merge={"first_viewed_at": F.min, "last_viewed_at": F.max},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.write(batch_id, lambda: view_totals(batch_df))

    valid_views = views.filter(has(*PAIR_KEY))
    return Stream(
        for_each_deduplicated_batch(
            valid_views, "log_id", output, process_batch, every
        ),
        totals.read,
    )


def start_daily_error(
    views: DataFrame, model: FactorModel, output: str, *, every: str | None = None
) -> Stream:
    """Maintain ``(day, reports, mean_score, rmse)`` over the view events the model can score."""
    error_sums = TotalsTable(
        views.sparkSession,
        files.join(output, "daily_error"),
        "day date, reports bigint, score_sum double, squared_error_sum double",
        keys=["day"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        error_sums.write(batch_id, lambda: daily_error_sums(batch_df, model))

    valid_views = _select_non_null(views, *PAIR_KEY, "view_count", "viewed_at")
    query = for_each_deduplicated_batch(
        valid_views, "log_id", output, process_batch, every
    )
    return Stream(query, lambda: daily_error(error_sums.read()))


def start_daily_top(
    views: DataFrame, how_many: int, output: str, *, every: str | None = None
) -> Stream:
    """Maintain each day's most viewed items as ``(day, position, item_id, view_count)``."""
    spark = views.sparkSession
    totals = TotalsTable(
        spark,
        files.join(output, "daily_views"),
        "day date, item_id bigint, view_count bigint",
        keys=["day", "item_id"],
    )
    rankings = UpsertTable(
        spark,
        files.join(output, "daily_top"),
        "day date, position int, item_id bigint, view_count bigint",
        keys=["day", "position"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_day_item = batch_df.groupBy(F.to_date("viewed_at").alias("day"), "item_id")
        totals.write(
            batch_id, lambda: by_day_item.agg(F.sum("view_count").alias("view_count"))
        )
        daily_totals = totals.read_touched(batch_id)
        order = [F.desc("view_count"), "item_id"]
        rankings.write(
            batch_id, lambda: top_n_per_group(daily_totals, ["day"], order, how_many)
        )

    valid_views = _select_non_null(views, "item_id", "view_count", "viewed_at").filter(
        F.col("view_count") > 0
    )
    return Stream(
        for_each_deduplicated_batch(
            valid_views, "log_id", output, process_batch, every
        ),
        rankings.read,
    )


def start_user_vectors(
    views: DataFrame,
    items: Factors,
    settings: AlsSettings,
    output: str,
    *,
    every: str | None = None,
) -> Stream:
    """Maintain ``(user_id, features)`` by folding in each user's views against fixed ``items``."""
    spark = views.sparkSession
    strengths = TotalsTable(
        spark,
        files.join(output, "view_strengths"),
        "user_id bigint, item_id bigint, strength bigint",
        keys=PAIR_KEY,
    )
    vectors = UpsertTable(
        spark,
        files.join(output, "user_vectors"),
        "user_id bigint, features array<double>",
        keys=["user_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        strengths.write(batch_id, lambda: view_strengths(batch_df))
        histories = strengths.read_touched(batch_id)
        vectors.write(
            batch_id, lambda: fold_in(histories, items, settings).named("user_id")
        )

    valid_views = _select_non_null(views, *PAIR_KEY, "view_count").filter(
        F.col("view_count") > 0
    )
    return Stream(
        for_each_deduplicated_batch(
            valid_views, "log_id", output, process_batch, every
        ),
        vectors.read,
    )


def _select_non_null(views: DataFrame, *columns: str) -> DataFrame:
    return views.select("log_id", *columns).filter(has(*columns))
