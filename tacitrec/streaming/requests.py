"""Serve recommendations for a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tacitrec.operators.factors import FactorModel
from tacitrec.operators.requests import recommend_unseen_for_requests, first_views
from tacitrec.runtime import files
from tacitrec.runtime.scratch import scratch_path
from tacitrec.sources.batch_tables import AppendTable
from tacitrec.sources.tables import publish, filter_by_keys
from tacitrec.streaming.running import Stream, for_each_deduplicated_batch


def start_answers(
    requests: DataFrame,
    views: DataFrame,
    model: FactorModel,
    output: str,
    *,
    every: str | None = None,
) -> Stream:
    """Serve each ``request_id`` once, excluding items the user had viewed as of the request time.

    ``views`` is read once at startup, and each batch looks up only its own users. The output table
    is ``(request_id, position, user_id, item_id, score)``.
    """
    spark = requests.sparkSession
    history = publish(
        first_views(views), scratch_path(spark, "history"), lookup_key="user_id"
    )
    responses = AppendTable(
        spark,
        files.join(output, "answers"),
        "request_id bigint, position int, user_id bigint, item_id bigint, score double",
    )

    def build_responses(batch_df: DataFrame) -> DataFrame:
        return recommend_unseen_for_requests(
            batch_df, model, filter_by_keys(history, batch_df, "user_id")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses.write(batch_id, lambda: build_responses(batch_df))

    return Stream(
        for_each_deduplicated_batch(
            requests, "request_id", output, process_batch, every
        ),
        responses.read,
    )
