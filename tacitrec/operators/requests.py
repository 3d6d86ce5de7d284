"""Serving requests, ``(request_id, user_id, how_many, requested_at)``, from a factor model.

A request produces no rows if it asks for no items, or if the model has no vector for its user.
Responses are ``(request_id, position, user_id, item_id, score)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tacitrec.operators.factors import FactorModel
from tacitrec.operators.interactions import PAIR_KEY, has
from tacitrec.operators.joins import join_skewed, never_broadcast
from tacitrec.operators.search import find_top_matches
from tacitrec.runtime.scratch import materialize

DEFAULT_TOP_K = 10

_RESPONSE_COLUMNS = ["request_id", "position", "user_id", "item_id", "score"]


def serve_requests(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Deduplicate by ``request_id`` and return each request's top items, including watched ones."""
    valid_requests = materialize(
        _filter_valid_requests(requests).dropDuplicates(["request_id"])
    )
    queries = join_skewed(valid_requests, model.users.named("user_id"), "user_id")
    matches = find_top_matches(
        queries.withColumnRenamed("request_id", "query_id"), model.items
    )
    responses = matches.toDF("request_id", "position", "item_id", "score")
    return (
        never_broadcast(responses)
        .join(valid_requests, "request_id")
        .select(*_RESPONSE_COLUMNS)
    )


def first_views(views: DataFrame) -> DataFrame:
    """Return ``first_viewed_at`` for each user-item pair, ignoring reports with no timestamp."""
    valid_views = views.filter(has(*PAIR_KEY, "viewed_at"))
    return valid_views.groupBy(*PAIR_KEY).agg(
        F.min("viewed_at").alias("first_viewed_at")
    )


def recommend_unseen_for_requests(
    requests: DataFrame, model: FactorModel, history: DataFrame
) -> DataFrame:
    """Serve already deduplicated requests with the top items unseen as of ``requested_at``.

    ``history`` is the output of :func:`first_views`, and is scanned once. All of a user's requests
    share one search, which excludes items watched before the earliest request and over-fetches by
    the number of items first watched between the earliest and the latest.
    """
    valid_requests = _filter_valid_requests(requests)
    per_user = materialize(
        valid_requests.groupBy("user_id").agg(
            F.max("how_many").alias("how_many"),
            F.min("requested_at").alias("earliest"),
            F.max("requested_at").alias("latest"),
        )
    )
    viewed_at = F.col("first_viewed_at")
    watched = materialize(
        join_skewed(history, per_user, "user_id")
        .filter(viewed_at < F.col("latest"))
        .select(
            *PAIR_KEY, viewed_at, (viewed_at < F.col("earliest")).alias("before_all")
        )
    )
    watched_between_requests = watched.filter(~F.col("before_all")).drop("before_all")
    queries = (
        per_user.join(model.users.named("user_id"), "user_id")
        .join(watched_between_requests.groupBy("user_id").count(), "user_id", "left")
        .withColumn("how_many", F.col("how_many") + F.coalesce("count", F.lit(0)))
        .withColumnRenamed("user_id", "query_id")
    )
    excluded = watched.filter("before_all").select(*PAIR_KEY).toDF("query_id", "id")
    matches = find_top_matches(queries, model.items, excluded=excluded)

    # Bound each request's candidates by a running count of items unseen at all the user's requests.
    running_window = Window.partitionBy("user_id").orderBy("shared_position")
    candidates = (
        never_broadcast(matches.toDF("user_id", "shared_position", "item_id", "score"))
        .join(watched_between_requests, PAIR_KEY, "left")
        .withColumn("new_to_all", F.count_if(viewed_at.isNull()).over(running_window))
    )
    is_unseen = F.coalesce(viewed_at >= F.col("requested_at"), F.lit(True))
    position = F.row_number().over(
        Window.partitionBy("request_id").orderBy("shared_position")
    )
    return (
        join_skewed(valid_requests, never_broadcast(candidates), "user_id")
        .filter(is_unseen & (F.col("new_to_all") <= F.col("how_many")))
        .withColumn("position", position)
        .filter(F.col("position") <= F.col("how_many"))
        .select(*_RESPONSE_COLUMNS)
    )


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    with_defaults = requests.fillna({"how_many": DEFAULT_TOP_K})
    return with_defaults.filter(has("user_id") & (F.col("how_many") > 0))
