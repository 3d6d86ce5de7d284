"""Offline evaluation of recommendations against observed user interactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.randomness import DEFAULT_SEED
from tacitrec.operators import als
from tacitrec.operators.interactions import PAIR_KEY, distinct_pairs, has, filter_users
from tacitrec.operators.joins import never_broadcast
from tacitrec.operators.least_squares import AlsSettings
from tacitrec.operators.recommend import recommend, recommend_popular
from tacitrec.operators.views import deduplicate_reports
from tacitrec.runtime.parallel import run_concurrently
from tacitrec.runtime.scratch import materialize


def ranking_metrics(
    recommendations: DataFrame,
    history: DataFrame,
    users: DataFrame,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Compute mean precision, recall, hit rate and NDCG at each cutoff ``k``.

    A user's relevant items are those in their ``history``. Metrics are averaged over the ``users``
    with at least one relevant item, and are null if there are no such users.
    """
    relevant = distinct_pairs(filter_users(history, users))
    with_positions = relevant.join(never_broadcast(recommendations), PAIR_KEY, "left")
    position = F.col("position")
    per_user = with_positions.groupBy("user_id").agg(
        F.count("*").alias("relevant"),
        *[F.count_if(position <= k).alias(f"hits_{k}") for k in cutoffs],
        *[
            F.sum(F.when(position <= k, _rank_discount(position))).alias(f"gain_{k}")
            for k in cutoffs
        ],
    )

    def metrics_at(k: int) -> Column:
        hits = F.col(f"hits_{k}")
        dcg = F.coalesce(f"gain_{k}", F.lit(0.0))
        ideal_positions = F.sequence(F.lit(1), F.least(F.lit(k), "relevant"))
        idcg = F.aggregate(
            ideal_positions, F.lit(0.0), lambda acc, pos: acc + _rank_discount(pos)
        )
        return F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("users"),
            F.avg(hits / k).alias("precision_at_k"),
            F.avg(hits / F.col("relevant")).alias("recall_at_k"),
            F.avg((hits > 0).cast("double")).alias("hit_rate"),
            F.avg(dcg / idcg).alias("ndcg_at_k"),
        )

    return per_user.agg(F.array(*map(metrics_at, cutoffs)).alias("means")).select(
        F.inline("means")
    )


def item_exposure(
    recommendations: DataFrame, history: DataFrame, items: DataFrame
) -> DataFrame:
    """Compare how often each of the distinct ``items`` is recommended and consumed.

    Returns ``(item_id, lists, mean_position, viewers, listed_viewers)``, where ``listed_viewers``
    counts the users who were recommended the item and also consumed it.
    """
    consumed = distinct_pairs(history).withColumn("consumed", F.lit(True))
    per_item = (
        recommendations.join(consumed, PAIR_KEY, "full")
        .groupBy("item_id")
        .agg(
            F.count("position").alias("lists"),
            F.avg("position").alias("mean_position"),
            F.count("consumed").alias("viewers"),
            F.count(F.when(F.col("consumed"), F.col("position"))).alias(
                "listed_viewers"
            ),
        )
    )
    all_items = items.select("item_id").join(per_item, "item_id", "left")
    return all_items.fillna(0, ["lists", "viewers", "listed_viewers"])


def backtest(
    views: DataFrame,
    settings: AlsSettings,
    *,
    test_days: int,
    how_many: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out the last ``test_days``, train on the rest, and measure hit rate on unseen items.

    Returns ``(model, users, hit_rate)`` for 'als' and 'popularity'. ``users`` counts those who have
    training views and watched a previously unseen item in the test period.
    """
    valid_views = views.filter(has(*PAIR_KEY, "viewed_at") & (F.col("view_count") > 0))
    last_day = valid_views.agg(F.max(F.to_date("viewed_at"))).scalar()
    is_train = F.datediff(last_day, F.to_date("viewed_at")) >= test_days
    interactions = materialize(
        deduplicate_reports(valid_views)
        .withColumn("strength", F.when(is_train, F.col("view_count")))
        .groupBy(*PAIR_KEY)
        .agg(F.sum("strength").alias("strength"))
    )
    training = interactions.filter(F.col("strength").isNotNull())
    holdout = interactions.filter(F.col("strength").isNull())
    users = materialize(
        interactions.groupBy("user_id")
        .agg(F.count("strength").between(1, F.count("*") - 1).alias("has_both"))
        .filter("has_both")
    )

    def compute_hit_rate(model_name: str, recommendations: DataFrame) -> DataFrame:
        matched = never_broadcast(recommendations).join(holdout, PAIR_KEY)
        hits = matched.groupBy("user_id").agg(F.count("*").alias("hits"))
        return users.join(hits, "user_id", "left").agg(
            F.lit(model_name).alias("model"),
            F.count("*").alias("users"),
            F.try_divide(F.count("hits"), F.count("*")).alias("hit_rate"),
        )

    def evaluate_als() -> DataFrame:
        model = als.fit(training, settings, seed)
        return compute_hit_rate(
            "als", recommend(model, how_many, users=users, excluding=training)
        )

    def evaluate_popularity() -> DataFrame:
        return materialize(
            compute_hit_rate("popularity", recommend_popular(training, users, how_many))
        )

    return DataFrame.unionByName(
        *run_concurrently(views.sparkSession, evaluate_als, evaluate_popularity)
    )


def _rank_discount(position: Column) -> Column:
    return 1 / F.log2(position + 1)
