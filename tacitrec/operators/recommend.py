"""Top-k recommendations from a factor model. Ties are always broken by lower id."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.lists import empty_if_null, or_empty
from tacitrec.functions.randomness import DEFAULT_SEED, uniform
from tacitrec.kernels.search import Precision
from tacitrec.operators.factors import FactorModel, Factors, popularity_model
from tacitrec.operators.interactions import (
    PAIR_KEY,
    audiences,
    distinct_pairs,
    filter_users,
    pairs,
)
from tacitrec.operators.joins import never_broadcast
from tacitrec.operators.search import (
    find_top_matches,
    find_top_matches_broadcast_queries,
)
from tacitrec.runtime.limits import TASK_ROWS
from tacitrec.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Candidate alignment thresholds, cheapest first.
_ALIGNMENTS = (0.85, 0.9, 0.95)
# The sample recall must exceed the target by this many standard errors.
_STANDARD_ERRORS = 3


def recommend(
    model: FactorModel,
    how_many: int,
    *,
    users: DataFrame | None = None,
    excluding: DataFrame | None = None,
    alignment: float = 1.0,
) -> DataFrame:
    """Return each user's top items as ``(user_id, position, item_id, score)``.

    Args:
        model: Provides the users and the candidate items.
        how_many: The number of items per user; fewer are returned only if candidates run out.
        users: Limits the result to these ``user_id`` values. Those without a vector get no rows.
        excluding: User-item pairs, such as a history, to remove before top-k selection.
        alignment: Values below 1 enable approximate search, which stops once no item whose cosine
            similarity to the user is at most this could enter their top k. Returned scores are
            always exact, and a user's results depend only on that user and the items.
    """
    is_exact_unfiltered = users is None and excluding is None and alignment >= 1
    if is_exact_unfiltered and _should_broadcast_users(model, how_many):
        matches = find_top_matches_broadcast_queries(model.users, model.items, how_many)
        return matches.toDF("user_id", "position", "item_id", "score")
    queries = filter_users(model.users.named("user_id"), users).toDF(
        "query_id", "features"
    )
    if excluding is not None:
        excluding = filter_users(pairs(excluding), users).toDF("query_id", "id")
    matches = find_top_matches(
        queries.withColumn("how_many", F.lit(how_many)),
        model.items,
        excluded=excluding,
        precision=Precision(alignment=alignment),
        query_count=model.users.size,
    )
    return matches.toDF("user_id", "position", "item_id", "score")


def calibrate_alignment(
    model: FactorModel,
    how_many: int,
    recall: float = 0.95,
    sample_size: int = 2000,
    seed: int = DEFAULT_SEED,
) -> float:
    """Choose the cheapest alignment at which approximate search meets the target ``recall``.

    Compares approximate and exact results for ``sample_size`` random users: an item is a hit if it
    scores at least as high as the user's last exact result. If no alignment meets the target with
    enough confidence, returns 1, which makes the search exact.
    """
    size = min(sample_size, model.users.size)
    if not (size and model.items.size and how_many):
        return 1.0
    sample = model.users.table.orderBy(uniform("trial", seed, "id"), "id").limit(size)
    users = Factors(sample, model.users.rank, size).materialized()
    sample_model = FactorModel(users=users, items=model.items)
    exact = recommend(sample_model, how_many)
    thresholds = materialize(exact.groupBy("user_id").agg(F.min("score").alias("bar")))
    user_recall = F.avg((F.col("score") >= F.col("bar")).cast("int")).alias("hits")
    for alignment in _ALIGNMENTS:
        approx = recommend(sample_model, how_many, alignment=alignment).join(
            thresholds, "user_id"
        )
        per_user = approx.groupBy("user_id").agg(user_recall)
        mean, stddev = per_user.agg(F.avg("hits"), F.stddev_pop("hits")).first()
        log.info(
            "alignment %s has a recall of %.4f for %d users", alignment, mean, size
        )
        if mean - _STANDARD_ERRORS * stddev / math.sqrt(size) >= recall:
            return alignment
    return 1.0


def recommend_users(model: FactorModel, how_many: int) -> DataFrame:
    """Return each item's top users as ``(item_id, position, user_id, score)``."""
    transposed = FactorModel(users=model.items, items=model.users)
    return recommend(transposed, how_many).toDF(
        "item_id", "position", "user_id", "score"
    )


def recommend_popular(history: DataFrame, users: DataFrame, how_many: int) -> DataFrame:
    """Recommend the items with the largest ``audience`` to ``users``, excluding their history."""
    model = popularity_model(users, audiences(history), "audience")
    top_items = recommend(
        model, how_many, users=model.users.named("user_id"), excluding=history
    )
    return top_items.withColumn("audience", F.col("score").cast("bigint")).drop("score")


def with_seen(recommendations: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``seen`` flag for pairs in the history. Seen items keep their position."""
    seen = distinct_pairs(history).withColumn("seen", F.lit(True))
    return recommendations.join(never_broadcast(seen), PAIR_KEY, "left").select(
        *recommendations.columns, F.col("seen").isNotNull().alias("seen")
    )


def split_seen_and_new(
    recommendations: DataFrame, history: DataFrame, users: DataFrame
) -> DataFrame:
    """Split recommendations into ``seen_ids`` and ``new_ids`` for the distinct ``users``."""
    by_user = with_seen(recommendations, history).groupBy("user_id")
    item_lists = by_user.agg(
        empty_if_null("item_id", by="position", where=F.col("seen")).alias("seen_ids"),
        empty_if_null("item_id", by="position", where=~F.col("seen")).alias("new_ids"),
    )
    return users.join(item_lists, "user_id", "left").select(
        "user_id",
        or_empty("seen_ids").alias("seen_ids"),
        or_empty("new_ids").alias("new_ids"),
    )


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs whose position differs, with ``change``: 'added', 'removed' or 'moved'.

    ``old_position`` is null for added items and ``new_position`` for removed ones; ``score`` comes
    from ``new``.
    """
    before = old.select(*PAIR_KEY, F.col("position").alias("old_position"))
    after = new.select(*PAIR_KEY, F.col("position").alias("new_position"), "score")
    change = (
        F.when(F.col("old_position").isNull(), "added")
        .when(F.col("new_position").isNull(), "removed")
        .otherwise("moved")
    )
    has_changed = ~F.col("old_position").eqNullSafe(F.col("new_position"))
    return (
        before.join(after, PAIR_KEY, "full")
        .filter(has_changed)
        .withColumn("change", change)
    )


def _should_broadcast_users(model: FactorModel, how_many: int) -> bool:
    """Return whether only the user factors are small and all top-k results fit in one task."""
    results_fit = 0 < model.users.size * how_many <= TASK_ROWS.of(model.spark)
    return results_fit and model.users.is_small and not model.items.is_small
