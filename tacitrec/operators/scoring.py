"""Score user-item pairs and measure prediction error against the observed feedback."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.evaluation_order import evaluate_once
from tacitrec.functions.vectors import dot
from tacitrec.kernels.ranks import PairFunction, dot_products
from tacitrec.kernels.vectors import Vectors, to_matrix
from tacitrec.operators.factors import FactorModel
from tacitrec.operators.interactions import PAIR_KEY, pairs
from tacitrec.operators.joins import join_skewed, never_broadcast
from tacitrec.operators.windows import find_hot_keys, with_running_total
from tacitrec.runtime.scratch import materialize

# Adds ``score`` to a DataFrame with ``user_id`` and ``item_id``, preserving all other columns.
# Unscorable rows may be dropped or scored as null or NaN. Every metric accepts any such function.
# The three classes below also let the exact AUC avoid expanding every pair into a row.
Scorer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class VectorScorer:
    """Scores pairs that have factors in ``model`` by applying a vectorised ``function`` to them."""

    model: FactorModel
    function: PairFunction = dot_products

    def __call__(self, df: DataFrame) -> DataFrame:
        score_fn = self.function
        if score_fn is dot_products:
            return score(df, self.model)

        @F.arrow_udf("double")
        def score_pairs(users: pa.Array, items: pa.Array) -> pa.Array:
            struct_fields = users.flatten(), items.flatten()
            vectors = (
                Vectors(ids.to_numpy(), to_matrix(features))
                for ids, features in struct_fields
            )
            return pa.array(score_fn(*vectors), pa.float64())

        scores = score_pairs(
            F.struct("user_id", "user_features"), F.struct("item_id", "item_features")
        )
        return _join_factors(df, self.model, "inner").select(
            *df.columns, scores.alias("score")
        )


@dataclass(frozen=True)
class ItemScorer:
    """Looks up non-personalised scores in an ``(item_id, score)`` table, or uses ``default``."""

    table: DataFrame
    default: float | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        joined = join_skewed(
            df, self.table.select("item_id", "score"), "item_id", "left"
        )
        return joined.withColumn("score", F.coalesce("score", F.lit(self.default)))


@dataclass(frozen=True)
class PairScorer:
    """Scores only the pairs in a ``(user_id, item_id, score)`` table with one row per pair."""

    table: DataFrame

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.join(self.table.select(*PAIR_KEY, "score"), PAIR_KEY)


def score(df: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``score``, dropping rows whose user or item has no factor vector."""
    return _join_factors(df, model, "inner").select(
        *df.columns, dot("user_features", "item_features", model.rank).alias("score")
    )


def score_with_cold_start(df: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``known_user``, ``known_item`` and ``score``, which is NaN unless both are known."""
    dot_product = dot("user_features", "item_features", model.rank)
    return _join_factors(df, model, "left").select(
        *df.columns,
        F.col("user_features").isNotNull().alias("known_user"),
        F.col("item_features").isNotNull().alias("known_item"),
        F.coalesce(dot_product, F.lit(float("nan"))).alias("score"),
    )


def popularity_scorer(interactions: DataFrame) -> ItemScorer:
    """Return a popularity baseline that scores each item by its total strength, or 0 if unseen."""
    total_strength = F.sum("strength").cast("double").alias("score")
    return ItemScorer(
        materialize(interactions.groupBy("item_id").agg(total_strength)), default=0.0
    )


def scorable(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Apply ``scorer`` and drop rows whose ``score`` is null or NaN."""
    scored = scorer(df).select(*df.columns, evaluate_once(F.col("score")))
    return scored.filter(F.col("score").isNotNull() & ~F.isnan("score"))


def group_scores_by_user(df: DataFrame, scorer: Scorer, page_size: int) -> DataFrame:
    """Collect each user's scorable ``item_ids``, ascending, with ``scores`` and row ``counts``.

    Returns one row per user and 1-based ``page``, each with at most ``page_size`` items.
    """
    counts = materialize(pairs(df).groupBy(*PAIR_KEY).count())
    numbered = with_running_total(
        scorable(counts, scorer),
        "user_id",
        ["item_id"],
        F.lit(1),
        hot=find_hot_keys(counts, "user_id"),
    )
    entries = F.sort_array(F.collect_list(F.struct("item_id", "score", "count")))
    return (
        numbered.groupBy(
            "user_id", F.ceil(F.col("running_total") / page_size).alias("page")
        )
        .agg(entries.alias("entries"))
        .select("user_id", "page", "entries.item_id", "entries.score", "entries.count")
        .toDF("user_id", "page", "item_ids", "scores", "counts")
    )


def compute_mse(interactions: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row with ``scored_rows`` and two variants of MSE and RMSE against the strengths.

    ``row_mse`` weights all rows equally. ``mse`` weights each row by its pair's row count, which is
    equivalent to joining actuals to predictions on the pair key, without running that join.
    Implicit model scores lie roughly between 0 and 1, so neither says much about ranking quality.
    """
    strength = F.col("strength").cast("double")
    observed = interactions.filter(strength.isNotNull())
    pair_stats = observed.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("n"),
        F.avg(strength).alias("mean"),
        F.var_pop(strength).alias("var"),
    )
    row_count = F.col("n").cast("double")
    pair_mse = F.col("var") + F.pow(F.col("mean") - F.col("score"), 2)
    mse, row_mse = (
        F.sum(weight * pair_mse) / F.sum(weight)
        for weight in (row_count * row_count, row_count)
    )
    return scorable(pair_stats, scorer).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("scored_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        row_mse.alias("row_mse"),
        F.sqrt(row_mse).alias("row_rmse"),
    )


def _join_factors(df: DataFrame, model: FactorModel, how: str) -> DataFrame:
    for side, factors in ("user", model.users), ("item", model.items):
        vectors = factors.named(f"{side}_id", f"{side}_features")
        vectors = F.broadcast(vectors) if factors.is_small else never_broadcast(vectors)
        df = join_skewed(df, vectors, f"{side}_id", how)
    return df
