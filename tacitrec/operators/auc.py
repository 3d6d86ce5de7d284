"""Per-user AUC: the fraction of a user's (positive, negative) pairs that a scorer ranks correctly.

A pair is a win only if the positive scores strictly higher; ties count as losses. Rows the scorer
cannot score are excluded. Wins are counted from sorted scores without enumerating the pairs. The
output schema is ``(user_id, positives, negatives, wins, auc)``, where ``auc`` is null for users
with no pairs.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.lists import or_empty
from tacitrec.functions.randomness import DEFAULT_SEED, uniform_index
from tacitrec.kernels.ranks import PairFunction, count_wins, score_own_items
from tacitrec.operators.blocks import map_skewed_blocks, map_with_broadcast
from tacitrec.operators.factors import Factors
from tacitrec.operators.indexing import Indexed, index_by
from tacitrec.operators.interactions import PAIR_KEY, pairs
from tacitrec.operators.joins import join_skewed, never_broadcast
from tacitrec.operators.sampling import sample_negative_items
from tacitrec.operators.scoring import (
    ItemScorer,
    PairScorer,
    Scorer,
    VectorScorer,
    scorable,
)
from tacitrec.operators.windows import find_hot_keys, with_running_total
from tacitrec.runtime.limits import HOT_KEY_ROWS, LIST_LENGTH, TASK_ROWS
from tacitrec.runtime.parallel import task_count
from tacitrec.runtime.scratch import materialize

_WINS_SCHEMA = "user_id bigint, positives bigint, negatives bigint, wins bigint"
_POSITIVE_SCORES_SCHEMA = (
    "user_id bigint, block bigint, scores array<double>, weights array<bigint>"
)


class EvaluationSamples(NamedTuple):
    """Positives and sampled negatives that can be reused to compare scorers.

    Attributes:
        positives: ``(user_id, item_id, positives)``, where ``positives`` is the pair's row count.
        negatives: ``(user_id, draw, item_id)``.
        hot_users: IDs of users with too many positives and negatives for a single task.
    """

    positives: DataFrame
    negatives: DataFrame
    hot_users: list[int]

    def materialized(self) -> EvaluationSamples:
        """Return a copy with the negatives materialized, so they are sampled only once."""
        return self._replace(negatives=materialize(self.negatives))


def count_positives(df: DataFrame) -> DataFrame:
    """Count the rows per user-item pair as ``positives`` and materialize the result."""
    return materialize(
        pairs(df).groupBy(*PAIR_KEY).agg(F.count("*").alias("positives"))
    )


def draw_evaluation_samples(
    positives: DataFrame, item_pool: Indexed, seed: int = DEFAULT_SEED
) -> EvaluationSamples:
    """Sample one negative per pair in ``positives``, the output of :func:`count_positives`."""
    may_have_hot_users = 2 * item_pool.size > HOT_KEY_ROWS.of(positives.sparkSession)
    hot_users = (
        find_hot_keys(positives, "user_id", weight=2) if may_have_hot_users else []
    )
    return EvaluationSamples(
        positives, sample_negative_items(positives, item_pool, seed), hot_users
    )


def sampled_auc(samples: EvaluationSamples, scorer: Scorer) -> DataFrame:
    """Compute each user's AUC against their sampled negatives."""
    negatives = samples.negatives.select(*PAIR_KEY, F.lit(0).alias("positives"))
    scored_pairs = scorable(samples.positives.unionByName(negatives), scorer)
    return _auc_per_user(_wins_from_scored_pairs(scored_pairs, samples.hot_users))


def exhaustive_auc(positives: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute each user's AUC against all items in ``positives`` that are not their own positives.

    ``positives`` is the output of :func:`count_positives`. The cost depends on the scorer. An
    :class:`ItemScorer` or :class:`PairScorer` is linear in the size of its table and the
    positives. A :class:`VectorScorer` scores all pairs, but does so within each task. Any other
    scorer needs the pairs as rows, which are generated one block of users and items at a time.
    """
    if isinstance(scorer, VectorScorer):
        return _auc_per_user(_wins_by_vectors(positives, scorer))
    users, items = (positives.select(id_column).distinct() for id_column in PAIR_KEY)
    if isinstance(scorer, ItemScorer):
        return _auc_per_user(_wins_by_item_rank(positives, scorable(items, scorer)))
    if isinstance(scorer, PairScorer):
        scorer_pairs = join_skewed(
            scorer.table.select(*PAIR_KEY), users, "user_id", "left_semi"
        )
        candidates = join_skewed(scorer_pairs, items, "item_id", "left_semi")
    else:
        candidates = _pairs_in_blocks(materialize(users), index_by(items, "item_id"))
    labeled_pairs = scorable(candidates, scorer).join(
        never_broadcast(positives), PAIR_KEY, "left"
    )
    return _auc_per_user(
        _wins_from_scored_pairs(
            materialize(labeled_pairs.fillna({"positives": 0})), hot_users=None
        )
    )


def mean_auc(per_user: DataFrame) -> DataFrame:
    """Return one row with the number of ``users`` with an AUC and their unweighted mean ``auc``."""
    return per_user.agg(F.count("auc").alias("users"), F.avg("auc").alias("auc"))


def _wins_from_scored_pairs(
    scored_pairs: DataFrame, hot_users: list[int] | None
) -> DataFrame:
    """Count wins from scored pairs, treating rows with ``positives == 0`` as negatives."""
    negatives = (F.col("positives") == 0).cast("int").alias("negatives")
    labeled_scores = scored_pairs.select("user_id", "score", "positives", negatives)
    # Positives sort first on ties, so every preceding negative has a strictly lower score.
    running_totals = with_running_total(
        labeled_scores,
        "user_id",
        ["score", "negatives"],
        F.col("negatives"),
        hot=hot_users,
    )
    return running_totals.withColumn(
        "wins", F.col("positives") * F.col("running_total")
    )


def _wins_by_item_rank(positives: DataFrame, scored_items: DataFrame) -> DataFrame:
    """Count wins from a single global item ranking.

    A positive wins against all lower-scored items (``below``), excluding the user's own positives.
    """
    ranked = index_by(scored_items, "score", "item_id")
    score_ranks = materialize(
        ranked.rows.groupBy("score").agg(F.min("idx").alias("below"))
    )
    item_ranks = ranked.rows.join(score_ranks, "score").select("item_id", "below")
    positive_ranks = materialize(
        join_skewed(positives, item_ranks, "item_id")
        .groupBy("user_id", "below")
        .agg(F.count("*").alias("items"), F.sum("positives").alias("positives"))
    )
    positives_below = F.col("running_total") - F.col("items")
    return with_running_total(
        positive_ranks, "user_id", ["below"], F.col("items")
    ).select(
        "user_id",
        "positives",
        (F.when(positives_below == 0, ranked.size).otherwise(0) - F.col("items")).alias(
            "negatives"
        ),
        (F.col("positives") * (F.col("below") - positives_below)).alias("wins"),
    )


def _pairs_in_blocks(users: DataFrame, items: Indexed) -> DataFrame:
    """Cross join users and items in square blocks, each sized to roughly the per-task row limit."""
    spark = users.sparkSession
    user_count = users.count()
    block_size = math.isqrt(TASK_ROWS.of(spark))
    grid_rows, grid_cols = (
        max(1, math.ceil(size / block_size)) for size in (user_count, items.size)
    )
    all_rows, all_cols = (
        F.explode(F.expr(f"sequence(0L, {n - 1})")) for n in (grid_rows, grid_cols)
    )
    left = users.select(
        "user_id", uniform_index(grid_rows, "block", 0, "user_id"), all_cols
    )
    right = items.rows.select("item_id", all_rows, F.col("idx") % grid_cols)
    num_partitions = task_count(spark, grid_rows * grid_cols)
    left, right = (
        df.toDF(id_column, "row", "column").repartition(num_partitions, "row", "column")
        for df, id_column in zip((left, right), PAIR_KEY)
    )
    return left.join(never_broadcast(right), ["row", "column"]).select(*PAIR_KEY)


def _wins_by_vectors(positives: DataFrame, scorer: VectorScorer) -> DataFrame:
    model = scorer.model
    item_pool = positives.select(F.col("item_id").alias("id")).distinct()
    items = Factors(
        model.items.table.join(item_pool, "id", "left_semi"), model.rank
    ).materialized()
    num_blocks = max(1, math.ceil(items.size / items.block_size))
    item_vectors = items.table.withColumn(
        "block", uniform_index(num_blocks, "block", 0, "id")
    )
    # With a single block, partitioning by user alone builds the lists in the task that joins them
    # to the user vectors, avoiding a shuffle. Otherwise, the block key spreads hot users over tasks.
    keys = ["user_id"] if items.fits_one_block else ["user_id", "block"]
    # Each task sorts its positives twice (as rows and as lists), plus the user vectors.
    estimated_rows = 2 * positives.count() + model.users.size
    num_partitions = task_count(model.spark, estimated_rows, TASK_ROWS.of(model.spark))
    user_positives = (
        join_skewed(
            positives,
            item_vectors.select(F.col("id").alias("item_id"), "block"),
            "item_id",
        )
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("item_id", "positives")).alias("own"))
        .select(*keys, "own.item_id", "own.positives")
        .toDF(*keys, "own_ids", "weights")
        .join(model.users.named("user_id"), "user_id")
    )
    if items.fits_one_block:
        return map_with_broadcast(
            user_positives,
            items,
            partial(count_wins, score=scorer.function),
            _WINS_SCHEMA,
        )
    return _wins_across_blocks(
        materialize(user_positives), item_vectors, num_blocks, scorer.function
    )


def _wins_across_blocks(
    user_positives: DataFrame,
    item_vectors: DataFrame,
    num_blocks: int,
    scorer: PairFunction,
) -> DataFrame:
    """Score each positive in its block, then replicate the scores to all blocks to count wins."""
    score_kernel, count_kernel = (
        partial(kernel, score=scorer) for kernel in (score_own_items, count_wins)
    )
    block_scores = materialize(
        map_skewed_blocks(
            user_positives,
            "user_id",
            item_vectors,
            score_kernel,
            _POSITIVE_SCORES_SCHEMA,
        )
    )
    merged_scores = materialize(_merge_score_lists(block_scores))
    all_blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1)))
    replicated_scores = (
        merged_scores.join(
            user_positives.select("user_id", "features").dropDuplicates(["user_id"]),
            "user_id",
        )
        .withColumn("block", all_blocks)
        .join(
            never_broadcast(user_positives.drop("weights", "features")),
            ["user_id", "block"],
            "left",
        )
        .withColumn("own_ids", or_empty("own_ids"))
    )
    # Each chunk of a user's positives is evaluated against every block, so positives are counted
    # once per block and negatives once per chunk. Divide to correct for this.
    return (
        map_skewed_blocks(
            replicated_scores, "user_id", item_vectors, count_kernel, _WINS_SCHEMA
        )
        .groupBy("user_id")
        .agg(
            F.expr(f"sum(positives) div {num_blocks}").alias("positives"),
            F.expr(f"sum(negatives) div (count(*) div {num_blocks})").alias(
                "negatives"
            ),
            F.sum("wins").alias("wins"),
        )
    )


def _merge_score_lists(block_scores: DataFrame) -> DataFrame:
    """Merge each user's per-block score lists into chunks, as each is replicated to all blocks."""
    num_chunks = F.ceil(
        F.sum(F.size("scores")) / LIST_LENGTH.of(block_scores.sparkSession)
    )
    chunk_counts = block_scores.groupBy("user_id").agg(num_chunks.alias("pieces"))
    return (
        join_skewed(block_scores, never_broadcast(chunk_counts), "user_id")
        .withColumn("piece", F.col("block") % F.col("pieces"))
        .groupBy("user_id", "piece")
        .agg(F.collect_list(F.struct("scores", "weights")).alias("lists"))
        .select("user_id", F.flatten("lists.scores"), F.flatten("lists.weights"))
        .toDF("user_id", "scores", "weights")
    )


def _auc_per_user(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    )
    return totals.withColumn(
        "auc", F.try_divide("wins", F.col("positives") * F.col("negatives"))
    )
