"""Item similarity by audience overlap: a model-free baseline for a model's nearest neighbours."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.kernels.overlap import add_baskets, best_of_totals, count_cooccurrences
from tacitrec.operators.blocks import cogroup
from tacitrec.operators.interactions import distinct_pairs
from tacitrec.operators.joins import join_skewed, never_broadcast
from tacitrec.operators.neighbours import NeighbourLists
from tacitrec.operators.totals import aggregate_matrix, totals_fit_in_memory
from tacitrec.operators.windows import top_n_per_group
from tacitrec.runtime.limits import LIST_LENGTH, TASK_ROWS
from tacitrec.runtime.parallel import run_concurrently, task_count
from tacitrec.runtime.scratch import materialize

# Incrementing a co-occurrence count is far cheaper than processing a least-squares cell.
_TALLIES_PER_ROW = 20
_COUNTS_SCHEMA = "item_id bigint, other_id bigint, shared bigint, audiences bigint"


def overlapping_items(history: DataFrame, how_many: int) -> DataFrame:
    """Return each item's top matches by audience Jaccard similarity, breaking ties by lower id.

    The result is exact: users are not sampled. Baskets are never exploded into item pairs. If the
    co-occurrence matrix fits in one task's memory, baskets are counted map-side. Otherwise each
    block of items receives its users' baskets once, then counts and keeps the top matches one item
    at a time. In that case, partial counts are merged by a shuffle only for items whose audience
    is too large for one task.

    Returns:
        ``(item_id, position, other_id, shared, jaccard)``.
    """
    spark = history.sparkSession
    edges = materialize(distinct_pairs(history))
    basket_size = F.col("count").cast("double")
    audiences, (num_edges, num_pairs) = run_concurrently(
        spark,
        lambda: materialize(
            edges.groupBy("item_id").agg(F.count("*").alias("audience"))
        ),
        edges.groupBy("user_id")
        .count()
        .agg(F.sum(basket_size), F.sum(basket_size * basket_size))
        .first,
    )
    num_edges = int(num_edges or 0)
    num_items = audiences.count()
    if totals_fit_in_memory(
        spark, (num_items, num_items)
    ) and num_items <= LIST_LENGTH.of(spark):
        counts = _count_in_place(
            edges, audiences.toArrow().sort_by("item_id"), num_edges, how_many
        )
    else:
        counts = _count_in_blocks(edges, audiences, num_edges, num_pairs or 0, how_many)
    scored = counts.withColumn(
        "jaccard", F.col("shared") / (F.col("audiences") - F.col("shared"))
    )
    top_matches = top_n_per_group(
        scored, ["item_id"], [F.desc("jaccard"), "other_id"], how_many
    )
    return top_matches.select("item_id", "position", "other_id", "shared", "jaccard")


def _count_in_place(
    edges: DataFrame, audiences: pa.Table, num_edges: int, how_many: int
) -> DataFrame:
    spark = edges.sparkSession
    item_ids = audiences["item_id"].to_numpy()
    sizes = audiences["audience"].to_numpy()
    user_blocks = task_count(spark, num_edges, TASK_ROWS.of(spark))
    return aggregate_matrix(
        NeighbourLists(edges, "user_id", "item_id", [], user_blocks).rows.select(
            "neighbour_ids"
        ),
        partial(add_baskets, item_ids=item_ids),
        partial(best_of_totals, item_ids=item_ids, sizes=sizes, how_many=how_many),
        _COUNTS_SCHEMA,
        shape=(len(item_ids), len(item_ids)),
        cells=num_edges,
        dtype=np.int32,
    )


def _count_in_blocks(
    edges: DataFrame,
    audiences: DataFrame,
    num_edges: int,
    num_pairs: float,
    how_many: int,
) -> DataFrame:
    spark = edges.sparkSession
    user_blocks = task_count(spark, num_edges, TASK_ROWS.of(spark))
    item_blocks = task_count(spark, num_pairs, TASK_ROWS.of(spark) * _TALLIES_PER_ROW)
    with_audience = join_skewed(edges, audiences, "item_id")
    anchors = NeighbourLists(edges, "item_id", "user_id", [], item_blocks)
    baskets, routes = run_concurrently(
        spark,
        lambda: NeighbourLists(
            with_audience, "user_id", "item_id", ["audience"], user_blocks
        ).rows,
        anchors.routes,
    )

    def count_block(block_anchors: pa.Table, block_baskets: pa.Table) -> pa.Table:
        return count_cooccurrences(block_anchors, block_baskets, how_many)

    routed_baskets = never_broadcast(routes).join(baskets.drop("block", "split"), "id")
    blocks = cogroup(anchors.rows, routed_baskets, ["block", "split"], item_blocks)
    counts = blocks.applyInArrow(count_block, _COUNTS_SCHEMA)
    if not anchors.any_split:
        return counts
    return counts.groupBy("item_id", "other_id", "audiences").agg(
        F.sum("shared").alias("shared")
    )
