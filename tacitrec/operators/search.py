"""Top-k maximum inner product search without a cross join of queries and candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacitrec.functions.lists import or_empty
from tacitrec.functions.vectors import l2_norm
from tacitrec.kernels.search import (
    FIRST_CHECKPOINT,
    RELATIVE_ERROR,
    Candidates,
    Precision,
    best_matches,
    top_k_across_batches,
)
from tacitrec.kernels.vectors import ArrowRows, Vectors
from tacitrec.operators.blocks import map_skewed_blocks, map_with_broadcast
from tacitrec.operators.factors import Factors
from tacitrec.operators.indexing import index_by
from tacitrec.operators.joins import join_skewed, never_broadcast
from tacitrec.operators.windows import top_n_per_group
from tacitrec.runtime.limits import TASK_ROWS
from tacitrec.runtime.parallel import shuffle_partition_count, task_count
from tacitrec.runtime.scratch import materialize

EXACT = Precision()

_MATCHES_SCHEMA = "query_id bigint, position int, id bigint, score double"


def find_top_matches(
    queries: DataFrame,
    candidates: Factors,
    *,
    excluded: DataFrame | None = None,
    precision: Precision = EXACT,
    query_count: int | None = None,
) -> DataFrame:
    """Return each query's top-k candidates by dot product, breaking ties by ascending id.

    Candidates are broadcast if they fit in one block. Otherwise, only the block with the largest
    norms is broadcast. Its matches set a score threshold for each query, which is used to prune
    the remaining blocks that cannot improve the result.

    Args:
        queries: Rows with a unique ``query_id``, ``features``, and ``how_many`` matches to return.
        candidates: The vectors to search.
        excluded: ``(query_id, id)`` pairs to remove before taking the top k. May have duplicates.
        precision: Controls score rounding and how approximate the search may be.
        query_count: An upper bound on the number of queries, used to choose the task count. If
            omitted, the shuffle partition count is used.

    Returns:
        ``(query_id, position, id, score)``.
    """
    if not candidates.fits_one_block:
        return _search_by_descending_norm(
            materialize(queries), candidates, excluded, precision
        )
    block_candidates = candidates.table.withColumn("block", F.lit(0))
    kernel_input = _build_kernel_input(
        queries.withColumn("block", F.lit(0)), block_candidates, excluded
    )
    spark = queries.sparkSession
    rows_per_task = TASK_ROWS.of(spark)
    num_tasks = (
        task_count(spark, query_count, rows_per_task)
        if query_count
        else shuffle_partition_count(spark)
    )
    # Hash the id, or Spark would reuse a join's partitions, which it coalesces as small in bytes.
    repartitioned = kernel_input.repartition(num_tasks, F.xxhash64("query_id"))
    kernel = partial(best_matches, precision=precision)
    return map_with_broadcast(
        repartitioned, candidates, kernel, _MATCHES_SCHEMA, prepare=Candidates
    )


def find_top_matches_broadcast_queries(
    queries: Factors, candidates: Factors, how_many: int
) -> DataFrame:
    """Return exact :func:`find_top_matches` results for a few queries and any number of candidates.

    The queries are broadcast. Each task computes the top k over its own partition of the
    candidates, and these partial results are merged.
    """
    spark = candidates.table.sparkSession
    broadcast_queries = queries.broadcast()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return top_k_across_batches(
            Vectors(*broadcast_queries.value), batches, how_many
        )

    num_tasks = task_count(spark, candidates.size, TASK_ROWS.of(spark))
    repartitioned = candidates.table.repartition(num_tasks, F.xxhash64("id"))
    partial_matches = repartitioned.mapInArrow(
        search_partition, "query_id bigint, id bigint, score double"
    )
    top_matches = top_n_per_group(
        partial_matches, ["query_id"], [F.desc("score"), "id"], how_many
    )
    return top_matches.select("query_id", "position", "id", "score")


def search_blocks(
    block_queries: DataFrame,
    block_candidates: DataFrame,
    *,
    excluded: DataFrame | None = None,
    precision: Precision = EXACT,
) -> DataFrame:
    """Return the top candidates in each ``block`` for the queries assigned to that block.

    ``block_queries`` may include a ``floor`` column with the minimum score of a match.
    """

    def search_block(query_rows: ArrowRows, block: Vectors) -> Iterator[pa.RecordBatch]:
        return best_matches(query_rows, Candidates(block), precision)

    kernel_input = _build_kernel_input(block_queries, block_candidates, excluded)
    return map_skewed_blocks(
        kernel_input, "query_id", block_candidates, search_block, _MATCHES_SCHEMA
    )


def with_score_thresholds(queries: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``floor``: the minimum score a candidate needs to enter the query's current top k."""
    thresholds = matches.select("query_id", "position", "score").toDF(
        "query_id", "how_many", "floor"
    )
    joined = queries.join(never_broadcast(thresholds), ["query_id", "how_many"], "left")
    return joined.fillna({"floor": float("-inf")})


def _merge_matches(
    queries: DataFrame, left: DataFrame, right: DataFrame, precision: Precision
) -> DataFrame:
    """Merge matches from different blocks into a single top k per query."""
    sort_key = F.col("score")
    if precision.decimals is not None:
        sort_key = F.rint(sort_key * 10.0**precision.decimals)
    position = F.row_number().over(
        Window.partitionBy("query_id").orderBy(sort_key.desc(), "id")
    )
    return (
        left.unionByName(right)
        .join(never_broadcast(queries.select("query_id", "how_many")), "query_id")
        .withColumn("position", position)
        .filter(F.col("position") <= F.col("how_many"))
        .drop("how_many")
    )


def _search_by_descending_norm(
    queries: DataFrame,
    candidates: Factors,
    excluded: DataFrame | None,
    precision: Precision,
) -> DataFrame:
    # A power-of-two block size aligns approximate search checkpoints with block boundaries.
    rank = candidates.rank
    block_size = 2 ** (candidates.block_size.bit_length() - 1)
    norm = l2_norm("features", rank)
    sorted_candidates = index_by(
        candidates.table.withColumn("length", norm), F.desc("length"), "id"
    ).rows
    block_candidates = sorted_candidates.withColumn(
        "block", F.floor(F.col("idx") / block_size)
    )
    if excluded is not None:
        excluded = materialize(excluded.distinct())

    first_block = Factors(
        block_candidates.filter(F.col("block") == 0).select("id", "features"),
        rank,
        block_size,
    )
    matches = find_top_matches(
        queries, first_block, excluded=excluded, precision=precision
    )

    max_norms = [
        row[1]
        for row in sorted(block_candidates.groupBy("block").max("length").collect())
    ]
    start = 1
    exact_precision = Precision(precision.decimals)
    while start < len(max_norms):
        end = 2 * start if precision.alignment < 1 else len(max_norms)
        matches = materialize(matches)
        active_queries = with_score_thresholds(queries, matches).withColumn(
            "length", norm
        )
        if start * block_size >= FIRST_CHECKPOINT:
            scaled_norms = [precision.alignment * max_norms[start]]
            active_queries = active_queries.filter(
                _count_candidate_blocks(scaled_norms, precision) > 0
            )
        active_queries = active_queries.withColumn(
            "reach", _count_candidate_blocks(max_norms[start:end], precision)
        )
        active_queries = materialize(active_queries.filter(F.col("reach") > 0))
        if active_queries.isEmpty():
            break
        block_ids = F.sequence(F.lit(start).cast("bigint"), F.col("reach") + start - 1)
        block_queries = active_queries.withColumn("block", F.explode(block_ids))
        range_candidates = block_candidates.filter(
            F.col("idx").between(start * block_size, end * block_size - 1)
        )
        new_matches = search_blocks(
            block_queries,
            range_candidates,
            excluded=excluded,
            precision=exact_precision,
        )
        matches = _merge_matches(queries, matches, new_matches, precision)
        start = end
    return matches


def _count_candidate_blocks(max_norms: list[float], precision: Precision) -> Column:
    def can_meet_threshold(max_norm: Column) -> Column:
        upper_bound = F.col("length") * max_norm * (1 + RELATIVE_ERROR)
        return upper_bound + precision.tolerance >= F.col("floor")

    return F.size(F.filter(F.lit(max_norms), can_meet_threshold))


def _build_kernel_input(
    block_queries: DataFrame, block_candidates: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Ensure each query-block row has a ``floor`` and the ``excluded`` ids for that block."""
    if "floor" not in block_queries.columns:
        block_queries = block_queries.withColumn("floor", F.lit(float("-inf")))
    if excluded is None:
        block_queries = block_queries.withColumn(
            "excluded", F.lit(None).cast("array<bigint>")
        )
    else:
        # Collect only candidate ids, per block, so that no set exceeds the block size.
        exclusion_sets = (
            join_skewed(excluded, block_candidates.select("id", "block"), "id")
            .groupBy("query_id", "block")
            .agg(F.collect_set("id").alias("excluded"))
        )
        block_queries = block_queries.join(
            never_broadcast(exclusion_sets), ["query_id", "block"], "left"
        )
    # Spark takes quadratic time to convert consecutive null arrays to Arrow; empty ones are cheap.
    excluded_ids = or_empty("excluded").alias("excluded")
    return block_queries.select(
        "block", "query_id", "features", "how_many", "floor", excluded_ids
    )
