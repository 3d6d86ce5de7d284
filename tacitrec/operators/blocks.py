"""Co-locate rows with the vectors they need for matrix operations within a task.

Vectors that fit in one block are broadcast. Larger vector tables are partitioned into blocks, and
the rows are shuffled to the matching block. The same kernel runs in both cases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tacitrec.kernels.vectors import (
    ArrowRows,
    Vectors,
    unpack_vectors,
    iter_slices,
    sorted_vectors,
    to_parcels,
)
from tacitrec.operators.factors import Factors
from tacitrec.runtime.limits import BLOCK_VISITS
from tacitrec.runtime.parallel import shuffle_partition_count

# Takes a batch of rows and a block of vectors sorted by ascending id; both are non-empty.
Kernel = Callable[[ArrowRows, Vectors], Iterator[pa.RecordBatch]]
Prepared = TypeVar("Prepared")


def map_with_broadcast(
    df: DataFrame,
    factors: Factors,
    kernel: Callable[[ArrowRows, Prepared], Iterator[pa.RecordBatch]],
    schema: str,
    prepare: Callable[[Vectors], Prepared] = lambda block: block,
) -> DataFrame:
    """Broadcast ``factors`` and apply ``kernel`` to ``df`` without a shuffle.

    The factors must fit in one block. Each task calls ``prepare`` on the vectors once and reuses
    the result for all its batches.
    """
    broadcast_vectors = factors.broadcast()

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Vectors(*broadcast_vectors.value)
        prepared = prepare(block)
        for batch in batches:
            if len(batch) and len(block.ids):
                yield from kernel(batch, prepared)

    return df.mapInArrow(apply_kernel, schema)


def map_by_block(
    df: DataFrame,
    vectors: DataFrame,
    kernel: Kernel,
    schema: str,
    *,
    by: Sequence[str] = ("block",),
) -> DataFrame:
    """Apply ``kernel`` to each block of ``df`` and its ``(id, features)`` rows in ``vectors``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(block_rows: pa.Table, block_vectors: pa.Table) -> pa.Table:
        has_work = len(block_rows) and len(block_vectors)
        batches = kernel(block_rows, sorted_vectors(block_vectors)) if has_work else []
        return pa.Table.from_batches(batches, arrow_schema)

    return cogroup(df, vectors, by).applyInArrow(apply_kernel, schema)


def map_routed(
    neighbour_lists: DataFrame,
    vectors: DataFrame,
    kernel: Kernel,
    schema: str,
    num_blocks: int,
) -> DataFrame:
    """Apply ``kernel`` to each block's ``neighbour_lists`` and the ``vectors`` routed to it.

    ``vectors`` has columns ``(id, features, blocks)``. They are shuffled as packed binary batches
    to avoid per-row overhead for each copy. The neighbour lists are processed one slice at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(to_parcels, iter_slices(batch, "blocks"))

    def apply_kernel(block_lists: pa.Table, packed_vectors: pa.Table) -> pa.Table:
        if not (len(block_lists) and len(packed_vectors)):
            return arrow_schema.empty_table()
        block = unpack_vectors(packed_vectors)
        slices = iter_slices(block_lists, "neighbour_ids")
        batches = [batch for rows in slices for batch in kernel(rows, block)]
        return pa.Table.from_batches(batches, arrow_schema)

    packed_df = vectors.mapInArrow(pack_batches, "block int, ids binary, matrix binary")
    return cogroup(neighbour_lists, packed_df, ["block"], num_blocks).applyInArrow(
        apply_kernel, schema
    )


def map_skewed_blocks(
    df: DataFrame, salt_key: str, vectors: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Run :func:`map_by_block` with salting to handle skewed blocks.

    Each block's vectors are replicated to as many salt buckets (``lane``) as its row count
    requires, and rows are assigned to buckets by hashing the ``salt_key`` column. Vectors of
    blocks with no rows are dropped before the cogroup shuffle.
    """
    num_salts = F.ceil(F.count("*") / BLOCK_VISITS.of(df.sparkSession))
    salt_counts = df.groupBy("block").agg(num_salts.alias("lanes"))
    salted_df = df.join(salt_counts, "block").withColumn(
        "lane", F.pmod(F.xxhash64(salt_key), "lanes")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    replicated_vectors = vectors.join(salt_counts, "block").withColumn(
        "lane", all_salts
    )
    return map_by_block(
        salted_df, replicated_vectors, kernel, schema, by=("block", "lane")
    )


def cogroup(
    left: DataFrame, right: DataFrame, by: Sequence[str], num_blocks: int | None = None
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``block`` and any additional keys.

    The partition count is fixed because adaptive query execution would coalesce partitions by
    byte size, which underestimates the cost of matrix operations. If ``block`` ranges from 0 to
    ``num_blocks - 1``, each block gets its own partition.
    """

    def repartition_and_group(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides share a source.
        df = df.toDF(*df.columns)
        if num_blocks is None:
            return df.repartition(
                shuffle_partition_count(df.sparkSession), *by
            ).groupBy(*by)
        return df.repartitionById(num_blocks, "block").groupBy(*by)

    return repartition_and_group(left).cogroup(repartition_and_group(right))
