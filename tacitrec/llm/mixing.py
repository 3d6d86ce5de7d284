"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, and the mix is a sequence of slots of one block each.
Block ``k`` of a source with weight ``w`` is released at slot ``floor(k / w)`` and due before slot
``ceil((k + 1) / w)``. Every slot takes the released block with the earliest deadline. After any
number of slots, each source is then less than one block from its exact share (Baruah, Cohen,
Plaxton and Varvel, 1996), so training can stop at any point and still have seen the intended mix.

With integer shares the schedule is periodic, and the period is the sum of the shares. Only one
period is computed, whatever its length, and each block's slot is looked up in it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tacitrec.functions.randomness import DEFAULT_SEED, uniform
from tacitrec.llm.expressions import literal_table
from tacitrec.llm.pfair import Period, floor_div
from tacitrec.runtime.parallel import shuffle_partition_count
from tacitrec.runtime.scratch import materialize

# Limit on manually specified shares. Periods up to this length are always broadcast.
MAX_PERIOD = 20_000

# Sources are ranked in ranges. Ranges are hash-partitioned, so several per task are needed to
# balance the load.
_RANGES_PER_TASK = 4

# A stream is the unit of shuffling and scheduling. This key covers rows without a named source.
_UNNAMED = "unnamed"


@dataclass(frozen=True)
class MixWeights:
    """Weights as integer shares, such as ``MixWeights({"web": 70, "code": 25}, others=5)``.

    All unlisted sources, including the null source, are mixed as one stream with the share
    ``others``. A source with share 0 is excluded from the mix.
    """

    shares: Mapping[str, int]
    others: int = 0

    def __post_init__(self) -> None:
        shares = [*self.shares.values(), self.others]
        if not all(isinstance(share, int) and share >= 0 for share in shares):
            raise ValueError("shares must be whole numbers, and none negative")
        if max(sum(shares), len(self.shares)) > MAX_PERIOD:
            raise ValueError(
                f"neither the sources nor their shares may exceed {MAX_PERIOD} in all"
            )


@dataclass(frozen=True)
class Quotas:
    """Weights as a table of target ``rows`` per ``source``, including the null source.

    A single period covers all quotas, so there is no limit on the number of sources or rows.
    """

    table: DataFrame


def capped_targets(docs: DataFrame, cap: float = 2.0) -> Quotas:
    """Weight sources by document count, capped at ``cap`` times the mean count per source.

    This downsamples dominant sources and keeps all others in full, however rare they are.
    """
    sizes = materialize(docs.groupBy("source").agg(F.count("*").alias("rows")))
    max_rows = math.ceil(cap * (sizes.agg(F.avg("rows")).first()[0] or 0))
    return Quotas(sizes.withColumn("rows", F.least("rows", F.lit(max_rows))))


def schedule_mix(
    docs: DataFrame,
    targets: MixWeights | Quotas,
    block_rows: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a position in the mix, in blocks of ``block_rows`` documents.

    Returns ``doc_id``, ``source``, the source's ``weight``, the row's ``block`` and its ``place``
    in it, the block's ``release`` and ``deadline``, its ``slot`` and ``selected``. Documents are
    sampled without replacement, so the mix ends at the first slot whose source is exhausted. Later
    rows are not selected and have a null slot. A source's last block may be partial.

    Sources without documents are skipped, and the others keep their proportions. Rows with null
    or duplicate ids are scheduled normally. Only ``doc_id`` and ``source`` are read, and empty
    input returns no rows.
    """
    scheduled = _build_schedule(
        docs.select("doc_id", "source"), targets, block_rows, seed
    )
    is_selected = F.col("slot").isNotNull().alias("selected")
    return scheduled.select(
        "document.*",
        "weight",
        "block",
        "place",
        "release",
        "deadline",
        "slot",
        is_selected,
    )


def mix(
    docs: DataFrame,
    targets: MixWeights | Quotas,
    block_rows: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the rows selected by :func:`schedule_mix`, with all their columns, in mix order."""
    scheduled = _build_schedule(docs, targets, block_rows, seed)
    return (
        scheduled.filter(F.col("slot").isNotNull())
        .orderBy("slot", "place")
        .select("document.*")
    )


def _build_schedule(
    docs: DataFrame, targets: MixWeights | Quotas, block_rows: int, seed: int
) -> DataFrame:
    if block_rows < 1:
        raise ValueError("a block needs at least one row")
    df = docs.select(_stream_key(), uniform("mix", seed, "doc_id"), F.struct("*"))
    df = df.toDF("stream", "draw", "document")
    df = df if isinstance(targets, Quotas) else _merge_unnamed_sources(df, targets)
    offsets = _range_offsets(df, "stream")
    sizes = offsets.groupBy("stream").agg(F.sum("count").alias("size"))
    if isinstance(targets, Quotas):
        stream_lanes, period = _lanes_by_quota(sizes, targets, block_rows, seed)
    else:
        stream_lanes, period = _lanes_by_name(sizes, targets)
    slot_lookup = materialize(period.turns(docs.sparkSession))
    slot_lookup = (
        F.broadcast(slot_lookup) if period.slots <= MAX_PERIOD else slot_lookup
    )
    block = F.col("block")
    lane = F.col("lane")
    rank = F.col("rank")
    share = period.shares[lane]

    def with_slot(blocks: DataFrame, is_eligible: Column) -> DataFrame:
        turn = F.try_mod(block, share) * period.widths[lane] + F.col("seat")
        # Give a dominant source's surplus blocks distinct, non-matching join keys to avoid skew.
        keyed = blocks.withColumn(
            "turn", F.when(is_eligible, turn).otherwise(-1 - block)
        )
        slot = floor_div(block, share) * period.slots + F.col("slot")
        return keyed.join(slot_lookup, ["lane", "turn"], "left").withColumn(
            "slot", slot
        )

    first_missing = sizes.join(stream_lanes, "stream").withColumn(
        "block", _block_count("size", block_rows)
    )
    end_slot = with_slot(first_missing, F.lit(True)).agg(F.min("slot")).first()[0] or 0
    row_hash = F.xxhash64(F.col("document").cast("string"))
    ranked = _with_rank(
        df, materialize(offsets.join(stream_lanes, "stream")), "stream", row_hash
    )
    blocks = ranked.withColumn("block", floor_div(rank, F.lit(block_rows)))
    return with_slot(blocks, period.release(block, lane) < end_slot).withColumns(
        {
            "weight": share / max(period.slots, 1),
            "place": (rank % block_rows).cast("int"),
            "release": period.release(block, lane),
            "deadline": period.deadline(block, lane),
            "slot": F.when(F.col("slot") < end_slot, F.col("slot")),
        }
    )


def _lanes_by_quota(
    sizes: DataFrame, quotas: Quotas, block_rows: int, seed: int
) -> tuple[DataFrame, Period]:
    """Group streams with equal shares into a ``lane``, indexed within it by ``seat``.

    The distinct shares sum to at most the period, so there are fewer than sqrt(2 * period) lanes.
    """
    stream_quotas = quotas.table.select(_stream_key(), "rows")
    streams = sizes.join(stream_quotas, "stream", "left").select(
        "stream",
        F.coalesce(_block_count("rows", block_rows), F.lit(0)).alias("share"),
        uniform("seat", seed, F.xxhash64("stream")).alias("draw"),
    )
    streams = materialize(streams)
    by_share = streams.groupBy("share").agg(
        F.min("stream").alias("name"), F.count("*").alias("width")
    )
    lane_stats = sorted(by_share.collect(), key=lambda row: row.name)
    shares = [row.share for row in lane_stats]
    widths = [row.width for row in lane_stats]
    lane_rows = ({"share": share, "lane": lane} for lane, share in enumerate(shares))
    lanes = F.broadcast(
        literal_table(sizes.sparkSession, lane_rows, "share long, lane int")
    )
    offsets = _range_offsets(streams, "share").join(lanes, "share")
    ranked = _with_rank(streams, offsets, "share", F.col("stream")).withColumnRenamed(
        "rank", "seat"
    )
    return materialize(ranked.select("stream", "lane", "seat")), Period(shares, widths)


def _lanes_by_name(sizes: DataFrame, targets: MixWeights) -> tuple[DataFrame, Period]:
    """Assign each named source its own ``lane``; all other sources share the last one."""
    stream_lanes = _named_source_lanes(sizes.sparkSession, targets)
    non_empty_lanes = {row.lane for row in stream_lanes.join(sizes, "stream").collect()}
    target_shares = [
        *(share for _, share in sorted(targets.shares.items())),
        targets.others,
    ]
    shares = [
        share if lane in non_empty_lanes else 0
        for lane, share in enumerate(target_shares)
    ]
    return stream_lanes, Period(shares, [1] * len(shares))


def _named_source_lanes(spark: SparkSession, targets: MixWeights) -> DataFrame:
    sources = [*sorted(targets.shares), None]
    lane_rows = (
        {"source": source, "lane": lane} for lane, source in enumerate(sources)
    )
    lanes = literal_table(spark, lane_rows, "source string, lane int")
    return lanes.select(_stream_key(), "lane", F.lit(0).alias("seat"))


def _merge_unnamed_sources(df: DataFrame, targets: MixWeights) -> DataFrame:
    joined = df.join(
        F.broadcast(_named_source_lanes(df.sparkSession, targets)), "stream", "left"
    )
    stream = F.when(F.col("lane").isNotNull(), F.col("stream")).otherwise(_UNNAMED)
    return joined.withColumn("stream", stream).select(df.columns)


def _range_offsets(df: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` and starting offset (``before``) per ``key`` and ``range``."""
    counts = _with_range(df).groupBy(key, "range").count()
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("range")) - F.col(
        "count"
    )
    return materialize(counts.withColumn("before", offset))


def _with_rank(
    df: DataFrame, offsets: DataFrame, key: str, tiebreaker: Column
) -> DataFrame:
    """Add a zero-based ``rank`` within each ``key``, ordered by ``draw``."""
    local_rank = F.row_number().over(
        Window.partitionBy(key, "range").orderBy("draw", tiebreaker)
    )
    joined = _with_range(df).join(offsets, [key, "range"])
    return joined.withColumn("rank", F.col("before") + local_rank - 1)


def _with_range(df: DataFrame) -> DataFrame:
    """Bucket the uniform ``draw`` into equal ranges to spread each group evenly across tasks."""
    num_ranges = _RANGES_PER_TASK * shuffle_partition_count(df.sparkSession)
    return df.withColumn("range", F.floor(F.col("draw") * num_ranges))


def _stream_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit(":"), "source"), F.lit(_UNNAMED)).alias("stream")


def _block_count(count_col: str, block_rows: int) -> Column:
    return floor_div(F.col(count_col) + block_rows - 1, F.lit(block_rows))
