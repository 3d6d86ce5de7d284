"""Earliest-deadline-first (EDF) scheduling over a period of any length, in parallel segments.

A segment can be scheduled once each lane's turn count at its start is known. To find these counts,
every segment is first simulated with no initial backlog. Backlogged blocks can only take its idle
slots or displace its lowest-priority blocks (Dekel and Sahni, 1983), so the exact counts follow in
one step per segment. The result is identical to scheduling all slots sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.llm.expressions import let, total
from tacitrec.runtime.parallel import shuffle_partition_count
from tacitrec.runtime.scratch import materialize

# Maximum slots scheduled per row, and the fan-out when splitting a longer segment. These bound
# the row size and do not affect the result.
_STRETCH_SLOTS = 500
_PARTS = 512


class Period:
    """A scheduling period with ``widths`` sources per lane and ``shares`` slots per source.

    Sources in a lane have the same release times and deadlines, so they are served round-robin.
    """

    def __init__(self, shares: Sequence[int], widths: Sequence[int]) -> None:
        self.slots = sum(share * width for share, width in zip(shares, widths))
        self.lanes = max(len(shares), 1)
        self.shares = _long_array(shares)
        self.widths = _long_array(widths)

    def release(self, block: Column, lane: Column) -> Column:
        """Return the earliest slot in which a source's ``block`` can be scheduled."""
        return floor_div(block * self.slots, self.shares[lane])

    def deadline(self, block: Column, lane: Column) -> Column:
        """Return the exclusive deadline slot of a source's ``block``."""
        return floor_div(
            (block + 1) * self.slots + self.shares[lane] - 1, self.shares[lane]
        )

    def turns(self, spark: SparkSession) -> DataFrame:
        """Return the ``slot`` of each ``lane`` and ``turn``. Ties go to the lower lane."""
        segments = spark.range(0, min(self.slots, 1), numPartitions=1).select(
            F.col("id").alias("start"),
            F.lit(self.slots).cast("long").alias("stop"),
            F.array_repeat("id", self.lanes).alias("done"),
        )
        length = self.slots
        while length > _STRETCH_SLOTS:
            length = max(_STRETCH_SLOTS, -(-length // _PARTS))
            segments = materialize(self._cut(segments, length)).repartition(
                shuffle_partition_count(spark)
            )

        def schedule_slot(state: Column, slot: Column) -> Column:
            def assign_to_lane(lane: Column) -> Column:
                assignments = F.array_append(
                    state.taken, state.done[lane] * self.lanes + lane
                )
                return F.struct(
                    _increment_lane_count(state.done, lane).alias("done"),
                    assignments.alias("taken"),
                )

            return let(self._most_urgent(state.done, slot), assign_to_lane)

        initial_state = F.struct("done", F.array()).cast(
            "struct<done: array<long>, taken: array<long>>"
        )
        scheduled = F.posexplode(
            F.aggregate(_slot_range(), initial_state, schedule_slot).taken
        ).alias("offset", "taken")
        return segments.select("start", scheduled).select(
            (F.col("taken") % self.lanes).cast("int").alias("lane"),
            floor_div(F.col("taken"), F.lit(self.lanes)).alias("turn"),
            (F.col("start") + F.col("offset")).alias("slot"),
        )

    def _cut(self, segments: DataFrame, length: int) -> DataFrame:
        """Split segments into parts of ``length`` slots, with initial turn counts in ``done``."""
        start = F.col("start")
        starts = F.explode(
            F.sequence(start, F.col("stop") - 1, F.lit(length).cast("long"))
        )
        parts = segments.select(start.alias("whole"), starts.alias("start"), "stop")
        parts = parts.withColumn("stop", F.least("stop", start + length))

        def count_released(share: Column, lane: Column) -> Column:
            return (
                floor_div(start * share + self.slots - 1, F.lit(self.slots))
                * self.widths[lane]
            )

        def schedule_slot(turn_counts: Column, slot: Column) -> Column:
            return let(
                self._most_urgent(turn_counts, slot),
                lambda lane: _increment_lane_count(turn_counts, lane),
            )

        def propagate_counts(states: Column, part: Column) -> Column:
            return F.array_append(
                states, self._done_after(part, F.element_at(states, -1))
            )

        simulated_counts = F.aggregate(
            _slot_range(), F.transform(self.shares, count_released), schedule_slot
        ).alias("alone")
        simulated_parts = parts.repartition(
            shuffle_partition_count(parts.sparkSession)
        ).select("whole", F.struct("start", "stop", simulated_counts).alias("part"))
        parts_by_segment = simulated_parts.groupBy("whole").agg(
            F.sort_array(F.collect_list("part")).alias("parts")
        )
        states = F.aggregate(
            "parts", F.array("done").cast("array<array<long>>"), propagate_counts
        )
        return (
            parts_by_segment.join(
                segments.select(start.alias("whole"), "done"), "whole"
            )
            .select("parts", F.slice(states, 1, F.size("parts")).alias("done"))
            .select(F.inline(F.arrays_zip("parts", "done")))
            .select("parts.start", "parts.stop", "done")
        )

    def _done_after(self, part: Column, before: Column) -> Column:
        """Return each lane's turn count at the end of ``part``.

        Slots go to due blocks first, then by priority to blocks from the no-backlog simulation.
        """

        def compute_demand(share: Column, lane: Column) -> Column:
            block = floor_div(part.stop * share, F.lit(self.slots))
            due_turns = F.greatest(before[lane], block * self.widths[lane])
            priority = F.coalesce(self._urgency(block, lane), F.lit(-1))
            optional_turns = part.alone[lane] - due_turns
            return F.struct(
                priority.alias("urgency"),
                due_turns.alias("due"),
                optional_turns.alias("spare"),
            )

        def consume_free_slots(state: Column, demand: Column) -> Column:
            next_state = F.struct(
                (state.free - demand.spare).alias("free"),
                demand.urgency.alias("urgency"),
            )
            return F.when(state.free > 0, next_state).otherwise(state)

        def count_allocated(demand: Column, cutoff: Column) -> Column:
            full_allocation = F.when(demand.urgency < cutoff.urgency, demand.spare)
            extra_turns = full_allocation.when(
                demand.urgency == cutoff.urgency, demand.spare + cutoff.free
            ).otherwise(0)
            return demand.due + extra_turns

        def allocate_slots(demands: Column) -> Column:
            initial_state = F.struct(part.stop - total(demands.due), F.lit(-1))
            initial_state = initial_state.cast("struct<free: long, urgency: long>")
            final_state = F.aggregate(
                F.sort_array(demands), initial_state, consume_free_slots
            )
            return let(
                final_state,
                lambda cutoff: F.transform(
                    demands, lambda demand: count_allocated(demand, cutoff)
                ),
            )

        return let(F.transform(self.shares, compute_demand), allocate_slots)

    def _most_urgent(self, turn_counts: Column, slot: Column) -> Column:
        """Return the lane to schedule in ``slot``, or null if none has a released block."""

        def lane_priority(turns: Column, lane: Column) -> Column:
            block = floor_div(turns, self.widths[lane])
            return F.when(self.release(block, lane) <= slot, self._urgency(block, lane))

        return (F.array_min(F.transform(turn_counts, lane_priority)) % self.lanes).cast(
            "int"
        )

    def _urgency(self, block: Column, lane: Column) -> Column:
        return self.deadline(block, lane) * self.lanes + lane


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, or null if the divisor is not positive."""
    return F.call_function("div", dividend, F.when(divisor > 0, divisor))


def _increment_lane_count(turn_counts: Column, selected_lane: Column) -> Column:
    return F.transform(
        turn_counts,
        lambda turns, lane: turns + lane.eqNullSafe(selected_lane).cast("long"),
    )


def _slot_range() -> Column:
    return F.sequence("start", F.col("stop") - 1)


def _long_array(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<long>"
    )
