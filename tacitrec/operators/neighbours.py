"""The user-item graph as adjacency lists, split to a bounded length and partitioned into blocks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.randomness import uniform
from tacitrec.operators.joins import join_skewed
from tacitrec.runtime.limits import LIST_LENGTH
from tacitrec.runtime.scratch import materialize, lazy_once


class Degrees(NamedTuple):
    """A ``table`` of ``(id, degree)``, with its id count and maximum degree."""

    table: DataFrame
    size: int
    highest: int

    @classmethod
    def of(cls, edges: DataFrame) -> Degrees:
        """Count the ``edges`` of each ``id``."""
        table = edges.groupBy("id").agg(F.count("*").alias("degree"))
        size, max_degree = table.agg(F.count("*"), F.max("degree")).first()
        return cls(table, size, max_degree or 0)


class NeighbourLists:
    """A materialized table of ``(block, id, split, neighbour_ids)`` plus an array per edge value.

    An ordinary id has one row, assigned to a block by a hash of the id. A hot id is ``split`` into
    rows by a hash of the neighbour, and the more rows it has, the more that hash determines their
    blocks. This co-locates a user's edges to all hot items in a few blocks, so the user's data is
    shuffled to each only once (the hybrid cut of Chen et al., EuroSys 2015).

    Attributes:
        size: The number of ids.
        blocks: The number of blocks.
        any_split: Whether any id is split across multiple rows.
    """

    def __init__(
        self,
        edges: DataFrame,
        key: str,
        neighbour_key: str,
        values: Sequence[str],
        blocks: int,
        precomputed_degrees: Degrees | None = None,
    ) -> None:
        """Group materialized ``edges`` by ``key``. A hot id must not have duplicate neighbours.

        If ``precomputed_degrees`` is given, the edges are scanned only to build the lists.
        """
        limit = LIST_LENGTH.of(edges.sparkSession)
        edges = edges.select(key, neighbour_key, *values).toDF(
            "id", "neighbour_ids", *values
        )
        degrees, self.size, max_degree = precomputed_degrees or Degrees.of(edges)
        self.any_split = max_degree > limit
        self.blocks = blocks

        if self.any_split:
            hot_keys = degrees.filter(F.col("degree") > limit)
            hot_keys = hot_keys.select(
                "id", F.ceil(F.col("degree") / limit).alias("pieces")
            )
            edges = join_skewed(edges, materialize(hot_keys), "id", "left").fillna(
                {"pieces": 1}
            )
        else:
            edges = edges.withColumn("pieces", F.lit(1))
        num_splits = F.col("pieces")
        list_columns = ["neighbour_ids", *values]
        relative_position = (F.col("piece") + uniform("block", 0, "id")) / num_splits
        grouped = (
            edges.withColumn(
                "piece", F.floor(uniform("block", 0, "neighbour_ids") * num_splits)
            )
            .repartition(blocks, "id", "piece")
            .groupBy("id", "piece", "pieces")
            .agg(F.collect_list(F.struct(*list_columns)).alias("edges"))
            .select(
                (relative_position * blocks).cast("int").alias("block"),
                "id",
                (num_splits > 1).alias("split"),
                *[F.col("edges")[name].alias(name) for name in list_columns],
            )
        )
        self._rows = lazy_once(lambda: materialize(grouped))
        self._ids = lazy_once(
            lambda: np.sort(degrees.select("id").toArrow()["id"].to_numpy())
        )
        self._routes = lazy_once(lambda: materialize(self._needed().distinct()))
        self._destinations = lazy_once(self._store_destinations)

    @property
    def rows(self) -> DataFrame:
        """The adjacency list table, materialized on first access."""
        return self._rows()

    def ids(self) -> np.ndarray:
        """Collect the ids in ascending order. They must fit in driver memory."""
        return self._ids()

    def routes(self) -> DataFrame:
        """Return ``(block, split, id)``: the neighbours each block's split or unsplit rows need."""
        return self._routes()

    def destinations(self) -> DataFrame:
        """Return :meth:`routes` grouped by neighbour, as ``(id, split, blocks)``."""
        return self._destinations()

    def _store_destinations(self) -> DataFrame:
        grouped_routes = (
            self._needed().repartition(self.blocks, "id").groupBy("id", "split")
        )
        return materialize(grouped_routes.agg(F.collect_set("block").alias("blocks")))

    def _needed(self) -> DataFrame:
        return self.rows.select(
            "block", "split", F.explode("neighbour_ids").alias("id")
        )
