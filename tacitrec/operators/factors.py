"""Latent factor models that score a user-item pair by the dot product of its two vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.functions.evaluation_order import evaluate_once
from tacitrec.functions.vectors import l2_norm
from tacitrec.kernels.vectors import Vectors, sorted_vectors, to_matrix
from tacitrec.runtime.limits import BLOCK_VALUES, DRIVER_VALUES
from tacitrec.runtime.parallel import run_concurrently
from tacitrec.runtime.scratch import materialize


class Factors:
    """User or item factors: a ``table`` with a unique ``id`` and fixed-length ``features``.

    ``rank``, ``size`` and the collected ``vectors`` are computed lazily from the table unless
    the caller provides them.
    """

    def __init__(
        self,
        table: DataFrame,
        rank: int | None = None,
        size: int | None = None,
        vectors: Vectors | None = None,
    ) -> None:
        self.table = table
        self._rank = rank
        self._size = size
        self._vectors = vectors
        self._broadcast: Broadcast | None = None

    @classmethod
    def from_table(cls, table: DataFrame, id_column: str) -> Factors:
        """Create factors from a table's ``id_column`` and ``features`` columns."""
        return cls(table.select(F.col(id_column).alias("id"), "features"))

    @property
    def rank(self) -> int:
        """The vector dimension, or 0 if inferred from an empty table."""
        if self._rank is None:
            first_row = self.table.select(F.size("features")).first()
            self._rank = first_row[0] if first_row else 0
        return self._rank

    @property
    def size(self) -> int:
        """The number of vectors."""
        if self._size is None:
            self._size = self.table.count()
        return self._size

    @property
    def block_size(self) -> int:
        """The maximum number of vectors of this rank per task."""
        return max(1, BLOCK_VALUES.of(self.table.sparkSession) // max(self.rank, 1))

    @property
    def fits_one_block(self) -> bool:
        """Whether the factors are small enough to broadcast."""
        return self.size <= self.block_size

    @property
    def is_small(self) -> bool:
        """Whether the factors are small enough to collect to the driver repeatedly."""
        return fits_on_driver(self.table.sparkSession, self.size, self.rank)

    @property
    def is_at_hand(self) -> bool:
        """Whether the vectors are already cached on the driver or are cheap to collect."""
        return self.is_small or (self._vectors is not None and self.fits_one_block)

    def broadcast(self) -> Broadcast:
        """Broadcast ``(ids, matrix)``, sorted by ascending id."""
        if self._broadcast is None:
            sc = self.table.sparkSession.sparkContext
            self._broadcast = sc.broadcast(tuple(self._collected()))
        return self._broadcast

    def gram(self) -> np.ndarray:
        """Return the rank-by-rank Gram matrix, the sum of the vectors' outer products."""
        if self.is_at_hand:
            matrix = self._collected().matrix
            return matrix.T @ matrix

        def compute_partial_grams(batches):
            for batch in batches:
                matrix = to_matrix(batch["features"])
                values = (matrix.T @ matrix).ravel()
                yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

        partial_grams = self.table.mapInArrow(
            compute_partial_grams, "cell bigint, value double"
        )
        cells = (
            partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
        return cells.sort_by("cell")["value"].to_numpy().reshape(self.rank, self.rank)

    def named(self, id_column: str, features_column: str = "features") -> DataFrame:
        """Return the table with its columns renamed."""
        return self.table.toDF(id_column, features_column)

    def read_from(self, table: DataFrame) -> Factors:
        """Return equivalent factors backed by ``table``, a stored copy of the data."""
        return Factors(table, self._rank, self._size)

    def materialized(self) -> Factors:
        """Return these factors materialized to a scratch table."""
        return self.read_from(materialize(self.table))

    def as_floats(self) -> Factors:
        """Return these factors in single precision, which halves their size."""
        return self.read_from(
            self.table.select("id", F.col("features").cast("array<float>"))
        )

    def directions(self) -> Factors:
        """Return L2-normalized factors, dropping zero vectors."""
        return Factors(
            with_unit_length(self.table, self.rank).select("id", "features"), self.rank
        )

    def _collected(self) -> Vectors:
        if not self.fits_one_block:
            raise ValueError(
                f"{self.size} vectors of rank {self.rank} are too many to broadcast"
            )
        if self._vectors is None:
            self._vectors = sorted_vectors(self.table.toArrow())
        return self._vectors


@dataclass(frozen=True)
class FactorModel:
    """User and item factors of the same rank, whether fitted, loaded or supplied as tables."""

    users: Factors
    items: Factors

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the factor tables."""
        return self.items.table.sparkSession

    @property
    def rank(self) -> int:
        """The vector dimension."""
        return self.items.rank or self.users.rank

    def materialized(self) -> FactorModel:
        """Return this model materialized to scratch tables."""
        factors = run_concurrently(
            self.spark, self.users.materialized, self.items.materialized
        )
        return FactorModel(*factors)

    def vectors(self, item_label: str = "item") -> DataFrame:
        """Union both tables as ``(side, id, features)``; ``side`` is 'user' or ``item_label``."""
        users = self.users.table.select(F.lit("user").alias("side"), "*")
        return users.unionByName(
            self.items.table.select(F.lit(item_label).alias("side"), "*")
        )


def fits_on_driver(spark: SparkSession, size: int, rank: int) -> bool:
    """Return whether ``size`` vectors of this rank can be collected to the driver repeatedly."""
    return size <= max(
        1, min(DRIVER_VALUES.of(spark), BLOCK_VALUES.of(spark)) // max(rank, 1)
    )


def popularity_model(
    users: DataFrame, popularity: DataFrame, score_column: str
) -> FactorModel:
    """Build a rank-1 model that scores items by ``popularity[score_column]`` for all ``users``.

    As a factor model, the baseline uses the same ranking and metrics code as a fitted model.
    """
    user_vectors = (
        users.select("user_id").distinct().withColumn("features", F.array(F.lit(1.0)))
    )
    item_vectors = popularity.select(
        "item_id", F.array(F.col(score_column).cast("double"))
    )
    factors = (
        Factors(df.toDF("id", "features"), rank=1)
        for df in (user_vectors, item_vectors)
    )
    return FactorModel(*factors).materialized()


def with_unit_length(df: DataFrame, rank: int) -> DataFrame:
    """L2-normalize ``features`` and drop rows with zero vectors."""
    norm = l2_norm("features", rank).alias("length")
    nonzero_df = df.select("*", evaluate_once(norm)).filter(F.col("length") > 0)
    normalized = F.transform(
        "features", lambda element: element.cast("double") / F.col("length")
    )
    return nonzero_df.withColumn("features", normalized).drop("length")


def by_dimension(vectors: DataFrame) -> DataFrame:
    """Explode ``features`` into one row per 1-based ``dimension``, with ``value`` as a double."""
    keys = [column for column in vectors.columns if column != "features"]
    exploded_df = vectors.select(
        *keys, F.posexplode("features").alias("place", "value")
    )
    return exploded_df.select(
        *keys, (F.col("place") + 1).alias("dimension"), F.col("value").cast("double")
    )


def describe_dimensions(vectors: DataFrame) -> DataFrame:
    """Summarize ``(side, id, features)`` per side and dimension, as a model fingerprint."""
    return (
        by_dimension(vectors)
        .groupBy("side", "dimension")
        .agg(
            F.count("*").alias("vectors"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum("value").alias("total"),
            F.sum(F.col("value") * F.col("value")).alias("total_squares"),
        )
    )
