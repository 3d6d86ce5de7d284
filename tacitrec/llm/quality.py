"""A byte-level quality classifier, which needs no tokenizer and works with any language.

The network is trained on a bounded sample of labelled documents. Scoring is a single pass over the
full text of every document, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.randomness import DEFAULT_SEED, uniform
from tacitrec.llm.documents import text_bytes
from tacitrec.llm.kernels.arrays import batch_by_cost
from tacitrec.llm.kernels.convnet import CHUNK, Network, Scorer, train
from tacitrec.runtime.scratch import materialize, scratch_scope

THRESHOLD = 0.7

# Bytes of text per inference batch.
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class QualitySettings:
    """Network and training hyperparameters.

    Training uses a seeded sample of at most ``sample_rows`` labelled documents. Documents that do
    not fit in the remaining ``sample_bytes`` budget are skipped rather than truncated.
    """

    filters: int = 48
    hidden: int = 32
    steps: int = 400
    sample_rows: int = 4_000
    sample_bytes: int = 32 * 2**20
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class QualityModel:
    """A fitted network, or a ``constant`` score if the training data had only one class."""

    network: Network | None
    constant: float = 1.0

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality; null is scored as empty."""
        network = self.network
        if network is None:
            return F.lit(self.constant)

        @F.arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = Scorer(network)
            for texts in batches:
                scores = np.empty(len(texts))
                for batch_slice in batch_by_cost(
                    pc.binary_length(texts).to_numpy() + CHUNK, _BATCH_BYTES
                ):
                    scores[batch_slice] = scorer.probabilities(
                        texts[batch_slice].to_pylist()
                    )
                yield pa.array(scores)

        return probability(text_bytes())


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a classifier on ``docs`` to predict the binary ``quality`` column of ``labels``.

    The inputs are joined on ``doc_id``. Null ids and labels other than 0 or 1 are ignored, and a
    document with conflicting labels counts as negative. With no negative examples every text
    scores 1; with only negative examples, 0. The model is independent of input partitioning.
    """
    with scratch_scope(docs.sparkSession):
        sample = _labelled_sample(docs, labels, settings)
    is_positive = sample["good"].to_numpy()
    if is_positive.all() or not is_positive.any():
        return QualityModel(None, float(is_positive.all()))
    texts = sample["text"].to_pylist()
    return QualityModel(
        train(
            texts,
            is_positive,
            settings.filters,
            settings.hidden,
            settings.steps,
            settings.seed,
        )
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) per row.

    The score depends only on the full text, so ids may be null or duplicated. Null and empty texts
    get the network's score for empty input. An empty table returns no rows.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, with all their columns."""
    return docs.filter(model.score() >= threshold)


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> pa.Table:
    """Collect a training sample, selecting by id so unsampled texts are never shuffled."""
    sample_key = uniform("quality", settings.seed, "doc_id").alias("draw")
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min("quality") == 1).alias("good"))
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(sample_key, "doc_id").limit(
        settings.sample_rows
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    candidates = materialize(
        texts.select(
            sample_key,
            F.xxhash64("text").alias("content"),
            F.monotonically_increasing_id().alias("row"),
            F.length("text").alias("size"),
            "good",
            "text",
        )
    )
    sizes = (
        candidates.orderBy("draw", "content")
        .select("row", "size")
        .take(settings.sample_rows)
    )
    selected_ids = []
    remaining_bytes = settings.sample_bytes
    for row_id, size in sizes:
        if size <= remaining_bytes:
            selected_ids.append(row_id)
            remaining_bytes -= size
    selected_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"row": pa.array(selected_ids, pa.int64())})
    )
    sample = candidates.join(F.broadcast(selected_ids_df), "row").toArrow()
    return sample.sort_by([("draw", "ascending"), ("content", "ascending")])
