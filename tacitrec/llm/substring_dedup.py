"""Remove paragraphs and passages that already appear in earlier documents.

Near-duplicate paragraphs are found with MinHash LSH, using bands tuned for recall. Paragraphs that
collide in a band are joined and verified by exact Jaccard similarity, and each connected component
is retained only in its first document. Paragraphs of any length are matched, but are removed only
when a run of adjacent matches reaches the minimum length. A passage of short paragraphs is
therefore removed, while an isolated short line is retained.

Paragraph matching misses passages pasted into the middle of a paragraph or across several. Every
sliding window of words therefore also gets a MinHash, and colliding windows are compared exactly.
This finds all verbatim duplicates at word granularity.

A single pass over the corpus finds the colliding keys of both kinds. Only documents with a
collision are hashed in detail.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tacitrec.functions.lists import or_empty
from tacitrec.functions.randomness import DEFAULT_SEED
from tacitrec.llm.components import EDGE_SCHEMA, components_in_buckets, with_component
from tacitrec.llm.documents import text_bytes
from tacitrec.llm.kernels import repeats
from tacitrec.operators.joins import join_skewed, never_broadcast
from tacitrec.runtime.scratch import (
    materialize,
    materialize_result,
    prompt_shuffle_cleanup,
)

_CANDIDATE_SCHEMA = (
    "doc_id long, row long, starts array<int>, windows array<long>, paragraphs array<struct<"
    "node: long, start: int, buckets: array<long>, shingles: array<long>>>"
)
_RESULT_SCHEMA = (
    "doc_id long, repeated_words long, removed_words long, "
    "removed_spans array<struct<start: long, end: long>>, cleaned_text binary"
)


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Duplicate thresholds: a length of ``min_words`` and, for paragraphs, Jaccard ``similarity``.

    The words are counted over a verbatim passage, or over a run of adjacent matched paragraphs.

    The LSH bands use at most ``hashes`` MinHashes and detect a pair at the similarity threshold
    with probability ``recall``. ``tile_size`` is the number of typical-length paragraphs that are
    verified together. It bounds a task's memory and has no effect on the result.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    hashes: int = 64
    seed: int = DEFAULT_SEED
    tile_size: int = 512

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a repeat must hold at least one shingle")
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("similarity and recall must be shares, and recall below 1")

    def banding(self) -> tuple[int, int]:
        """Return the band count and rows per band, maximising rows to minimise false positives."""
        for rows_per_band in range(self.hashes, 0, -1):
            for num_bands in range(1, self.hashes // rows_per_band + 1):
                if 1 - (1 - self.similarity**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(f"{self.hashes} hashes can't reach a recall of {self.recall}")

    def hashing(self) -> repeats.HashingParams:
        """Return the parameters that tasks need to hash a text."""
        coefficients = np.random.default_rng(self.seed).integers(
            -(2**63), 2**63, self.banding()
        )
        return repeats.HashingParams(
            self.min_words, self.shingle_words, coefficients | 1
        )


def remove_duplicate_spans(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove spans that also appear in a document with a smaller id; return one row per input row.

    The columns are ``doc_id``, ``repeated_words`` (words in any span shared with another document,
    whether retained or removed), ``removed_words``, ``removed_spans`` (``start`` and ``end`` as
    zero-based code point offsets) and ``cleaned_text``, which is null if the text is unchanged.

    Each line is a paragraph. Text is split on ASCII whitespace, A to Z are lowercased, and words
    are compared by 64-bit hashes. Duplicates within a document are retained. Rows with the same id
    count as one document. Rows with a null id have no order, so they are excluded from matching and
    left unchanged. Null and empty texts have no duplicates. Other columns are ignored, and an empty
    table returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    texts_with_id = texts.where(F.col("doc_id").isNotNull())
    with prompt_shuffle_cleanup(docs.sparkSession):
        deduplicated = materialize_result(
            docs.sparkSession, lambda: _deduplicate_candidates(texts_with_id, settings)
        )
    unchanged = texts.join(never_broadcast(deduplicated), "doc_id", "left_anti").select(
        "doc_id", F.lit(0), F.lit(0), F.array(), F.lit(None)
    )
    return deduplicated.withColumn(
        "cleaned_text", F.col("cleaned_text").cast("string")
    ).union(unchanged)


def _deduplicate_candidates(
    docs: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return deduplication results for only the documents with a key collision."""
    spark = docs.sparkSession
    hashing = settings.hashing()
    colliding_docs = materialize_result(
        spark, lambda: _with_colliding_keys(docs, hashing)
    )
    extract_candidates = partial(repeats.candidates_of, hashing=hashing)
    candidates = materialize(
        _map_in_batches(colliding_docs, extract_candidates, _CANDIDATE_SCHEMA)
    )

    paragraphs = materialize_result(
        spark, lambda: _find_duplicate_paragraphs(candidates, settings)
    )
    passages = materialize_result(spark, lambda: _find_duplicate_passages(candidates))
    marked_docs = (
        colliding_docs.join(never_broadcast(paragraphs), "row", "left")
        .join(never_broadcast(passages), "row", "left")
        .select(
            "doc_id", "text", *(or_empty(name).alias(name) for name in repeats.MARKS)
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))
    remove_spans = partial(repeats.cuts_of, width=settings.min_words, schema=schema)
    return _map_in_batches(marked_docs, remove_spans, _RESULT_SCHEMA)


def _with_colliding_keys(docs: DataFrame, hashing: repeats.HashingParams) -> DataFrame:
    """Return the documents with ``keys`` that occur more than once, adding a unique ``row`` id."""
    extract_keys = partial(repeats.keys_of, hashing=hashing)
    doc_keys = materialize(
        _map_in_batches(docs, extract_keys, "doc_id long, keys array<long>")
    )
    postings = doc_keys.select("doc_id", F.explode("keys").alias("key"))
    colliding_keys = materialize(
        postings.groupBy("key").count().where("count > 1").select("key")
    )
    colliding_postings = join_skewed(
        postings, never_broadcast(colliding_keys), "key", "left_semi"
    )
    collisions_by_doc = materialize(
        colliding_postings.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    )
    return docs.join(never_broadcast(collisions_by_doc), "doc_id").select(
        "doc_id", F.monotonically_increasing_id().alias("row"), "text", "keys"
    )


def _find_duplicate_paragraphs(
    candidates: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Cluster candidate paragraphs and mark duplicates. Identical shingles map to a single node."""
    paragraphs = candidates.select("doc_id", "row", F.inline("paragraphs"))
    distinct_paragraphs = paragraphs.select(
        "node", "buckets", "shingles"
    ).dropDuplicates(["node"])
    nodes = materialize(
        distinct_paragraphs.withColumn("shingles", F.array_distinct("shingles"))
    )
    # A paragraph uses one unit of tile capacity per 1,000 shingles, rounded up.
    weight = F.least(
        F.ceil(F.size("shingles") / 1000), F.lit(math.ceil(settings.tile_size / 4))
    )
    postings = nodes.select(
        F.explode("buckets").alias("bucket"), "node", weight.alias("weight")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        # Deduplicate tiles: similar paragraphs collide in many bands, yielding identical tiles.
        tile_nodes = tiles.distinct().select(
            F.xxhash64("nodes").alias("tile"), F.explode("nodes").alias("node")
        )
        tile_shingles = join_skewed(
            tile_nodes, never_broadcast(nodes.drop("buckets")), "node"
        )
        members = F.collect_list(F.struct("node", "shingles")).alias("members")
        verify_pairs = partial(repeats.link_tiles, threshold=settings.similarity)
        return (
            tile_shingles.repartition("tile")
            .groupBy("tile")
            .agg(members)
            .mapInArrow(verify_pairs, EDGE_SCHEMA)
        )

    components = components_in_buckets(postings, find_edges, settings.tile_size)
    occurrences = with_component(
        paragraphs.select("doc_id", "row", "node", "start"), components
    )
    return _mark_duplicates(materialize(occurrences), "component").toDF(
        "row", *repeats.PARAGRAPH_MARKS
    )


def _find_duplicate_passages(candidates: DataFrame) -> DataFrame:
    windows = F.inline(F.arrays_zip("windows", "starts")).alias("window", "start")
    occurrences = candidates.select("doc_id", "row", windows)
    return _mark_duplicates(occurrences, "window").toDF("row", *repeats.WINDOW_MARKS)


def _mark_duplicates(occurrences: DataFrame, key: str) -> DataFrame:
    """For each ``row``, list the ``start`` offsets whose ``key`` occurs in multiple documents.

    One array holds the originals (in the document with the smallest id), the other the duplicates.
    """
    doc_id_bounds = occurrences.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_keys = materialize(doc_id_bounds.where("first < last").drop("last"))
    is_duplicate = F.col("doc_id") > F.col("first")
    start = F.col("start")
    return (
        join_skewed(occurrences, never_broadcast(shared_keys), key)
        .groupBy("row")
        .agg(
            F.collect_list(F.when(~is_duplicate, start)),
            F.collect_list(F.when(is_duplicate, start)),
        )
    )


def _map_in_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    return df.mapInArrow(partial(repeats.by_portion, function=function), schema)
