"""Named queries over a corpus directory, each taking ``(spark, data_dir)``.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``) and, for
the quality classifier, ``labels.parquet`` (``doc_id``, ``quality``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacitrec.llm import (
    languages,
    licences,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
)
from tacitrec.llm.documents import assign_fold, read_table, text_bytes
from tacitrec.llm.exact_dedup import DigestIndex, find_duplicates
from tacitrec.llm.substring_dedup import remove_duplicate_spans


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all documents into a mix that caps each source at twice the average."""
    docs = read_table(spark, data_dir)
    return mixing.schedule_mix(docs, mixing.capped_targets(docs))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new digest index in two increments and map each document to its retained copy."""
    duplicates = find_duplicates(
        read_table(spark, data_dir), DigestIndex(spark), increments=2
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict on all of them."""
    docs = read_table(spark, data_dir)
    held_out = assign_fold(5) == 0
    predictions = languages.identify_languages(
        docs, languages.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by a SimHash Hamming distance of at most four."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups.select(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 75% of the labels and score all documents."""
    scores = quality.score_quality(
        read_table(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of at least 50 words that appear in an earlier document."""
    return remove_duplicate_spans(read_table(spark, data_dir))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences declared in each document."""
    return licences.scan_licences(read_table(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 16 shards of similar byte size, co-locating identical texts."""
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    return sharding.assign_shards(
        read_table(spark, data_dir), 16, carry=[checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into 2,048-token sequences, aiming to minimise their number."""
    return packing_manifest(read_table(spark, data_dir))


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the 25% holdout."""
    labels = read_table(spark, data_dir, "labels").filter(~_label_is_held_out())
    return quality.fit_quality(read_table(spark, data_dir), labels)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's packed position, with a checksum in place of its token ids.

    The tokenizer is ``word_bpe_49k.json`` in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    chunks = packing.tokenize(docs, packing.Vocabulary(path, end_id=0, by_word=True))
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _label_is_held_out() -> Column:
    return assign_fold(4) == 2
