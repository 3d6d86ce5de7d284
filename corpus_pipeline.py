"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last return complete input rows, so extra columns
are preserved regardless of name. Null text is treated as empty, IDs may be null or duplicated,
and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tacitrec.llm import exact_dedup, mixing, quality, queries, simhash
from tacitrec.llm.documents import read_table
from tacitrec.runtime.scratch import materialize_result


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return quality.filter_by_quality(docs, queries.fit_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest ID."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.DigestIndex(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest ID per SimHash cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=4, max_distance=4)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cap each source at twice the mean source size and interleave sources proportionally."""
    return mixing.mix(docs, mixing.capped_targets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2,048-token sequences.

    Packing preserves the documents of the mix, and therefore its weights, but not its order.
    """
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    return _run_stages(len(STAGES), spark, sf_dir)


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``num_stages`` stages. Each table is deleted once the next one is written."""
    if not num_stages:
        return read_table(spark, sf_dir)
    _, stage_fn = STAGES[num_stages - 1]
    return materialize_result(
        spark,
        lambda: stage_fn(spark, _run_stages(num_stages - 1, spark, sf_dir), sf_dir),
    )
