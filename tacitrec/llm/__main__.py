"""Corpus jobs that publish tables. Run ``python -m tacitrec.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tacitrec.llm import packing, queries
from tacitrec.llm.documents import read_table
from tacitrec.llm.exact_dedup import DigestIndex, drop_duplicates
from tacitrec.llm.sharding import write_shards
from tacitrec.runtime.session import start_session
from tacitrec.sources.tables import publish

REPORTS = {
    "source-mix": queries.source_mix,
    "exact-dedup": queries.exact_dedup,
    "language-id": queries.language_id,
    "simhash-dedup": queries.simhash_dedup,
    "quality-scores": queries.quality_scores,
    "substring-dedup": queries.substring_dedup,
    "licence-scan": queries.licence_scan,
    "balanced-shards": queries.balanced_shards,
    "packed-sequences": queries.packed_sequences,
}


def report(spark: SparkSession, data_dir: str, output: str, name: str) -> DataFrame:
    """Publish the result of a named query."""
    return publish(REPORTS[name](spark, data_dir), output)


def admit(spark: SparkSession, data_dir: str, output: str, index: str) -> DataFrame:
    """Add a batch to a persistent digest index and publish the previously unseen documents."""
    return publish(
        drop_duplicates(read_table(spark, data_dir), DigestIndex(spark, index)), output
    )


def shard(spark: SparkSession, data_dir: str, output: str, shards: int) -> DataFrame:
    """Publish the documents in shards of roughly equal byte size."""
    return write_shards(read_table(spark, data_dir), shards, output)


def pack(
    spark: SparkSession,
    data_dir: str,
    output: str,
    length: int,
    **vocabulary: str | int,
) -> DataFrame:
    """Publish the documents' token ids as packed training sequences."""
    chunks = packing.tokenize(
        read_table(spark, data_dir), packing.Vocabulary(**vocabulary), length
    )
    return publish(packing.assemble_sequences(packing.pack(chunks, length)), output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified by ``argv`` and show the first rows of its output."""
    parser = argparse.ArgumentParser(
        "tacitrec.llm", description="Prepare a text corpus on Spark."
    )
    jobs = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    commands = {}
    for job in report, admit, shard, pack:
        commands[job] = jobs.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        commands[job].set_defaults(job=job)
        commands[job].add_argument(
            "--data-dir", required=True, help="holds documents.parquet"
        )
        commands[job].add_argument(
            "--output", required=True, help="the table to publish"
        )
    commands[report].add_argument("name", choices=REPORTS)
    commands[admit].add_argument(
        "--index", required=True, help="folder of the digest index"
    )
    commands[shard].add_argument("--shards", type=int, default=16)
    commands[pack].add_argument(
        "--tokenizer", dest="path", required=True, help="its JSON file"
    )
    commands[pack].add_argument(
        "--end-id", type=int, default=0, help="follows every document"
    )
    commands[pack].add_argument(
        "--by-word", action="store_true", help="it drops white space"
    )
    commands[pack].add_argument("--length", type=int, default=packing.SEQUENCE_LENGTH)
    job_args = vars(parser.parse_args(argv))
    job = job_args.pop("job")
    job(start_session(f"tacitrec corpus {job.__name__}"), **job_args).show(truncate=40)


if __name__ == "__main__":
    main()
