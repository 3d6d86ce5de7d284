"""Pack tokenized documents into training sequences with minimal padding.

Sequences are filled one at a time by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi,
2002): take the longest remaining piece, then use a bitset subset-sum to find the combination of
other pieces that leaves the least slack. Pieces of equal length are interchangeable, so the search
needs only a length histogram, and each pattern is reused while enough pieces remain. The search
cost depends only on the sequence length. Spark counts the lengths, indexes the pieces and joins
them to their placements, so the corpus is packed globally, regardless of partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.llm.documents import text_or_empty
from tacitrec.llm.expressions import literal_table
from tacitrec.llm.kernels.tokens import CachingEncoder, tokenize_batches
from tacitrec.operators.indexing import index_by
from tacitrec.runtime.scratch import materialize

SEQUENCE_LENGTH = 2048

_PLACEMENT_SCHEMA = "length bigint, first bigint, end bigint, copies bigint, sequence bigint, offset bigint"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file for the ``tokenizers`` library, and the end-of-document token id.

    The file only needs to exist on the driver. Set ``by_word`` only if the tokenizer drops ASCII
    whitespace and uses no context across it. Token ids are then cached per word, which produces
    the same ids several times faster.
    """

    path: str
    end_id: int = 0
    by_word: bool = False


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize rows into pieces of at most ``capacity`` tokens, splitting only longer documents.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only the
    end id. Rows with null or duplicate ids are tokenized normally. Other columns are ignored, and
    empty input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    broadcast = sc.broadcast(
        {"definition": Path(vocabulary.path).read_text(encoding="utf-8")}
    )
    end_id = vocabulary.end_id
    by_word = vocabulary.by_word

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Cache the encoder in the broadcast value, which each worker reuses across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        encode = encoder.by_word if by_word else encoder.whole
        return tokenize_batches(batches, encode, end_id, capacity)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack pieces by ``length``, adding a zero-based ``sequence_id`` and a contiguous ``offset``.

    The input also needs ``doc_id`` and ``piece``, which order pieces of equal length; both may be
    null or duplicated. Other columns are passed through, but an existing ``sequence_id`` or
    ``offset`` is overwritten. Sequences are numbered in fill order, longest pieces first, so
    shuffle them before training.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    row_struct = F.struct("*").alias("whole")
    piece_hash = F.xxhash64("doc_id", "piece").alias("draw")
    df = materialize(
        pieces.drop("sequence_id", "offset").select(
            "length",
            piece_hash,
            row_struct,
            F.monotonically_increasing_id().alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    placements = literal_table(
        df.sparkSession, _iter_placements(counts, capacity), _PLACEMENT_SCHEMA
    )
    indexed = index_by(df, "length", "draw", "row").rows
    joined = indexed.join(F.broadcast(placements), "length").filter(
        "idx >= first AND idx < end"
    )
    return joined.select(
        "whole.*",
        F.expr("sequence + (idx - first) div copies").alias("sequence_id"),
        F.expr("offset + (idx - first) % copies * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def iter_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Pack a length histogram, yielding each pattern of lengths and its number of sequences.

    Each pattern leaves one of its lengths with less than half of its pieces, and with fewer than
    fit in a sequence. So there are only a few patterns per length, regardless of the piece count.
    """
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest])
        pattern.update(
            _best_fill_lengths(
                {**remaining, longest: remaining[longest] - 1}, capacity - longest
            )
        )
        num_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            remaining[length] -= copies * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_sequences


def _best_fill_lengths(counts: Mapping[int, int], slack: int) -> list[int]:
    """Select the lengths that best fill ``slack``, saving short pieces for later sequences.

    Bit ``n`` of ``sums`` is set once a subset of the pieces seen so far sums to ``n``.
    """
    sums, mask, history = 1, (2 << slack) - 1, []
    for length, count in counts.items():
        for _ in range(min(count, slack // length)):
            history.append((length, sums))
            sums |= (sums << length) & mask
        if sums >> slack:
            break
    selected, target_sum = [], sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not (previous_sums >> target_sum) & 1:
            selected.append(length)
            target_sum -= length
    return selected


def _iter_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield placement rows for pieces indexed in ascending order of length.

    Pieces with an index in ``[first, end)`` are assigned, ``copies`` at a time, to consecutive
    sequences starting at ``sequence``. Within each sequence they start at ``offset``.
    """
    lengths = sorted(counts)
    next_index = dict(zip(lengths, accumulate((counts[n] for n in lengths), initial=0)))
    sequence_id = 0
    for pattern, num_sequences in iter_packing_patterns(counts, capacity):
        offset = 0
        for length, copies in pattern.items():
            start_index = next_index[length]
            next_index[length] += copies * num_sequences
            yield {
                "length": length,
                "first": start_index,
                "end": next_index[length],
                "copies": copies,
                "sequence": sequence_id,
                "offset": offset,
            }
            offset += copies * length
        sequence_id += num_sequences
