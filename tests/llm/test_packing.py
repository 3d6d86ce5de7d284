"""Tests that chunks match the tokenizer's output and each packed sequence is maximally filled."""

import itertools
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tacitrec.llm import queries
from tacitrec.llm.packing import (
    Vocabulary,
    assemble_sequences,
    iter_packing_patterns,
    pack,
    tokenize,
)
from tests.llm.corpora import documents, edge_case_documents, edge_case_rows
from tests.support import fetch_rows, create_df

EDGE_CASE_TEXTS = [
    "é ́a ΟΔΟΣ Σ it's so\x1c\x85 12,5 <|endoftext|>x <|end oftext|>",
    "　 \x0b\x0c\r\n a b 日本語のテキスト 'S ' s",
]


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, path, eos_id, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def assert_contiguous(rows, capacity):
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return seq_lengths


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_token_ids_match_full_text_encoding(spark, name, by_word):
    extra_rows = list(enumerate(EDGE_CASE_TEXTS, start=100))
    docs = edge_case_documents(spark).unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    chunks = tokenize(docs, Vocabulary(tokenizer_path(name), 7, by_word), capacity=500)
    expected = reference_chunks(
        edge_case_rows() + extra_rows, tokenizer_path(name), 7, 500
    )
    assert Counter(map(tuple, chunks.collect())) == Counter(expected)


@given(st.lists(st.integers(1, 20), max_size=11))
@settings(deadline=None, database=None)
def test_each_sequence_includes_longest_chunk_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for pattern, num_sequences in iter_packing_patterns(Counter(lengths), 20):
        for _ in range(num_sequences):
            *others, longest = sorted(remaining.elements())
            subsets = (
                itertools.combinations(others, n) for n in range(len(others) + 1)
            )
            totals = {longest + sum(subset) for subset in itertools.chain(*subsets)}
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max(
                total for total in totals if total <= 20
            )
            remaining -= pattern
    assert not remaining


def test_pattern_count_does_not_grow_with_chunk_count():
    counts = {length: 10**12 // length + length for length in range(1, 513)}
    patterns = list(iter_packing_patterns(counts, 512))
    total_tokens = sum(length * count for length, count in counts.items())
    assert len(patterns) < 3 * 512
    assert (
        sum(num_sequences for _, num_sequences in patterns)
        <= 1.0001 * total_tokens / 512
    )


def test_sequences_contain_each_chunk_exactly_once(spark):
    packed = pack(
        tokenize(edge_case_documents(spark), Vocabulary(tokenizer_path()), 300), 300
    )
    actual = Counter()
    for row in assemble_sequences(packed).collect():
        offsets = [0, *itertools.accumulate(4 * length for length in row.lengths)]
        assert len(row.ids) == offsets[-1] <= 4 * 300
        actual.update(
            zip(row.doc_ids, (row.ids[a:b] for a, b in itertools.pairwise(offsets)))
        )
    expected = reference_chunks(edge_case_rows(), tokenizer_path(), 0, 300)
    assert actual == Counter((chunk[0], chunk[-1]) for chunk in expected)


def test_equal_length_chunks_share_sequences(spark):
    rows = [(n, 0, 3 if n % 3 else 4, "mine") for n in range(900)]
    packed = pack(
        create_df(spark, "doc_id long, piece int, length long, offset string", rows), 10
    )
    assert set(assert_contiguous(packed.collect(), 10).values()) == {10}


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            create_df(
                spark, "doc_id long, piece int, length long", [(1, 0, 11), (2, 0, None)]
            ),
            10,
        )


def test_query_wastes_less_than_two_sequences(spark, sample_data):
    rows = queries.packed_sequences(spark, sample_data).collect()
    texts = fetch_rows(sample_data, "SELECT doc_id, text FROM documents")
    expected = reference_chunks(texts, tokenizer_path(), 0, 2048)
    assert sorted(row[:5] for row in rows) == sorted(
        (*c[:4], zlib.crc32(c[4])) for c in expected
    )
    seq_lengths = assert_contiguous(rows, 2048)
    assert len(seq_lengths) <= math.ceil(sum(seq_lengths.values()) / 2048) + 1
