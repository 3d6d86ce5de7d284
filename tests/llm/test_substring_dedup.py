"""Substring deduplication matches a brute-force comparison of all paragraphs and word windows."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pyarrow as pa
import pytest

from tacitrec.llm import queries
from tacitrec.llm.kernels.repeats import HashedWords
from tacitrec.llm.substring_dedup import SubstringDedupSettings, remove_duplicate_spans
from tests.llm.corpora import (
    reference_components,
    documents,
    edge_case_documents,
    edge_case_rows,
    prose,
    random_words,
)
from tests.support import fetch_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_duplicate_spans(texts):
    """Group identical windows and near-duplicate paragraphs as ``(doc_id, start, end)`` word spans."""
    windows, shingles = defaultdict(list), {}
    for doc_id, text in texts.items():
        doc_words = []
        for line in text.encode().lower().decode().split("\n"):
            doc_words += (words := WORD_PATTERN.findall(line))
            if words:
                span = doc_id, len(doc_words) - len(words), len(doc_words)
                shingles[span] = {
                    tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
                }
        for i in range(len(doc_words) - 49):
            windows[tuple(doc_words[i : i + 50])].append((doc_id, i, i + 50))
    similar_pairs = (
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if not x.isdisjoint(y) and len(x & y) / len(x | y) >= 0.8
    )
    return windows.values(), reference_components(shingles, similar_pairs).values()


def positions_in_long_runs(positions):
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = [[position for _, position in run] for _, run in runs]
    return {position for run in runs if len(run) >= 50 for position in run}


def plain_marks(groups):
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for spans in groups:
        doc_ids = {doc_id for doc_id, _, _ in spans}
        for doc_id, start, end in spans if len(doc_ids) > 1 else []:
            repeated[doc_id].update(range(start, end))
            removed[doc_id].update(range(start, end) if doc_id > min(doc_ids) else [])
    return repeated, removed


def reference_removals(texts):
    repeated, removed = (
        {
            doc_id: windows[doc_id] | positions_in_long_runs(paragraphs[doc_id])
            for doc_id in texts
        }
        for windows, paragraphs in zip(
            *map(plain_marks, reference_duplicate_spans(texts))
        )
    )
    for doc_id, text in sorted(texts.items()):
        runs = groupby(
            enumerate(WORD_PATTERN.finditer(text)),
            lambda word: word[0] in removed[doc_id],
        )
        removed_runs = [
            [word for _, word in run] for is_removed, run in runs if is_removed
        ]
        spans = [(run[0].start(), run[-1].end()) for run in removed_runs]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        yield doc_id, len(repeated[doc_id]), len(removed[doc_id]), spans, (
            text if spans else None
        )


def replace_words(words, *positions):
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def texts_with_duplicates():
    paragraph = random_words(1, 90)
    passage = random_words(2, 50)
    template = random_words(3, 60)
    texts = [
        f"{prose(10, 20)}\n{replace_words(paragraph)}\n{prose(11, 70)} {replace_words(passage)} {prose(12, 9)}",
        f"{replace_words(paragraph, 45).title()}\n{prose(13, 30)}",
        f"{prose(14, 5)}\n{replace_words(paragraph, 45)}",
        f"{replace_words(paragraph, 45, 20)}\r\n{replace_words(paragraph, 45, 20, 70)}",
        f"😀 {prose(15, 99)} {replace_words(passage[:20])}\n\t{replace_words(passage[20:])} {prose(16, 60)}",
        f"{prose(17, 30)} {replace_words(passage[:49])} {prose(18, 30)}",
        f"{prose(19, 60)}\n{prose(19, 60)}",
        replace_words(paragraph, 10, 30, 50, 80),
    ]
    texts += [replace_words(template, i) for i in range(0, 60, 3)] + [
        prose(20, 55)
    ] * 15
    return dict(enumerate(texts))


@pytest.mark.parametrize("tile_size", [512, 4])
def test_removes_only_injected_duplicates(spark, tile_size):
    texts = texts_with_duplicates()
    result_df = remove_duplicate_spans(
        documents(spark, texts.items()), SubstringDedupSettings(tile_size=tile_size)
    )
    rows = sorted(map(tuple, result_df.collect()))
    assert rows == list(reference_removals(texts))
    assert [row[2] for row in rows[2:8]] == [90, 180, 50, 0, 0, 0]


def test_removes_runs_of_short_duplicate_paragraphs_and_keeps_isolated_ones(spark):
    first = prose(1, 21)
    second = random_words(2, 26)
    third = prose(3, 10)
    heading = prose(4, 3)
    texts = {
        0: f"{first}\n{replace_words(second)}\n{third}\n{heading}",
        1: f"{first}\n{replace_words(second, 25)}\n{third}\n{prose(5, 30)}",
        2: f"{heading}\n\n{replace_words(second, 0)}\n \n{first}",
        3: f"{first}\n{replace_words(second)}\n{prose(6, 2)}\n{third}\n{heading}",
    }
    rows = sorted(
        map(tuple, remove_duplicate_spans(documents(spark, texts.items())).collect())
    )
    assert [row[1:3] for row in rows] == [(60, 0), (57, 57), (50, 50), (0, 0)]
    assert rows == list(reference_removals(texts))


def test_query_matches_brute_force_reference(spark, sample_data):
    texts = dict(fetch_rows(sample_data, "SELECT doc_id, text FROM documents"))
    rows = queries.substring_dedup(spark, sample_data).collect()
    assert sorted(map(tuple, rows)) == list(reference_removals(texts))


def test_lsh_banding_has_high_recall_at_similarity_threshold():
    # Changing 2 of 94 words gives a Jaccard similarity of 0.8 (80 of 100 shingles shared).
    paired_texts = [
        replace_words(random_words(seed, 94), *positions)
        for seed in range(2000)
        for positions in ([], [30, 60])
    ]
    band_keys = HashedWords(
        pa.array(paired_texts, pa.binary()), SubstringDedupSettings().hashing()
    ).band_keys()
    assert SubstringDedupSettings().banding() == (14, 4)
    assert (band_keys[0::2] == band_keys[1::2]).any(axis=1).sum() >= 1994


def test_returns_one_row_per_edge_case_document(spark):
    rows = remove_duplicate_spans(edge_case_documents(spark)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert {row.doc_id: row[1:] for row in rows if row.repeated_words} == {
        1: (80, 0, [], None),
        2**63 - 1: (80, 80, [(0, 479)], ""),
    }
