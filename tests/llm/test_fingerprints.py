"""Tests that Merkle trees match a reference implementation and that tree diffs locate edits."""

import hashlib
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tacitrec.llm.fingerprints import diff_trees, merkle_tree
from tests.llm.corpora import edge_case_documents, edge_case_rows, prose
from tests.support import create_df

PARAGRAPHS = [prose(seed, 10) for seed in range(60)]


def reference_merkle_root(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in text.split("\n"):
        sections[-1] += (leaf := hash_node("paragraph", paragraph))
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return hash_node(
        "root", "".join(hash_node("section", leaves) for leaves in sections if leaves)
    )


def compare_texts(spark, old, new):
    texts = create_df(
        spark, "old string, new string", [("\n".join(old), "\n".join(new))]
    )
    trees = texts.coalesce(1).select(
        *(merkle_tree(F.col(c)).alias(c) for c in texts.columns)
    )
    return trees.withColumn("edit", diff_trees(F.col("old"), F.col("new"))).first()


def test_roots_match_reference_on_edge_cases(spark):
    roots = (
        edge_case_documents(spark)
        .select("text", merkle_tree(F.col("text")).root)
        .collect()
    )
    assert len(roots) == len(edge_case_rows())
    assert all(root == reference_merkle_root(text or "") for text, root in roots)


def test_distinct_texts_have_distinct_roots(spark):
    texts = ["a\nb", "b\na", "a\nb\n", "a\n\nb", "a b", "ab", "a\nb\nb", "\n", ""]
    df = create_df(spark, "text string", [(text,) for text in texts])
    assert df.select(merkle_tree(F.col("text")).root).distinct().count() == len(texts)


def test_diff_locates_edits_and_unedited_sections_keep_their_hashes(spark):
    new = [
        "inserted",
        *PARAGRAPHS[:30],
        "rewritten",
        *PARAGRAPHS[31:50],
        *PARAGRAPHS[51:],
    ]

    old_tree, new_tree, diff = compare_texts(spark, PARAGRAPHS, new)

    assert (diff.removed, diff.added) == ([30, 50], [0, 31])
    changed_chars = 2 * 60 + len("inserted\nrewritten\n")
    assert diff.likeness == pytest.approx(
        1 - changed_chars / sum(len(p) + 1 for p in PARAGRAPHS + new)
    )
    old, new = (
        {section.hash for section in tree.sections} for tree in (old_tree, new_tree)
    )
    assert len(new - old) <= 5 and new & old


def test_similarity_penalizes_only_the_edited_sentence(spark):
    old = "It rained. Who knew? Nobody did! The end."
    new = "It rained. Who knew? Éva did! The end."

    diff = compare_texts(spark, ["Title", old], ["Title", new]).edit

    assert (diff.removed, diff.added) == ([1], [1])
    total_chars = len(f"Title\n{old}\nTitle\n{new}\n")
    assert diff.likeness == pytest.approx(
        1 - len("Nobody did! Éva did! ") / total_chars
    )


def test_similarity_matches_reference_sentence_overlap(spark):
    texts = ["", ". ", " . . ", "a.  b", "a. a. a. b", "b. a.", "a.b. c\r", "😀! é? a."]
    pairs = create_df(
        spark, "old string, new string", list(permutations(texts, 2))
    ).coalesce(1)
    trees = pairs.withColumns(
        {f"{c}_tree": merkle_tree(F.col(c)) for c in pairs.columns}
    )
    diff = diff_trees(F.col("old_tree"), F.col("new_tree"))

    for old, new, similarity in trees.select("old", "new", diff.likeness).collect():
        old_sentences, new_sentences = (
            set(re.split("(?<=[.!?]) ", text)) for text in (old, new)
        )
        shared_chars = sum(
            len(sentence) + 1 for sentence in old_sentences & new_sentences
        )
        assert similarity == pytest.approx(2 * shared_chars / len(f"{old}\n{new}\n"))


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        (PARAGRAPHS, PARAGRAPHS, ([], [], 1.0)),
        (["a", "a"], ["b"], ([0, 1], [0], 0.0)),
        ([""], ["b"], ([0], [0], 0.0)),
    ],
)
def test_similarity_is_one_for_identical_and_zero_for_disjoint_texts(
    spark, old, new, expected
):
    assert tuple(compare_texts(spark, old, new).edit) == expected


def test_diff_scales_to_many_paragraphs(spark):
    lines = [str(number) for number in range(60_000)]
    assert compare_texts(spark, lines[:40_000], lines[20_000:]).edit.removed == list(
        range(20_000)
    )


def test_diff_scales_to_very_long_paragraph(spark):
    sentences = [f"{number:05}." for number in range(60_000)]
    old = " ".join(sentences[:40_000])
    new = " ".join(sentences[20_000:])
    assert tuple(compare_texts(spark, [old], [new]).edit) == ([0], [0], 0.5)
