"""Merkle trees over a text's paragraphs and sections, as column expressions.

Each line is a paragraph. Sections use content-defined chunking: a section ends at a blank line or
at a paragraph whose hash is below a threshold (one in eight). Boundaries do not depend on position,
so an insertion changes only the branch containing it. Equal roots imply equal texts, and diffing
descends only into sections whose hashes differ. Each paragraph also stores sentence hashes, which
measure how much of an edited paragraph is unchanged. Trees can be stored and compared without the
original texts.

All computation is per row and runs in near-linear time in the text length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tacitrec.llm.expressions import let, split_into_runs, total

# One eighth of all hex-encoded hashes sort before this value.
_SECTION_BOUNDARY_THRESHOLD = "2"

# Matches a single space after sentence-ending punctuation.
_SENTENCE_SEPARATOR = " (?<=[.!?] )"

# Each sentence is packed into one long: a hash in the high bits and its length in this many low
# bits. Spark intersects numeric arrays in linear time, but compares struct arrays pairwise.
_CHARS_BITS = 32


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of ``text`` as a struct of its ``root`` hash and ``sections``.

    A section has a ``hash`` and ``paragraphs``. A paragraph has a ``hash``, a zero-based ``number``
    within the text, a ``chars`` count including one for the newline, and ``sentences``. Node hashes
    are hex-encoded SHA-256. Sentences use short hashes that do not contribute to the root. Null is
    treated as an empty text, which has one empty paragraph.
    """

    def encode_sentence(sentence: Column) -> Column:
        return F.shiftleft(F.xxhash64(sentence), _CHARS_BITS) + _length_with_separator(
            sentence
        )

    def build_leaf(line: Column, line_number: Column) -> Column:
        return F.struct(
            _node_hash("paragraph", line),
            line_number.alias("number"),
            _length_with_separator(line).alias("chars"),
            F.transform(F.split(line, _SENTENCE_SEPARATOR), encode_sentence).alias(
                "sentences"
            ),
        )

    def build_sections(leaves: Column) -> Column:
        def is_section_start(i: Column) -> Column:
            return (leaves[i - 1].chars == 1) | (
                leaves[i - 1].hash < _SECTION_BOUNDARY_THRESHOLD
            )

        return F.transform(
            split_into_runs(leaves, is_section_start),
            lambda run: F.struct(_parent_hash("section", run), run.alias("paragraphs")),
        )

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _parent_hash("root", sections).alias("root"), sections.alias("sections")
        )

    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), build_leaf)
    return let(let(leaves, build_sections), build_tree)


def diff_trees(old: Column, new: Column) -> Column:
    """Diff two Merkle trees, which should be column references rather than computed expressions.

    Returns ``removed``, ``added`` and ``likeness``. The first two list the paragraph numbers found
    only on the old or only on the new side of the changed sections. ``likeness`` is the fraction of
    both texts' characters that are outside those paragraphs, or in a sentence common to the removed
    and added paragraphs. Each common sentence counts once per text. Texts that differ only in
    paragraph order have a likeness of 1 even though their roots differ.
    """

    def summarize_edits(edits: Column) -> Column:
        total_chars = total(
            F.flatten(F.concat(old.sections, new.sections).paragraphs).chars
        )
        shared = F.array_intersect(
            F.flatten(edits.old.sentences), F.flatten(edits.new.sentences)
        )
        shared_chars = total(
            F.transform(shared, lambda sentence: F.pmod(sentence, 2**_CHARS_BITS))
        )
        changed_chars = total(F.concat(edits.old, edits.new).chars) - 2 * shared_chars
        return _diff_struct(
            edits.old.number, edits.new.number, 1 - changed_chars / total_chars
        )

    def diff_paragraphs(sections: Column) -> Column:
        return _unmatched_nodes(
            F.flatten(sections.old.paragraphs), F.flatten(sections.new.paragraphs)
        )

    empty = F.array().cast("array<int>")
    diff = let(
        let(_unmatched_nodes(old.sections, new.sections), diff_paragraphs),
        summarize_edits,
    )
    return F.when(
        old.root == new.root, _diff_struct(empty, empty, F.lit(1.0))
    ).otherwise(diff)


def _unmatched_nodes(old: Column, new: Column) -> Column:
    """Return the nodes whose hashes appear only in ``old`` or only in ``new``, using a sort."""

    def tag_with_side(nodes: Column, side: str) -> Column:
        return F.transform(
            nodes,
            lambda node: F.struct(
                node.hash.alias("hash"), F.lit(side).alias("side"), node.alias("node")
            ),
        )

    def group_by_hash(nodes: Column) -> Column:
        return split_into_runs(nodes, lambda i: nodes[i].hash != nodes[i - 1].hash)

    def only_in(groups: Column, side: str) -> Column:
        unmatched = F.filter(
            groups, lambda group: F.forall(group, lambda node: node.side == side)
        )
        return F.flatten(unmatched).node.alias(side)

    sorted_nodes = F.sort_array(
        F.concat(tag_with_side(old, "old"), tag_with_side(new, "new"))
    )
    return let(
        let(sorted_nodes, group_by_hash),
        lambda groups: F.struct(only_in(groups, "old"), only_in(groups, "new")),
    )


def _diff_struct(removed: Column, added: Column, similarity: Column) -> Column:
    return F.struct(
        F.sort_array(removed).alias("removed"),
        F.sort_array(added).alias("added"),
        similarity.alias("likeness"),
    )


def _length_with_separator(segment: Column) -> Column:
    """Return the character length of ``segment`` plus one for its separator."""
    return F.length(segment) + 1


def _parent_hash(level: str, children: Column) -> Column:
    return _node_hash(level, F.array_join(children.hash, ""))


def _node_hash(level: str, content: Column) -> Column:
    """Hash a node with its level as a prefix, so paragraph and section hashes cannot collide."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256).alias("hash")
