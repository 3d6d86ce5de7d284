"""Small test corpora. All text is synthetic."""

import random

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id row row_key document digest kept keep_id score node component lane draw slot block rank "
    "range key size shard length piece start offset ids found position idx a.b c`d"
).split()


def random_words(seed, num_words):
    rng = random.Random(seed)
    return ["".join(rng.choices("aeioubdklmnrstéñ", k=5)) for _ in range(num_words)]


def prose(seed, num_words):
    return " ".join(random_words(seed, num_words))


def documents(spark, rows):
    """Build documents from ``(doc_id, text)``, optionally followed by ``lang`` and ``source``."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, full_rows).repartition(3)


def edge_case_rows():
    """Return rows covering nulls in every column, empty and very long text, ties and duplicates."""
    long_text = "\n".join(prose(seed, 40) for seed in range(100, 1600))
    return [
        (1, prose(1, 80), "en", "web"),
        (2, None, "en", "web"),
        (3, "", None, "web"),
        (4, " \t\n", "fr", None),
        (5, long_text, "fr", "books"),
        (6, "x" * 20_000, "en", "books"),
        (7, prose(7, 70), "en", "books"),
        (7, prose(7, 70), "en", "books"),
        (8, prose(8, 60), "fr", "web"),
        (8, prose(9, 60), "fr", "web"),
        (None, prose(1, 80), "en", "web"),
        (None, prose(10, 55), None, None),
        (None, None, None, None),
        (-(2**63), "😀  İ\x00 ß", "en", "web"),
        (2**63 - 1, prose(1, 80), "en", "web"),
    ]


def edge_case_documents(spark):
    docs = documents(spark, edge_case_rows())
    return docs.select(
        "*", *(docs.lang.alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components
