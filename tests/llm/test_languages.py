"""Tests for language identification by family, then by language. The toy languages are synthetic."""

import os
import random
import zlib
from collections import Counter

import pytest

from tacitrec.llm import queries
from tacitrec.llm.languages import LanguageSettings, fit_languages, identify_languages
from tests.llm.corpora import documents, edge_case_documents, edge_case_rows
from tests.support import fetch_rows

# Languages in the same family differ by one syllable, and "xx" belongs to no known family.
SYLLABLES = {
    "es": "ra lo me ta ci ñu",
    "pt": "ra lo me ta ci ão",
    "it": "ra lo me ta ci gli",
    "ru": "да но ли ты",
    "uk": "да но ли її",
    "xx": "ku zo wi",
}
LANGUAGE_FAMILIES = {
    "es": "romance",
    "pt": "romance",
    "it": "romance",
    "ru": "slavic",
    "uk": "slavic",
}


def synthetic_rows(first_id, count):
    rng = random.Random(first_id)
    for doc_id in range(first_id, first_id + count):
        lang = list(SYLLABLES)[doc_id % len(SYLLABLES)]
        words = ("".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(40))
        yield doc_id, " ".join(words), lang


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        documents(spark, synthetic_rows(0, 240)), LanguageSettings(sample_rows=30)
    )


def test_fits_one_vs_one_classifiers_between_and_within_families(model):
    assert (
        model.families.names == ["romance", "slavic", "xx"]
        and len(model.families.weights) == 3
    )
    assert [len(classifier.weights) for classifier in model.languages.values()] == [
        3,
        1,
        0,
    ]


def test_distinguishes_related_languages_in_unlabelled_documents(spark, model):
    unseen_rows = list(synthetic_rows(1000, 120))
    predictions = identify_languages(
        documents(spark, [row[:2] for row in unseen_rows]), model
    ).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        row[0]: row[2] for row in unseen_rows
    }
    assert all(
        row.family == LANGUAGE_FAMILIES.get(row.lang_pred, "xx") and row.score <= 1
        for row in predictions
    )


def test_prediction_uses_full_text(model):
    spanish, russian = (
        " ".join(row[1] for row in synthetic_rows(n, 1)) for n in (6, 9)
    )
    assert model.identify((spanish * 100 + russian * 2000).encode())[0] == "ru"


def test_model_is_independent_of_partitioning(spark, model):
    docs = documents(spark, synthetic_rows(0, 240)).repartition(7)
    refitted_model = fit_languages(docs, LanguageSettings(sample_rows=30))
    assert (refitted_model.families.weights == model.families.weights).all()


def test_held_out_accuracy_meets_threshold(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = dict(fetch_rows(data_dir, "SELECT doc_id, lang FROM documents"))
    rows = queries.language_id(spark, data_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100


def test_edge_cases_without_letters_are_undetermined(spark):
    docs = edge_case_documents(spark)
    rows = identify_languages(docs, fit_languages(docs)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    undetermined = {
        (row.doc_id, row.score) for row in rows if row.lang_pred not in ("en", "fr")
    }
    assert undetermined == {(2, 0), (3, 0), (4, 0), (None, 0)}


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("fr", ("fr", 1.0))]
)
def test_fewer_than_two_languages_need_no_classifier(spark, lang, expected):
    docs = documents(spark, [(1, "mot", lang), (2, "1234 ...", "de")])
    rows = sorted(
        row[:3] for row in identify_languages(docs, fit_languages(docs)).collect()
    )
    assert rows == [(1, *expected), (2, "und", 0.0)]


def test_rejects_too_many_families(spark):
    with pytest.raises(ValueError, match="machines"):
        fit_languages(documents(spark, [(n, "text", f"lang{n}") for n in range(70)]))
