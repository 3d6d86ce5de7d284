"""Hierarchical language identification: predict the family, then the language within it.

Differences between families mask those between related languages, so each family has its own
classifiers (Goutte, Léger and Carpuat, 2014). Both levels use one-vs-one linear support
vector machines, each trained in its own task on a bounded sample. Prediction is a single pass over
the full texts, without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.randomness import DEFAULT_SEED, uniform
from tacitrec.llm.documents import per_text
from tacitrec.llm.expressions import literal_table
from tacitrec.llm.kernels.svm import (
    FEATURES,
    OneVsOneClassifier,
    HierarchicalClassifier,
    examples_of,
    train_svm,
)
from tacitrec.operators.windows import top_n_per_group
from tacitrec.runtime.scratch import materialize, scratch_scope

# Easily confused languages, by ISO 639-1 code. Each unlisted language forms its own family.
FAMILIES = {
    "arabic-script": ("ar", "fa", "ps", "ur"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "han-script": ("ja", "zh"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

# Limits the model to 128 MiB, since it is collected to the driver and broadcast.
MAX_CLASSIFIERS = 2048

_OVERSAMPLE_ROWS = 50


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Each binary SVM uses at most about ``sample_rows`` texts per class."""

    families: Mapping[str, Sequence[str]] = field(default_factory=FAMILIES.copy)
    sample_rows: int = 500
    cost: float = 10.0
    epochs: int = 10
    seed: int = DEFAULT_SEED


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> HierarchicalClassifier:
    """Train a model to predict ``lang`` from a seeded sample of each language's documents.

    Rows with a null id or language are not sampled, and texts with no letters are ignored.

    Raises:
        ValueError: If more than ``MAX_CLASSIFIERS`` are needed; group more languages into families.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(_sample_examples(docs, settings))
        families = _group_by_family(examples, settings)
        weights = iter(_train_classifiers(examples, families, settings))

    def build_classifier(labels: list[str]) -> OneVsOneClassifier:
        pair_weights = [next(weights) for _ in combinations(labels, 2)]
        return OneVsOneClassifier(
            labels, np.array(pair_weights, np.float32).reshape(-1, FEATURES)
        )

    return HierarchicalClassifier(
        build_classifier(list(families)),
        {name: build_classifier(families[name]) for name in families},
    )


def identify_languages(docs: DataFrame, model: HierarchicalClassifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``family`` for each row.

    Predictions use the full text and nothing else, so ids may be null or duplicated. Null texts and
    texts with no letters get "und" with score 0, as do all texts if the model has no languages.
    Exact ties resolve to the first label. Empty input returns no rows.
    """
    prediction = per_text(
        model.identify, "lang_pred string, family string, score double"
    )
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.lang_pred", "found.score", "found.family"
    )


def _sample_examples(docs: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample training examples by id first, so that only the sampled texts are shuffled."""
    random_key = uniform("language", settings.seed, "doc_id")
    sample_size = settings.sample_rows
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["doc_id", "lang"])
    counts = materialize(labelled.groupBy("lang").count())
    _group_by_family(counts, settings)
    # First downsample each language to about twice the sample size, regardless of its row count.
    is_candidate = random_key * F.col("count") < 2 * sample_size + _OVERSAMPLE_ROWS
    candidates = (
        labelled.drop("text").join(F.broadcast(counts), "lang").filter(is_candidate)
    )
    sampled_ids = top_n_per_group(candidates, ["lang"], [random_key], sample_size)
    texts = labelled.join(F.broadcast(sampled_ids), ["doc_id", "lang"], "left_semi")
    sample = top_n_per_group(
        texts, ["lang"], [random_key, F.xxhash64("text")], sample_size
    )
    features = per_text(
        examples_of, "array<struct<indexes: array<smallint>, values: array<float>>>"
    )
    return sample.select("lang", "position", F.inline(features))


def _group_by_family(df: DataFrame, settings: LanguageSettings) -> dict[str, list[str]]:
    """Group the languages in ``df`` by family, raising if they need too many classifiers."""
    family_by_lang = {
        code: name for name, codes in settings.families.items() for code in codes
    }
    families = defaultdict(list)
    for (language,) in (
        df.select("lang").distinct().orderBy("lang").take(MAX_CLASSIFIERS)
    ):
        families[family_by_lang.get(language, language)].append(language)
    if (
        sum(math.comb(len(labels), 2) for labels in [families, *families.values()])
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"these languages need over {MAX_CLASSIFIERS} machines; group them further"
        )
    return dict(families)


def _iter_class_pairs(
    families: dict[str, list[str]],
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield each classifier's positive and negative languages, starting with the family pairs."""
    yield from combinations(families.values(), 2)
    for languages in families.values():
        yield from combinations(([language] for language in languages), 2)


def _train_classifiers(
    examples: DataFrame, families: dict[str, list[str]], settings: LanguageSettings
) -> list[np.ndarray]:
    assignments = [
        {
            "machine": svm_id,
            "lang": lang,
            "sign": sign,
            "quota": settings.sample_rows / len(langs),
        }
        for svm_id, class_pair in enumerate(_iter_class_pairs(families))
        for sign, langs in zip((1, -1), class_pair)
        for lang in langs
    ]
    if not assignments:
        return []
    cost, epochs = settings.cost, settings.epochs

    def train(group: pa.Table) -> pa.Table:
        return train_svm(group, cost, epochs)

    schema = "machine int, lang string, sign int, quota double"
    classifiers = (
        examples.join(
            F.broadcast(literal_table(examples.sparkSession, assignments, schema)),
            "lang",
        )
        .filter(F.col("position") <= F.ceil("quota"))
        .withColumn("draw", F.xxhash64("lang", "position", "indexes"))
        .repartition(assignments[-1]["machine"] + 1, "machine")
        .groupBy("machine")
        .applyInArrow(train, "machine int, weights array<float>")
    )
    return list(classifiers.toArrow().sort_by("machine")["weights"].to_numpy())
