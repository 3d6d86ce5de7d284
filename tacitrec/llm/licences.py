"""Detect licence notices by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and labelled with the id of the matching
sentence pattern. The sequence of ids is then matched against ordered rules. This runs as column
expressions in a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacitrec.functions.evaluation_order import evaluate_once
from tacitrec.llm.documents import text_or_empty
from tacitrec.llm.expressions import let
from tacitrec.llm.licence_rules import (
    CATEGORIES,
    LEGAL_CUES,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

# Sentence ids for legal text that matches no pattern, and for a run of non-legal sentences.
UNKNOWN, PROSE = "unknown", "prose"

# Notices are often line-wrapped, so a line break ends a sentence only before a blank line, a
# numbered clause or a word that typically opens a notice. A full stop after an abbreviation or a
# clause number does not end a sentence.
_SENTENCE_END = (
    r"(?<=[.!?])(?<!\b(?:v|Inc|Ltd|Co)\.)(?<!\n[ \t#*/;-]{0,8}\d\.)\s"
    r"|\n(?=[ \t\r#*/;-]*+(?:\n|\d\.\s|Copyright|SPDX|Licen[cs]ed|Released|Permission|This "
    r"|Redistribution|All rights))"
)


def scan_licences(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Detect licence notices anywhere in each text, returning one row per input row.

    Returns ``doc_id``; ``licences``, all detected licences, most restrictive first and then by
    name; the first of them as ``licence`` with its ``category``; and ``sentence_ids``, the ids of
    the text's legal sentences in order. If no licence is detected, ``licence`` is null and the
    category is "unknown" when there is legal text to review manually, otherwise "none". Null and
    empty texts get "none". Document ids are passed through and may be null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    empty_array = F.array().cast("array<string>")
    ids = F.when(
        _has_legal_cues(text_or_empty()), _classify_sentences(text_or_empty(), patterns)
    ).otherwise(empty_array)
    classified = docs.select("doc_id", evaluate_once(ids.alias("ids")))
    matched = classified.select(
        "doc_id",
        F.array_remove("ids", PROSE).alias("sentence_ids"),
        evaluate_once(
            F.when(F.size("ids") > 0, _match_rules(F.col("ids"), rules)).alias("found")
        ),
    )
    most_restrictive = F.get("found", 0)
    fallback = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    return matched.select(
        "doc_id",
        most_restrictive.licence.alias("licence"),
        F.coalesce(most_restrictive.category, fallback).alias("category"),
        F.coalesce(F.col("found").licence, empty_array).alias("licences"),
        "sentence_ids",
    )


def _has_legal_cues(text: Column) -> Column:
    return text.rlike(f"(?i){LEGAL_CUES}")


def _normalise_sentence(sentence: Column) -> Column:
    expanded = F.replace(sentence, F.lit("©"), F.lit(" copyright "))
    cleaned = F.lower(F.regexp_replace(expanded, "[^A-Za-z0-9]+", " "))
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _classify_sentences(text: Column, patterns: Mapping[str, str]) -> Column:
    def match_patterns(sentence: Column) -> Column:
        matches = (
            F.when(sentence.rlike(pattern), name) for name, pattern in patterns.items()
        )
        return F.coalesce(*matches, F.lit(UNKNOWN))

    def classify(sentence: Column) -> Column:
        legal_id = F.when(
            _has_legal_cues(sentence),
            let(_normalise_sentence(sentence), match_patterns),
        )
        return legal_id.when(sentence.rlike(r"\p{L}"), PROSE)

    def collapse_prose_runs(ids: Column) -> Column:
        return F.filter(
            ids, lambda x, i: (x != PROSE) | ~F.get(ids, i - 1).eqNullSafe(x)
        )

    ids = F.array_compact(F.transform(F.split(text, _SENTENCE_END), classify))
    return let(ids, collapse_prose_runs)


def _match_rules(ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``licence`` and ``category`` of rules matching ``ids``, most restrictive first.

    The ids are concatenated into a string of ``<id>`` tokens, and each rule in turn replaces its
    matches with ``[rule index]``.
    """
    replacements = F.array(
        *(
            F.struct(
                F.lit(_rule_pattern(rule)).alias("pattern"),
                F.lit(f"[{index}]").alias("mark"),
            )
            for index, rule in enumerate(rules)
        )
    )
    licences = F.array(
        *(
            F.struct(
                F.lit(CATEGORIES.index(rule.category)).alias("rank"),
                F.lit(rule.licence).alias("licence"),
                F.lit(rule.category).alias("category"),
            )
            for rule in rules
        )
    )
    sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    marked = F.aggregate(
        replacements, sequence, lambda acc, x: F.regexp_replace(acc, x.pattern, x.mark)
    )
    indices = F.array_distinct(F.regexp_extract_all(marked, F.lit(r"\[(\d+)\]")))
    return F.sort_array(
        F.array_distinct(F.transform(indices, lambda i: licences[i.cast("int")]))
    )


def _rule_pattern(rule: Rule) -> str:
    return "".join(
        f"(?:<{re.escape(sentence_id.rstrip('?'))}>){'?' if sentence_id.endswith('?') else ''}"
        for sentence_id in rule.sentences.split()
    )
