"""Byte n-gram features, linear support vector machines (SVMs), and one-vs-one voting."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

FEATURE_BITS = 14
FEATURES = 2**FEATURE_BITS

UNDETERMINED = "und"

# One odd hash multiplier per n-gram length, from 1 to 4 bytes.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
# Map ASCII digits and punctuation to spaces, since they carry little language signal.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
# Augment training data with excerpts of these word counts, as short texts are hardest to classify.
_EXCERPT_WORDS = (3, 12)
# Sigmoid slope that maps the target training margin of 1 to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


class OneVsOneClassifier(NamedTuple):
    """One binary SVM per pair of class ``names``, stored as rows of ``weights`` in pair order."""

    names: list[str]
    weights: np.ndarray

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence based on its smallest margin.

        Ties are broken by total margin.
        """
        num_classes = len(self.names)
        margins = np.zeros((num_classes, num_classes))
        margins[~np.tri(num_classes, dtype=bool)] = np.einsum(
            "mf,f->m", self.weights, features
        )
        margins -= margins.T
        best = np.lexsort((-margins.sum(axis=1), -(margins > 0).sum(axis=1)))[0]
        margins[best, best] = np.inf
        return (
            self.names[best],
            (1 + np.tanh(_CONFIDENCE_SLOPE * margins[best].min() / 2)) / 2,
        )


class HierarchicalClassifier(NamedTuple):
    """Two-stage classifier that predicts the language family, then the language within it."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def identify(self, text: bytes) -> tuple[str, str, float]:
        """Return the predicted language, its family and their joint confidence."""
        decoded = text.decode(errors="replace")
        if not (self.languages and has_letter(decoded)):
            return UNDETERMINED, UNDETERMINED, 0.0
        features = features_of(decoded)
        family, family_confidence = self.families.winner(features)
        language, confidence = self.languages[family].winner(features)
        return language, family, float(family_confidence * confidence)


def has_letter(text: str) -> bool:
    """Return whether ``text`` contains a letter in any script."""
    return any(map(str.isalpha, text))


def features_of(text: str) -> np.ndarray:
    """Return the square roots of hashed n-gram relative frequencies, with unit L2 norm."""
    letters = f" {text} ".lower().encode().translate(_LETTERS_ONLY)
    ngrams = byte_values = np.frombuffer(letters, np.uint8).astype(np.uint32)
    hashes = []
    for length, multiplier in enumerate(_MULTIPLIERS, start=1):
        hashes.append(ngrams * multiplier >> 32 - FEATURE_BITS)
        ngrams = ngrams[:-1] << 8 | byte_values[length:]
    hashes = np.concatenate(hashes)
    return np.sqrt(
        np.bincount(hashes, minlength=FEATURES).astype(np.float32) / len(hashes)
    )


def examples_of(text: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return sparse ``(indexes, values)`` feature vectors for the full text and its excerpts."""
    decoded = text.decode(errors="replace")
    words = decoded.split()
    text_hash = xxh64_intdigest(text)
    excerpts = [
        words[text_hash % (len(words) - n) :][:n]
        for n in _EXCERPT_WORDS
        if n < len(words)
    ]
    vectors = map(features_of, filter(has_letter, [decoded, *map(" ".join, excerpts)]))
    return [
        (np.flatnonzero(vector).astype(np.int16), vector[vector > 0])
        for vector in vectors
    ]


def train_svm(examples: pa.Table, cost: float, epochs: int) -> pa.Table:
    """Fit linear SVM ``weights`` to the ``sign`` labels, with the hinge loss scaled by ``cost``.

    Uses dual coordinate descent (Hsieh et al., 2008) with balanced class weights.
    """
    examples = examples.sort_by("draw")
    indexes, values = (
        examples[name].combine_chunks() for name in ("indexes", "values")
    )
    ends = np.cumsum(indexes.value_lengths().to_numpy())[:-1]
    indexes, values = (
        np.split(column.flatten().to_numpy(), ends) for column in (indexes, values)
    )
    labels = examples["sign"].to_numpy()
    upper_bounds = cost * len(labels) / (len(labels) + labels * labels.sum())
    weights = np.zeros(FEATURES)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(labels)):
            feature_idx = indexes[row].astype(np.intp)
            margin_violation = 1 - labels[row] * (weights[feature_idx] @ values[row])
            step = min(
                max(margin_violation, -duals[row]), upper_bounds[row] - duals[row]
            )
            if step:
                duals[row] += step
                weights[feature_idx] += step * labels[row] * values[row]
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.astype(np.float32)]}
    )
