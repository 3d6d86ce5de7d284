"""Tests for the quality classifier's gradients, full-text scoring and held-out accuracy."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from tacitrec.llm import quality, queries
from tacitrec.llm.kernels import convnet
from tacitrec.llm.quality import (
    QualitySettings,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpora import documents, edge_case_documents, edge_case_rows, prose
from tests.support import fetch_rows, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
SMALL_SETTINGS = QualitySettings(filters=8, hidden=4, steps=80)
# Every third text is deliberately corrupted with noise.
TEXTS = [(n, prose(n, 60).replace(" ", " " if n % 3 else " #$ ")) for n in range(60)]
QUALITY_LABELS = [(n, int(n % 3 > 0)) for n in range(60)]


def small_network():
    network = convnet.init_network(5, 4, np.random.default_rng(1))
    return convnet.Network(*(weights.astype(np.float64) + 0.1 for weights in network))


def reference_probability(network, text):
    logits = []
    for start in range(0, max(len(text) - 64, 1), 64):
        chunk = text[start : start + 131].ljust(131, b"\xff")
        windows = [
            sum(network.filters[n, chunk[pos + n]] for n in range(4))
            for pos in range(128)
        ]
        log_fill_ratio = np.log(np.clip(len(text) - start, 1, 128) / 128)
        inputs = [*(np.max(windows, axis=0) + network.filter_bias), log_fill_ratio]
        logits.append(
            np.maximum(inputs @ network.hidden + network.hidden_bias, 0)
            @ network.output
        )
    return 1 / (1 + np.exp(-np.mean(logits) - network.output_bias[0]))


def test_scores_match_reference_convolution():
    texts = [
        prose(n, 30_000).encode()[:n] for n in (0, 1, 64, 128, 129, 193, 1000, 70_000)
    ]
    expected = [reference_probability(small_network(), text) for text in texts]
    assert convnet.Scorer(small_network()).probabilities(texts) == pytest.approx(
        expected
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = small_network()
    chunks = convnet.Chunks([prose(n, 50).encode() for n in range(4)])
    batch = (*chunks.draw(np.arange(4), rng), np.array([True, False, True, False]))
    loss, gradients = convnet.loss_and_gradients(network, *batch)
    for name, gradient in gradients._asdict().items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_network = network._replace(
            **{name: getattr(network, name) + perturbation}
        )
        loss_delta = convnet.loss_and_gradients(perturbed_network, *batch)[0] - loss
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_held_out_recall_meets_threshold_for_each_class(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(fetch_rows(data_dir, "SELECT doc_id, quality FROM labels"))

    rows = queries.quality_scores(spark, data_dir).collect()

    assert len(rows) == fetch_rows(data_dir, "SELECT count(*) FROM documents")[0][0]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.98 * len(predictions) > 100


def test_training_sample_is_bounded_and_ignores_partitioning_and_invalid_labels(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(quality, "train", lambda texts, *_: samples.append(texts))
    docs = documents(spark, TEXTS)
    invalid_labels = [(None, 0), (1, None), (2, 5), (999, 0), QUALITY_LABELS[4]]
    fit_quality(
        docs,
        create_df(spark, LABELS_SCHEMA, QUALITY_LABELS),
        QualitySettings(sample_rows=30),
    )
    capped_settings = QualitySettings(
        sample_rows=30, sample_bytes=sum(map(len, samples[0][:20]))
    )
    fit_quality(
        docs.repartition(7),
        create_df(spark, LABELS_SCHEMA, invalid_labels + QUALITY_LABELS),
        capped_settings,
    )
    assert len(samples[0]) == 30 and samples[1] == samples[0][:20]


def test_edge_cases_are_scored_by_text(spark):
    model = fit_quality(
        documents(spark, TEXTS),
        create_df(spark, LABELS_SCHEMA, QUALITY_LABELS),
        SMALL_SETTINGS,
    )
    rows = score_quality(edge_case_documents(spark), model).collect()

    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    scores = {row.doc_id: row.score for row in rows}
    assert all(0 <= score <= 1 for score in scores.values()) and scores[2] == scores[3]
    retained_rows = filter_by_quality(documents(spark, TEXTS), model).collect()
    assert {row.doc_id for row in retained_rows} == {
        doc_id for doc_id, label in QUALITY_LABELS if label
    }


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(7, 0), (7, 1)], 0.0)]
)
def test_fewer_than_two_classes_give_constant_score(spark, marks, score):
    model = fit_quality(
        edge_case_documents(spark), create_df(spark, LABELS_SCHEMA, marks)
    )
    assert (model.network, model.constant) == (None, score)
