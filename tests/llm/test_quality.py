"""Tests for the quality classifier and its underlying convolutional network."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table
from tunelake.llm import convnet
from tunelake.llm.convnet import ConvNet
from tunelake.llm.quality import fit_quality_model, score_quality
from tunelake.sources.tables import create_small_df


def generate_spam(seed, num_words=60):
    """Generate synthetic spam text."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model():
    texts = [generate_text(i, 60) if i % 2 else generate_spam(i) for i in range(60)]
    return ConvNet.fit(pa.array(texts), np.arange(60) % 2, steps=80)


@pytest.fixture
def fitted_on(monkeypatch):
    """Capture the (text, label) training examples passed to ConvNet.fit."""
    captured, original_fit = [], ConvNet.fit

    def spy_fit(examples, targets, steps):
        captured.extend(zip(examples.to_pylist(), targets.tolist()))
        return original_fit(examples, targets, steps)

    monkeypatch.setattr(ConvNet, "fit", spy_fit)
    return captured


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {
        name: weights.shape for name, weights in vars(ConvNet.untrained(rng)).items()
    }
    network = ConvNet(
        **{name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    )
    chunks = rng.integers(256, size=(3, convnet.CHUNK_BYTES))
    targets = np.array([1, 0, 1])

    def compute_loss():
        logits = network.logits(pa.array([bytes(chunk.tolist()) for chunk in chunks]))
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradients(chunks, np.arange(3), targets).items():
        direction, weights, base_loss = (
            rng.normal(size=gradient.shape),
            getattr(network, name),
            compute_loss(),
        )
        weights += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )
        weights -= 1e-7 * direction


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_filter_window(length):
    _, starts = convnet.compute_chunk_starts(np.array([0, length]))
    max_offset = convnet.CHUNK_BYTES - convnet.FILTER_BYTES
    assert len(starts) and all(
        ((starts <= pos) & (pos <= starts + max_offset)).any()
        for pos in range(length - 5)
    )


def test_end_of_long_text_affects_score(model):
    clean_logit, spam_logit = model.logits(
        pa.array([LONG_TEXT + generate_text(0, 999), LONG_TEXT + generate_spam(0, 999)])
    )
    assert clean_logit > spam_logit > 0


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = score_quality(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert [(row.doc_id, row.text, row["a.b"]) for row in scored_rows] == [
        (*row, "extra") for row in EDGE_CASE_ROWS
    ]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert scored_rows[0].score == pytest.approx(scored_rows[1].score)
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_trains_only_on_valid_labels(spark, fitted_on):
    labels_df = make_labels_df(
        spark,
        [
            (1, 0),
            (5, None),
            (4, 7),
            (None, 1),
            (8, 1),
            (8, 1),
            (8, 0),
            (404, 1),
            (7, 1),
        ],
    )
    fit_quality_model(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        labels_df,
        max_bytes=10_000,
        steps=1,
    )
    assert sorted(fitted_on) == [
        ("", 0),
        (generate_text("twice", 80), 0),
        (generate_text("twice", 80), 1),
    ]


@pytest.mark.parametrize(
    ("bounds", "count"), [({"max_examples": 7}, 7), ({"max_bytes": 35}, 3)]
)
def test_training_sample_respects_size_limits(spark, fitted_on, bounds, count):
    documents_df = make_documents_df(spark, [(i, f"{i:010}") for i in range(100)])
    fit_quality_model(
        documents_df,
        make_labels_df(spark, [(i, 1) for i in range(100)]),
        steps=1,
        **bounds,
    )
    assert len(fitted_on) == count


def test_max_examples_holds_with_duplicate_doc_ids(spark, fitted_on):
    documents_df = make_documents_df(spark, [(1, f"{i:010}") for i in range(100)])
    fit_quality_model(
        documents_df, make_labels_df(spark, [(1, 1)]), max_examples=7, steps=1
    )
    assert len(fitted_on) == 7


def test_scores_default_to_half_without_labels(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert {
        row.score
        for row in score_quality(
            documents_df, fit_quality_model(documents_df, make_labels_df(spark, []))
        ).collect()
    } == {0.5}
