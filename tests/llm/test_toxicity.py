"""The toxic terms in these tests are synthetic: nonsense words that appear only in toxic documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, prose
from tickloom.llm.toxicity import kneser_ney, score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    return f"{prose(seed, 30)} blorg {prose(seed + 5_000, 30)} Grunk{seed}! {prose(seed + 6_000, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_toxic_text(seed) if seed % 5 == 0 else prose(seed, 70))
        for seed in range(400)
    ]
    rows += [(1_000 + 5 * i, f"harmless {make_toxic_text(0)}") for i in range(150)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    edge_rows = [(None, "blorg"), (-1, None), *rows[:9]]
    edge_labels = [(None, 1), (-1, 1), (1, None), (0, 0), (-7, 1)]
    return train_toxicity_model(
        create_docs_df(spark, rows + edge_rows),
        create_docs_df(spark, labels + edge_labels, LABELS_SCHEMA),
        300,
    )


def scores(model, texts):
    return model.score(pa.array(texts)).field("score").to_numpy()


def test_classifies_unseen_documents(model):
    assert (
        scores(model, [make_toxic_text(seed) for seed in range(500, 550)]).min() > 0.9
    )
    assert (
        scores(model, [prose(seed, 1 + seed % 90) for seed in range(500, 700)]).max()
        < 0.1
    )


def test_unseen_word_is_scored_by_stem(model):
    assert scores(model, [f"{prose(900, 20)} grunkiest"])[0] > 0.9


def test_duplicate_toxic_documents_do_not_bias_benign_words(model):
    assert scores(model, [f"harmless {prose(0, 30)}"])[0] < 0.1


def test_evidence_does_not_grow_with_length(model):
    single, repeated = (
        model.score(pa.array([make_toxic_text(1), f"{make_toxic_text(1)} " * 1_000]))
        .field("evidence")
        .to_pylist()
    )
    assert repeated == pytest.approx(single)


def test_edge_case_texts_are_not_toxic(spark, model):
    scored = (
        create_docs_df(spark, ((None, text) for text in EDGE_CASE_TEXTS * 2))
        .select(score_toxicity(spark, model))
        .collect()
    )
    assert [row[0] for row in scored[:3]] == [(0.0, None)] * 3
    assert all(0 <= row[0].score < 0.1 for row in scored)


def test_single_class_model_returns_smoothed_prior(spark):
    docs = create_docs_df(spark, [(1, "some words"), (2, "more")])
    labels = create_docs_df(spark, [(1, 0), (2, 0)], LABELS_SCHEMA)
    assert scores(
        train_toxicity_model(docs, labels), ["some", "other"]
    ) == pytest.approx(1 / 4)


def test_kneser_ney_matches_hand_computed_values():
    probabilities = kneser_ney(
        np.array([[3, 1, 0], [2, 0, 0], [0, 0, 0]]), shared=np.array([0.5, 0.3, 0.2])
    )
    continuation_probs = np.array([1.25, 0.25, 0]) / 3 + 0.5 * np.array([0.5, 0.3, 0.2])
    assert probabilities[2] == pytest.approx(continuation_probs)
    assert probabilities[0] == pytest.approx(
        np.array([2.25, 0.25, 0]) / 4 + 1.5 / 4 * continuation_probs
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)
