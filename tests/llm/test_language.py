from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df
from tickloom.llm.language import identify_language, train_language_model

TRAINING_ROWS = [
    ("en", "The weather is nice, and the children play outside."),
    ("en", "The weather is nice, and the children play outside."),
    ("de", "Das Wetter ist schön, und die Kinder spielen draußen."),
    ("ru", "Погода хорошая, и дети играют на улице."),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "words without a label"),
        ("fr", None),
        ("fr", "12 34"),
        ("en", ""),
    ]
    return train_language_model(
        create_docs_df(spark, TRAINING_ROWS + invalid_rows, "lang string, text string"),
        feature_bits=20,
    )


def ngrams(text):
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return Counter(
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    )


@pytest.mark.parametrize("text", ["the child", "DIE Kinder!", "дети", "is ist", "n"])
def test_scores_match_reference_naive_bayes(model, text):
    counts = {
        lang: sum(
            (ngrams(doc) for label, doc in TRAINING_ROWS if label == lang), Counter()
        )
        for lang, _ in TRAINING_ROWS
    }
    vocab, odds = sum(counts.values(), Counter()), {}
    for lang, freqs in counts.items():
        smoothed_total = freqs.total() + 0.1 * 2**20
        log_probs = [
            n * math.log((freqs[gram] + 0.1) / smoothed_total)
            for gram, n in ngrams(text).items()
            if gram in vocab
        ]
        odds[lang] = math.exp(
            (
                math.log([label for label, _ in TRAINING_ROWS].count(lang))
                + sum(log_probs)
            )
            / 4
        )
    best_lang = max(odds, key=odds.get)
    prediction = model.predict(pa.array(["a neighbour", "", text, "ein Nachbar"]))[
        2
    ].as_py()
    assert prediction == {
        "lang": best_lang,
        "score": pytest.approx(odds[best_lang] / sum(odds.values()), rel=1e-4),
    }


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "12 ½ -- 🙂"]
    predictions = (
        create_docs_df(spark, ((None, text) for text in texts))
        .select(identify_language(spark, model))
        .collect()
    )
    assert model.languages == ["de", "en", "ru"]
    for text, ((lang, score),) in zip(texts, predictions, strict=True):
        has_letters = any(map(str.isalpha, text or ""))
        assert (
            lang in model.languages and 0 < score <= 1
            if has_letters
            else (lang, score) == ("und", 0)
        )


def test_model_without_training_rows_predicts_undetermined(spark):
    model = train_language_model(
        create_docs_df(spark, [(None, "words")], "lang string, text string")
    )
    assert model.predict(pa.array(["words"])).to_pylist() == [
        {"lang": "und", "score": 0}
    ]
