"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and non-toxic documents.

A document's evidence is its per-word log-likelihood ratio, which Platt scaling calibrates to a probability.
Each model backs off from bigram counts to continuation counts, and then to a distribution shared by both
classes, so a term unseen in one class still has a small nonzero probability there.

Most words are equally likely in both classes, and their sampling noise would outweigh the few informative
ones. The models therefore operate on *symbols*. Each discriminative word has its own symbol, rarer words back
off to their longest discriminative stem, and all others map to a single out-of-vocabulary (OOV) symbol, within
which both classes are assumed to have the same word distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    ln,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.arrays import (
    apply_in_chunks,
    rebatch_by_size,
    offsets_to_parent_indices,
)
from tickloom.llm.characters import alphanumeric_words, character_classes
from tickloom.llm.steps import MaterializedTable, share, sanitize_text

_DISCOUNT = 0.75
_STEM_LENGTHS = (3, 4, 5, 6)
_STEM_WILDCARD = "*"
_OOV_SYMBOL = 0
# A discriminative term is at least this many times as frequent in one class as in the other.
_MIN_FREQUENCY_RATIO = 8
_NEWTON_STEPS = 100


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 20_000,
    max_symbols: int = 2_000,
) -> ToxicityModel:
    """Train a model on the full ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_rows_per_class`` labelled documents are sampled per class, by id hash. This limit and
    ``max_symbols`` bound all broadcast and collected data. Null ids and labels are ignored, ids are deduplicated,
    and conflicting labels resolve to toxic. If there are no discriminative terms, for example when a class is
    missing, every text scores the smoothed fraction of toxic labels.
    """
    spark = docs.sparkSession
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = MaterializedTable(doc_labels, toxic=count_if(col("toxic") == 1))
    non_toxic, toxic = (
        labelled.rows.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(non_toxic.union(toxic)), "doc_id"
    )
    sample = MaterializedTable(
        texts.groupBy("doc_id", "toxic").agg(F.max(sanitize_text()).alias("text"))
    )

    vocabulary = _Vocabulary(
        _select_discriminative_terms(sample.rows, max_symbols), character_classes()
    )
    bigram_counts = _count_bigrams(sample.rows, vocabulary)
    shared_backoff = _apply_absolute_discounting(
        (bigram_counts.sum(axis=0) > 0).sum(axis=0), 1 / vocabulary.size
    )
    non_toxic_model, toxic_model = (
        kneser_ney(counts, shared_backoff) for counts in bigram_counts
    )
    model = ToxicityModel(
        vocabulary, np.log(toxic_model / non_toxic_model).astype(np.float32)
    )

    scored = sample.rows.select(
        "doc_id", "toxic", score_toxicity(spark, model)["evidence"].alias("evidence")
    )
    scores = scored.toArrow().sort_by("doc_id").drop_null()
    sample.drop()
    labelled.drop()
    class_sizes = np.array([labelled["rows"] - labelled["toxic"], labelled["toxic"]])
    return replace(
        model,
        curve=_fit_platt_scaling(
            scores["evidence"].to_numpy(), scores["toxic"].to_numpy(), class_sizes
        ),
    )


def score_toxicity(
    spark: SparkSession, model: ToxicityModel, text: Column | str = "text"
) -> Column:
    """Return a struct of the full text's toxicity probability (``score``) and log-likelihood ratio (``evidence``).

    The ratio is averaged per word. A null text, or one without words, has score 0 and null evidence. Rows are
    scored independently, so duplicate rows, extra columns and empty tables need no special handling.
    """
    shared_model = share(spark, model)

    @arrow_udf("score double, evidence double")
    def score(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(shared_model.value.score, texts)

    return score.asNondeterministic()(sanitize_text(text))


class _CalibrationCurve(NamedTuple):
    """Maps evidence to a probability, damping outliers far beyond ``scale``, such as a two-word insult."""

    scale: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def __call__(self, evidence: np.ndarray) -> np.ndarray:
        return _logistic(
            self.slope * np.arcsinh(evidence / self.scale) + self.intercept
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A bigram classifier where ``log_ratios[a, b]`` is ``log P(b | a, toxic) - log P(b | a, non-toxic)``."""

    vocabulary: _Vocabulary
    log_ratios: np.ndarray
    curve: _CalibrationCurve = _CalibrationCurve()

    def score(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts, returning the structs described in :func:`score_toxicity`."""
        previous, symbols, offsets = self.vocabulary.bigrams(texts)
        lengths = np.diff(offsets)
        evidence = np.bincount(
            offsets_to_parent_indices(offsets),
            self.log_ratios[previous, symbols],
            len(texts),
        ) / lengths.clip(min=1)
        scores = np.where(lengths > 0, self.curve(evidence), 0.0)
        return pa.StructArray.from_arrays(
            [scores, pa.array(evidence, mask=lengths == 0)], ["score", "evidence"]
        )


def kneser_ney(bigram_counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Return ``P(column symbol | row symbol)``, backing off to continuation counts and then to ``shared``."""
    return _apply_absolute_discounting(
        bigram_counts,
        _apply_absolute_discounting((bigram_counts > 0).sum(axis=0), shared),
    )


def _apply_absolute_discounting(
    counts: np.ndarray, backoff: np.ndarray | float
) -> np.ndarray:
    """Discount and normalize counts along the last axis, redistributing the discounted mass by ``backoff``."""
    totals = counts.sum(axis=-1, keepdims=True)
    backoff_mass = np.where(
        totals > 0, _DISCOUNT * (counts > 0).sum(axis=-1, keepdims=True), 1
    )
    return ((counts - _DISCOUNT).clip(min=0) + backoff_mass * backoff) / totals.clip(
        min=1
    )


class _Vocabulary:
    """Maps words to symbols. ``terms`` are whole words, or stems followed by a ``*`` wildcard."""

    def __init__(self, terms: list[str], char_classes: np.ndarray) -> None:
        self.expressions = pa.array(terms, pa.string())
        self.size = len(terms) + 1
        self._classes = char_classes

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the previous and current symbol for each word, and the offsets of the texts."""
        words = alphanumeric_words(texts, self._classes)
        stems = (
            pc.utf8_slice_codeunits(words.distinct, 0, length)
            for length in _STEM_LENGTHS
        )
        forms = [
            words.distinct,
            *reversed(
                [
                    pc.binary_join_element_wise(stem, "", _STEM_WILDCARD)
                    for stem in stems
                ]
            ),
        ]
        term_indices = pc.coalesce(
            *(pc.index_in(form, self.expressions) for form in forms)
        )
        symbols = pc.add(term_indices, 1).fill_null(_OOV_SYMBOL).to_numpy()[words.codes]
        return _lag_values(symbols, words.offsets, _OOV_SYMBOL), symbols, words.offsets


def _lag_values(values: np.ndarray, offsets: np.ndarray, fill_value: int) -> np.ndarray:
    shifted = np.insert(values, 0, fill_value)
    shifted[offsets] = fill_value
    return shifted[:-1]


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select words and stems that are significantly more frequent in one class, correcting for multiple testing.

    Frequency is measured by continuation count, the number of distinct preceding words. Duplicate documents
    don't increase it, so neutral words in a heavily duplicated insult are not selected.
    """
    char_classes = share(sample.sparkSession, character_classes())

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text"):
            words = alphanumeric_words(chunk["text"], char_classes.value)
            word_bytes = words.distinct.cast(pa.binary()).to_pylist()
            hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, word_bytes), np.uint32
            ).view(np.int32)
            yield pa.record_batch(
                {
                    "toxic": chunk["toxic"].take(
                        offsets_to_parent_indices(words.offsets)
                    ),
                    "word": words.distinct.take(words.codes),
                    "context": _lag_values(hashes[words.codes], words.offsets, 0),
                }
            )

    continuations = sample.mapInArrow(
        extract_contexts, "toxic int, word string, context int"
    ).distinct()
    toxic = col("in_toxic")
    non_toxic = col("in_ordinary")
    word_counts = continuations.groupBy("word").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - col("toxic")).alias("in_ordinary")
    )
    words = MaterializedTable(
        word_counts, toxic=F.sum(toxic), ordinary=F.sum(non_toxic)
    )
    if not (words["toxic"] and words["ordinary"]):
        return []

    toxic_fraction = words["toxic"] / (words["toxic"] + words["ordinary"])
    stems = [
        concat(left("word", lit(length)), lit(_STEM_WILDCARD))
        for length in _STEM_LENGTHS
    ]
    valid_stems = [
        when(F.length("word") >= length, stem)
        for length, stem in zip(_STEM_LENGTHS, stems)
    ]
    term_counts = (
        words.rows.withColumn(
            "expression", explode(array_compact(array("word", *valid_stems)))
        )
        .groupBy("expression")
        .agg(F.sum(toxic).alias("in_toxic"), F.sum(non_toxic).alias("in_ordinary"))
    )
    llr = sum(
        observed * zeroifnull(ln(observed / ((toxic + non_toxic) * expected_fraction)))
        for observed, expected_fraction in (
            (toxic, toxic_fraction),
            (non_toxic, 1 - toxic_fraction),
        )
    )
    log_freq_ratio = ln(
        (toxic / toxic_fraction + 1) / (non_toxic / (1 - toxic_fraction) + 1)
    )
    candidates = term_counts.filter(
        (llr > math.log(words["rows"]))
        & (F.abs(log_freq_ratio) > math.log(_MIN_FREQUENCY_RATIO))
    )
    top_terms = (
        candidates.orderBy(llr.desc(), "expression")
        .limit(max_terms)
        .select("expression")
        .collect()
    )
    words.drop()
    return sorted(row.expression for row in top_terms)


def _count_bigrams(sample: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Return bigram counts indexed by class, previous symbol and current symbol."""
    shape = (2, vocabulary.size, vocabulary.size)
    shared_vocabulary = share(sample.sparkSession, vocabulary)

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text"):
            previous, symbols, offsets = shared_vocabulary.value.bigrams(chunk["text"])
            labels = chunk["toxic"].to_numpy()[offsets_to_parent_indices(offsets)]
            cells, counts = np.unique(
                np.ravel_multi_index((labels, previous, symbols), shape),
                return_counts=True,
            )
            yield pa.record_batch({"cell": cells, "count": counts})

    partial_counts = sample.select("toxic", "text").mapInArrow(
        count_per_chunk, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    bigram_counts = np.zeros(shape)
    bigram_counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return bigram_counts


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> _CalibrationCurve:
    """Fit a logistic curve to smoothed labels, reweighting each class to its size before sampling."""
    if not len(evidence):
        return _CalibrationCurve()
    scale = float(np.median(np.abs(evidence))) or 1.0
    sample_sizes = np.bincount(labels, minlength=2)
    weights = (class_sizes / sample_sizes.clip(min=1))[labels]
    targets = np.where(
        labels, (class_sizes[1] + 1) / (class_sizes[1] + 2), 1 / (class_sizes[0] + 2)
    )
    features, params = np.column_stack(
        [np.arcsinh(evidence / scale), np.ones(len(evidence))]
    ), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(_NEWTON_STEPS):
        predicted = _logistic(features @ params)
        hessian = features.T @ (
            features * (weights * predicted * (1 - predicted))[:, None]
        )
        step = np.linalg.pinv(hessian) @ features.T @ (weights * (targets - predicted))
        next_params = min(
            (params + step / 4**exponent for exponent in range(6)), key=loss
        )
        if loss(next_params) >= loss(params):
            break
        params = next_params
    return _CalibrationCurve(scale, *params.tolist())


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
