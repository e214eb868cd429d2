"""Language identification by multinomial naive Bayes over hashed character n-grams.

Text is lowercased, and each run of non-letters is collapsed to one space. N-grams of one to four characters
are hashed into a fixed number of features, so the model's size doesn't depend on the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tickloom.llm.arrays import apply_in_chunks, rebatch_by_size
from tickloom.llm.characters import LETTER, CodePointBatch, character_classes
from tickloom.llm.steps import share, sanitize_text

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_CHUNK_BYTES = 2**19
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Maximum number of log-probabilities, which bounds the data collected to the driver and broadcast.
_MAX_WEIGHTS = 2**25


def train_language_model(
    docs: DataFrame, feature_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. With no
    usable rows, the model predicts every text as undetermined.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    max_languages = _MAX_WEIGHTS >> feature_bits
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"More than {max_languages} languages need fewer feature_bits")
    hasher = _NgramHasher(feature_bits, character_classes())
    broadcast_hasher = share(docs.sparkSession, hasher)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(int)
        for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            for language in chunk["lang"].unique().to_pylist():
                counts_by_language[language] += broadcast_hasher.value.count(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
        for language, counts in counts_by_language.items():
            features = np.flatnonzero(counts)
            language_ids = np.full(len(features), languages.index(language))
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "feature": features,
                    "count": counts[features],
                }
            )

    partial_counts = labelled.mapInArrow(
        count_ngrams, "language long, feature long, count long"
    )
    total_counts = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    count_matrix = np.zeros((len(languages), hasher.features + 1))
    count_matrix[
        total_counts["language"].to_numpy(), total_counts["feature"].to_numpy()
    ] = total_counts["count"].to_numpy()

    has_training_data = count_matrix[:, -1] > 0
    counts = count_matrix[has_training_data, :-1]
    doc_counts = count_matrix[has_training_data, -1]
    weights = np.log(
        (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    )
    # N-grams unseen in every language carry no signal, and would otherwise favour the language with the least data.
    weights[:, ~counts.any(axis=0)] = 0
    return LanguageModel(
        [
            language
            for language, has_data in zip(languages, has_training_data)
            if has_data
        ],
        np.log(doc_counts / doc_counts.sum()),
        np.pad(weights, ((0, 0), (0, 1))).astype(np.float32),
        hasher,
    )


def identify_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct with the most likely ``lang`` of the full text and its ``score`` from 0 to 1.

    A null text, or one without letters, is ``und`` with score 0. Ties go to the first language in code point
    order. Rows are scored independently, so duplicates, extra columns and empty input need no special handling.
    """
    broadcast_model = share(spark, model)

    @arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(broadcast_model.value.predict, texts, _CHUNK_BYTES)

    return identify.asNondeterministic()(sanitize_text(text))


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: ``log_priors`` by language, and a language-by-feature ``log_probabilities`` matrix."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: _NgramHasher

    def predict(self, texts: pa.Array) -> pa.Array:
        """Multiply the batch's sparse n-gram count matrix by the log-probabilities and pick each text's top language."""
        features, offsets = self.ngrams.of(texts)
        log_joint = np.tile(self.log_priors[:, None], len(texts))
        for language_log_joint, weights in zip(log_joint, self.log_probabilities):
            language_log_joint += np.add.reduceat(
                weights.take(features).sum(axis=0), offsets[:-1], dtype=np.float64
            )
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.diff(offsets) > 1
            log_joint = log_joint[:, has_letters]
            predictions[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            # Each character is counted once per n-gram length, so divide by the number of lengths before the softmax.
            scores[has_letters] = 1 / np.exp(
                (log_joint - log_joint.max(axis=0)) / _MAX_NGRAM_LENGTH
            ).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)], ["lang", "score"]
        )


class _NgramHasher:
    """Hashes n-grams to feature indices. N-grams that run past the end of a text map to a trailing padding feature."""

    def __init__(self, feature_bits: int, char_classes: np.ndarray) -> None:
        self.features = 2**feature_bits
        self._shift = 32 - feature_bits
        self._is_letter = char_classes == LETTER

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index for each n-gram length and character position, and the text offsets."""
        characters = CodePointBatch(
            pc.utf8_lower(
                pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
            )
        )
        is_letter = self._is_letter.take(characters.points)
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[characters.offsets[:-1]] = True
        char_indices = np.flatnonzero(keep_mask)
        code_points = np.pad(
            np.where(is_letter, characters.points, np.uint32(ord(" ")))[char_indices],
            (0, _MAX_NGRAM_LENGTH),
        )
        offsets = np.searchsorted(char_indices, characters.offsets)

        features = np.empty((_MAX_NGRAM_LENGTH, len(char_indices)), np.intp)
        hashes = np.zeros(len(char_indices), np.uint32)
        for lookahead, row in enumerate(features):
            hashes = (
                hashes
                ^ hashes >> 15
                ^ code_points[lookahead : lookahead + len(char_indices)]
            ) * _HASH_FACTOR
            row[:] = hashes >> self._shift
            for from_end in range(1, lookahead + 1):
                row[np.maximum(offsets[1:] - from_end, 0)] = self.features
        return features, offsets

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count features across texts that contain letters. The last element holds the number of such texts."""
        features, offsets = self.of(texts)
        has_letters = np.diff(offsets) > 1
        features[:, offsets[:-1][~has_letters]] = self.features
        counts = np.bincount(features.reshape(-1), minlength=self.features + 1)
        counts[-1] = has_letters.sum()
        return counts
