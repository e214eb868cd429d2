"""Vectorised byte-level BPE encoding and decoding.

The distinct words of a batch are stored in one flat symbol array. Each round merges the lowest-ranked
pair in every word, looking up ranks by binary search over the sorted pair keys. Finished words are
removed from the array, and ranks are recomputed only for pairs adjacent to a merge.

A word needs one round per merge rank, which can mean thousands for text without spaces. Words are therefore
pre-split into segments between any two bytes that no merge rule joins. This does not change the result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from tickloom.llm.arrays import (
    to_binary_array,
    apply_in_chunks,
    rebatch_by_size,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    slice_by_size,
)
from tickloom.llm.characters import SPACE, CodePointBatch, character_classes
from tickloom.llm.steps import share, sanitize_text

# English contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Bytes that map to their own code point in a byte-level vocabulary. The rest are remapped starting at U+0100.
_VISIBLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))
_NO_MERGE = np.iinfo(np.int32).max
_DECODE_BATCH_SIZE = 2**20


class BpeCodec:
    """Encodes and decodes with a byte-level BPE tokenizer in the JSON format of the tokenizers library.

    Rows are processed independently, so duplicates, extra columns and empty DataFrames need no special handling.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        self._model = share(spark, ByteBpe(config, character_classes()))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs (empty for null). Special tokens are recognised but never added."""
        model = self._model

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(model.value.encode, texts)

        # Mark the UDF nondeterministic so the optimiser doesn't re-evaluate it for each reference to the IDs.
        return encode.asNondeterministic()(sanitize_text(text))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode IDs to text, keeping special tokens. Null and unknown IDs are skipped; bad UTF-8 becomes U+FFFD."""
        model = self._model

        @arrow_udf("string")
        def decode(token_ids: pa.Array) -> pa.Array:
            chunk_slices = slice_by_size(
                pc.list_value_length(token_ids).fill_null(0).to_numpy(),
                _DECODE_BATCH_SIZE,
            )
            return pa.concat_arrays(
                [
                    model.value.decode(token_ids[chunk_slice])
                    for chunk_slice in chunk_slices
                ]
            )

        return decode(token_ids)

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``decoded`` columns by encoding and decoding ``text``. Null text becomes empty.

        Uses one Python worker per task, whereas chaining :meth:`encode` and :meth:`decode` uses two.
        Existing columns with either output name are replaced.
        """
        model = self._model
        added_schema = StructType.fromDDL("token_ids array<int>, decoded string")
        input_df = docs_df.drop(*added_schema.names).withColumn("text", sanitize_text())
        renamed_df = input_df.toDF(
            *(
                "text" if name == "text" else f"_{i}"
                for i, name in enumerate(input_df.columns)
            )
        )

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_size(batches, "text"):
                token_ids = model.value.encode(chunk["text"])
                yield chunk.append_column("token_ids", token_ids).append_column(
                    "decoded", model.value.decode(token_ids)
                )

        result_df = renamed_df.mapInArrow(
            encode_and_decode, StructType([*renamed_df.schema, *added_schema])
        )
        return result_df.toDF(*input_df.columns, *added_schema.names)


class ByteBpe:
    """Holds a tokenizer's lookup tables and encodes or decodes Arrow batches within a task."""

    def __init__(self, config: dict, class_table: np.ndarray) -> None:
        _validate_byte_level_tokenizer(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        merges = np.array(
            [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs],
            np.int32,
        )
        left, right, self._merged_ids = merges.reshape(-1, 3).T
        keys = _pair_keys(left, right)
        order = np.argsort(keys, kind="stable")
        self._sorted_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._key_ranks = np.append(order, _NO_MERGE).astype(np.int32)

        code_point_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._may_join = np.zeros((256, 256), bool)
        for a, b in pairs:
            self._may_join[
                code_point_to_byte[ord(a[-1])], code_point_to_byte[ord(b[0])]
            ] = True

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._special_words = pa.array(
            [content.encode() for content in special_tokens], pa.binary()
        )
        self._special_ids = np.array(list(special_tokens.values()), np.int32)

        id_to_bytes = {
            token_id: content.encode() for content, token_id in special_tokens.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(code_point_to_byte).encode(
                    "latin-1"
                )
        # The last entry is an empty sentinel used for out-of-vocabulary IDs.
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        self._classes = class_table

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        batch = CodePointBatch(texts)
        words = batch.split(self._word_starts(batch))
        symbols, word_offsets, segment_offsets = self._symbols(words.distinct)
        token_ids, offsets = self._merge(symbols, np.diff(segment_offsets))
        offsets = offsets[np.searchsorted(segment_offsets, word_offsets)]
        lengths = np.diff(offsets)[words.codes]
        return to_list_array(
            token_ids[concat_ranges(offsets[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        data, offsets = flatten_bytes(
            self._spellings.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
                )
            )
        )
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(token_ids).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _word_starts(self, batch: CodePointBatch) -> np.ndarray:
        """Return a mask of word starts, splitting on character class changes but keeping one leading space per word."""
        code_points = batch.points
        char_classes = self._classes[batch.points]
        text_spans = pairwise(batch.offsets.tolist())
        special_spans = [
            match.span()
            for span in text_spans
            for match in self._special.finditer(batch.joined, *span)
        ]
        boundaries = np.union1d(batch.offsets, np.array(special_spans, np.int64))
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[boundaries] = True

        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:-1]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        search_ends = boundaries[np.searchsorted(boundaries, apostrophes, "right")]
        contractions = (
            _CONTRACTION.match(batch.joined, *span)
            for span in zip(apostrophes.tolist(), search_ends.tolist())
        )
        for start, end in [
            *(match.span() for match in contractions if match),
            *special_spans,
        ]:
            is_start[start + 1 : end] = False
            is_start[end] = True
        return is_start[:-1]

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the initial symbols (one per byte or special token), word offsets and segment offsets."""
        data, offsets = flatten_bytes(words)
        special_indices = (
            pc.index_in(words, self._special_words).fill_null(-1).to_numpy()
        )
        symbols = self._byte_ids[data]
        is_special = special_indices >= 0
        symbols[offsets[:-1][is_special]] = self._special_ids[
            special_indices[is_special]
        ]
        lengths = np.where(is_special, 1, np.diff(offsets))
        symbol_indices = concat_ranges(offsets[:-1], lengths)
        word_offsets = lengths_to_offsets(lengths)
        is_boundary = np.append(
            ~self._may_join[data[symbol_indices - 1], data[symbol_indices]], True
        )
        is_boundary[word_offsets] = True
        return symbols[symbol_indices], word_offsets, np.flatnonzero(is_boundary)

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run merge rounds until no word has a mergeable pair. Return the token IDs and per-word offsets."""
        initial_offsets = lengths_to_offsets(lengths)
        output_ids = symbols.copy()
        output_lengths = lengths.copy()
        active_words = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active_words):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_done = min_ranks == _NO_MERGE
            is_active = np.repeat(~is_done, lengths)
            output_ids[
                concat_ranges(initial_offsets[active_words[is_done]], lengths[is_done])
            ] = symbols[~is_active]
            output_lengths[active_words[is_done]] = lengths[is_done]

            merge_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & is_active)
            )
            symbols[merge_starts] = self._merged_ids[ranks[merge_starts]]
            ranks[merge_starts] = -1
            is_active[merge_starts + 1] = False
            lengths = lengths - np.bincount(
                offsets_to_parent_indices(offsets)[merge_starts], minlength=len(lengths)
            )
            symbols = symbols[is_active]
            ranks = ranks[is_active]
            lengths = lengths[~is_done]
            active_words = active_words[~is_done]

            merged_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate([merged_indices - 1, merged_indices])
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols.take(stale_indices + 1, mode="wrap")
            )
        return output_ids[
            concat_ranges(initial_offsets[:-1], output_lengths)
        ], lengths_to_offsets(output_lengths)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._sorted_keys, keys)
        return np.where(
            self._sorted_keys[indices] == keys, self._key_ranks[indices], _NO_MERGE
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs in a run of identical symbols by keeping every other position, from the left."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) & 1 == 0]


def _byte_alphabet() -> list[str]:
    unused_code_points = count(0x100)
    return [
        chr(
            byte
            if any(byte in span for span in _VISIBLE_BYTES)
            else next(unused_code_points)
        )
        for byte in range(0x100)
    ]


def _validate_byte_level_tokenizer(config: dict) -> None:
    """Raise ``ValueError`` for options that would make the output differ from the tokenizers library."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
