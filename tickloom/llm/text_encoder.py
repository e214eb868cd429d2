"""Batch encoders built on the ``tokenizers`` library that encode whole texts or individual words.

Neither encoder adds special tokens, truncates or pads. Invalid UTF-8 sequences are decoded as U+FFFD.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)

_CHUNK_BYTES = 2**18
_SLOT_BITS = 22
_MAX_CACHED_IDS = 2**24
_CACHE_SLOT_DTYPE = np.dtype(
    [("head", "<u8"), ("tail", "<u8"), ("first", "<i4"), ("count", "<i4")]
)
_MAX_CACHED_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# These letters never affect adjacent characters under Unicode normalization or case conversion.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class TextEncoder:
    """Encodes each text as a whole and appends ``end_id``. Every token id fits in ``bits`` bits."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.bits = max(end_id, *self._tokenizer.get_vocab().values(), 1).bit_length()
        self._end_id, self._id_type = end_id, np.min_scalar_type(2**self.bits - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        chunk_slices = slice_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)
        encoded = [
            self._encode_chunk(texts[chunk_slice].cast(pa.binary()).to_pylist())
            for chunk_slice in chunk_slices
        ]
        terminated_ids = [
            np.insert(ids, offsets[1:], self._end_id) for ids, offsets in encoded
        ]
        return np.concatenate(terminated_ids), np.concatenate(
            [np.diff(offsets) + 1 for _, offsets in encoded]
        )

    def _encode_chunk(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.fromiter(chain.from_iterable(ids), self._id_type), lengths_to_offsets(
            list(map(len, ids))
        )


class WordEncoder(TextEncoder):
    """A much faster :class:`TextEncoder` for tokenizers that drop whitespace and split by character class.

    Token ids of recent words are held in a fixed-size cache for the lifetime of the worker. On a cache miss, a
    word of plain letters goes directly to the tokenizer's model. The normalizer and pre-tokenizer are probed
    once, at construction, to determine how they handle each letter, leading capitals and trailing punctuation.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        super().__init__(tokenizer_json, end_id)
        if self._pieces(f" a \t{string.ascii_lowercase}\n") != [
            "a",
            string.ascii_lowercase,
        ]:
            raise ValueError(
                "This tokenizer doesn't just drop the white space between plain words"
            )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            token.split() != [token] or any(map(str.isalpha, token[0] + token[-2:]))
            for token in added_tokens
        ):
            raise ValueError(
                "This tokenizer has added tokens that run across words or look like them"
            )
        self._spellings = {
            ord(letter): normalized
            for letter in _LATIN_LETTERS
            for normalized in self._pieces(letter)
            if self._pieces(f"a{letter}{letter}a") == [f"a{normalized}{normalized}a"]
        }
        self._plain_word = f"^[a{''.join(map(chr, self._spellings))}]+$"
        self._ends_a_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in (
            chr(code_point).encode() for code_point in self._spellings
        ):
            self._ends_a_letter[lead_bytes or slice(None), last_byte] = True
        self._is_mark = _byte_lookup_table(
            char
            for char in string.punctuation
            if self._pieces(f"a{char}") == ["a", char]
        )
        self._folds = _byte_lookup_table(
            char
            for char in string.ascii_uppercase
            if self._pieces(char) == self._pieces(char.lower())
        )
        self._slots = None
        self._ids = None
        self._used = _MAX_CACHED_IDS

    def _encode_chunk(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= _MAX_CACHED_IDS:
            self._slots, self._ids, self._used = (
                np.zeros(2**_SLOT_BITS, _CACHE_SLOT_DTYPE),
                np.zeros(0, self._id_type),
                0,
            )
        data = np.frombuffer(
            bytearray(b" ").join([b"", *texts, b" " * _MAX_CACHED_WORD_BYTES]), np.uint8
        )
        starts, lengths = self._words(data)

        # The cache key is the word's bytes XORed with spaces, so zero padding represents spaces, which no word contains.
        uint64_view = np.ndarray(
            len(data) - 7, "<u8", data ^ np.uint8(ord(" ")), strides=(1,)
        )
        heads = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        tails = uint64_view[starts + 8] & _LOW_BYTE_MASKS.take(lengths - 8, mode="clip")
        slot_indices = (
            ((heads ^ heads >> 29) + tails * _HASH_FACTOR) * _HASH_FACTOR
            >> 64 - _SLOT_BITS
        ).view(np.int64)
        entries = self._slots.take(slot_indices)
        is_cacheable = lengths <= _MAX_CACHED_WORD_BYTES
        misses = np.flatnonzero(
            (entries["head"] != heads) | (entries["tail"] != tails) | ~is_cacheable
        )

        words = to_binary_array(
            data[concat_ranges(starts[misses], lengths[misses])],
            lengths_to_offsets(lengths[misses]),
        ).dictionary_encode()
        id_starts, counts = (
            column[words.indices.to_numpy()] for column in self._learn(words.dictionary)
        )
        entries[misses] = np.rec.fromarrays(
            [heads[misses], tails[misses], id_starts, counts], _CACHE_SLOT_DTYPE
        )
        self._slots[slot_indices[misses[is_cacheable[misses]]]] = entries[
            misses[is_cacheable[misses]]
        ]

        word_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return (
            self._ids.take(concat_ranges(entries["first"], entries["count"])),
            lengths_to_offsets(entries["count"])[word_offsets],
        )

    def _words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word starts and lengths, splitting off trailing punctuation and lowercasing leading capitals in place."""
        is_whitespace = (data == ord(" ")) | (
            data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        starts, ends = (
            (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1)
            .reshape(-1, 2)
            .T
        )
        capitals = starts[self._folds.take(data[starts])]
        data[capitals[data[capitals + 1] < 0x80]] |= 0x20
        punctuated = np.flatnonzero(self._is_mark.take(data[ends - 1]))
        punctuated = punctuated[
            self._ends_a_letter[data[ends[punctuated] - 3], data[ends[punctuated] - 2]]
        ]
        starts = np.insert(starts, punctuated + 1, ends[punctuated] - 1)
        ends = np.insert(ends, punctuated, ends[punctuated] - 1)
        return starts, ends - starts

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize distinct words and append their ids to the cache. Return each word's offset and token count."""
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), self._plain_word
        ).to_numpy(zero_copy_only=False)
        translation_table = self._spellings
        tokenize = self._tokenizer.model.tokenize
        plain_words = (
            words.filter(is_plain)
            .view(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, ends, get_id = [], [0], attrgetter("id")
        for word in plain_words:
            ids += map(
                get_id,
                tokenize(
                    word
                    if word.isascii() and word.islower()
                    else word.translate(translation_table)
                ),
            )
            ends.append(len(ids))
        fallback_ids, fallback_offsets = super()._encode_chunk(
            words.filter(~is_plain).to_pylist()
        )

        offsets = self._used + np.append(ends, len(ids) + fallback_offsets[1:])
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1]))
        self._ids[self._used : offsets[-1]] = np.append(
            np.array(ids, self._id_type), fallback_ids
        )
        self._used = offsets[-1]
        word_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return offsets[word_indices], np.diff(offsets)[word_indices]

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the strings passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _byte_lookup_table(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))
