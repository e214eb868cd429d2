"""Unicode character classification and helpers for splitting text batches into code points or words."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from tickloom.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)

_CODE_POINTS = 0x110000
_SURROGATES = range(0xD800, 0xE000)


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class, using the tokenizers library's Unicode version."""
    all_chars = "".join(
        chr(code_point)
        for code_point in range(_CODE_POINTS)
        if code_point not in _SURROGATES
    )
    class_table = np.full(_CODE_POINTS, OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        class_table[
            _to_code_points(
                normalizers.Replace(Regex(negated_pattern), "").normalize_str(all_chars)
            )
        ] = char_class
    return class_table


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a text batch: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class CodePointBatch:
    """A text batch stored as a concatenated string (``joined``), its code ``points`` and per-text ``offsets``."""

    def __init__(self, texts: pa.Array) -> None:
        self._bytes, byte_offsets = flatten_bytes(texts)
        self._byte_of = np.append(
            np.flatnonzero(self._bytes & 0xC0 != 0x80), len(self._bytes)
        )
        self.joined = str(self._bytes, "utf-8")
        self.points = _to_code_points(self.joined)
        self.offsets = np.searchsorted(self._byte_of, byte_offsets)

    def split(
        self, is_start: np.ndarray, keep_mask: np.ndarray | None = None
    ) -> EncodedWords:
        """Split into UTF-8 tokens at the positions set in ``is_start``, which must include the start of each text.

        If ``keep_mask`` is given, return only the tokens whose first character is set in it.
        """
        starts = np.flatnonzero(is_start)
        tokens = to_binary_array(
            self._bytes, self._byte_of[np.append(starts, len(self.points))]
        )
        if keep_mask is not None:
            tokens = tokens.filter(keep_mask[starts])
            starts = starts[keep_mask[starts]]
        return _dictionary_encode(tokens, np.searchsorted(starts, self.offsets))


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    return _dictionary_encode(
        tokens.filter(is_word),
        offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
    )


def alphanumeric_words(texts: pa.Array, class_table: np.ndarray) -> EncodedWords:
    """Extract runs of letters and digits as lowercase words."""
    batch = CodePointBatch(pc.utf8_lower(texts))
    char_classes = class_table[batch.points]
    is_alphanumeric = (char_classes == LETTER) | (char_classes == NUMBER)
    is_start = np.diff(is_alphanumeric, prepend=False, append=False)
    is_start[batch.offsets] = True
    words = batch.split(is_start[:-1], is_alphanumeric)
    return words._replace(distinct=words.distinct.cast(pa.string()))
