"""Shingle sets and prefix signatures. Any two similar sets share at least one signature.

Shingles are the *tokens* of a set, ordered by ascending corpus frequency. A rare token is a signature by
itself. A frequent token would generate too many candidate pairs, so its frequency class is indexed by
combinations of two or three tokens, and the prefix is extended to compensate (Wang et al., "Local
Similarity Search for Unstructured Text", 2016). Tokens combine only within a hash *bucket* of their class.
Larger sets have more buckets, so the number of signatures stays proportional to a set's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tickloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    group_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
)
from tickloom.llm.characters import split_on_whitespace

# Document frequency cutoffs: tokens above the first are indexed in pairs, and above the second in triples.
CLASS_LIMITS = (16, 512)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct ``words``-word shingles as a flat array with offsets.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words is a single shingle.
    """
    data, text_offsets = flatten_bytes(texts)
    is_uppercase = data - np.uint8(ord("A")) <= ord("Z") - ord("A")
    tokenized = split_on_whitespace(
        to_binary_array(data | is_uppercase.view(np.uint8) << 5, text_offsets).view(
            pa.string()
        )
    )
    vocabulary = tokenized.distinct.view(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.diff(tokenized.offsets)
    # Zero-pad each text by one shingle length so that no shingle crosses into the next text.
    padded_offsets = lengths_to_offsets(lengths + words)
    padded_hashes = np.zeros(padded_offsets[-1] + words, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes[
        tokenized.codes
    ]
    hashes = padded_hashes[: padded_offsets[-1]]
    for shift in range(1, words):
        hashes = splitmix64(hashes) + padded_hashes[shift : shift + padded_offsets[-1]]

    counts = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    shingles = hashes[concat_ranges(padded_offsets[:-1], counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = group_offsets(offsets_to_parent_indices(offsets), shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    set_size: int,
    threshold: Fraction,
    class_limits: tuple[int, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the signatures of a set of ``set_size`` tokens, given those ``tokens`` that also occur in other sets.

    Also return each signature's *reach*: the maximum size of a set that can match this one, if that
    signature is the first the two share.
    """
    order = np.lexsort((tokens, frequencies))
    tokens = tokens[order].view(np.uint64)
    arities = 1 + np.searchsorted(class_limits, frequencies[order])
    min_overlap = math.ceil(threshold * set_size)
    signatures, max_overlaps = [], []
    # Two sets match at the size level of the smaller one, so also emit signatures for the levels of smaller matches.
    for level in range(min_overlap.bit_length(), set_size.bit_length() + 1):
        # A bucket's first tokens complete no combination, so with too many buckets no prefix would be long enough.
        n_buckets = math.floor(
            threshold * 2 ** (level - 1) / (1 + math.comb(len(class_limits) + 1, 2))
        )
        effective_arities = arities if n_buckets else np.ones_like(arities)
        for hashes, miss_counts in _combinations(
            tokens, effective_arities, max(n_buckets, 1), len(tokens) - min_overlap
        ):
            signatures.append(splitmix64(hashes) + np.uint64(level))
            max_overlaps.append(len(tokens) - miss_counts)
    max_size_sums = (
        np.concatenate(max_overlaps)
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
    )
    return np.concatenate(signatures).view(np.int64), max_size_sums - set_size


def _combinations(
    tokens: np.ndarray, arities: np.ndarray, n_buckets: int, max_misses: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield prefix combination hashes, each with the number of tokens a set must miss to share no earlier one.

    A set that shares no k-combination from a bucket has at most k - 1 of its tokens. Each further token in
    the bucket therefore adds one miss, and the prefix ends once the count exceeds ``max_misses``.
    """
    bucket_ids = arities * n_buckets + (tokens % np.uint64(n_buckets)).astype(np.int64)
    bucket_order = np.argsort(bucket_ids, kind="stable")
    positions = np.argsort(bucket_order)
    offsets = group_offsets(bucket_ids[bucket_order])
    bucket_starts = np.repeat(offsets[:-1], np.diff(offsets))
    last_token_indices = np.flatnonzero(
        positions - bucket_starts[positions] >= arities - 1
    )[: max_misses + 1]

    hashes = tokens[last_token_indices]
    miss_counts = np.arange(len(last_token_indices))
    first_positions = positions[last_token_indices]
    n_remaining = arities[last_token_indices] - 1
    while len(hashes):
        yield hashes[n_remaining == 0], miss_counts[n_remaining == 0]
        n_choices = np.where(
            n_remaining > 0, first_positions - bucket_starts[first_positions], 0
        )
        first_positions = concat_ranges(bucket_starts[first_positions], n_choices)
        hashes = (
            np.repeat(splitmix64(hashes), n_choices)
            + tokens[bucket_order[first_positions]]
        )
        miss_counts = np.repeat(miss_counts, n_choices)
        n_remaining = np.repeat(n_remaining - 1, n_choices)
