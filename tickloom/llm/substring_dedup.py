"""Exact substring deduplication using a sparse suffix array.

A *window* is a substring of the minimum duplicate length. Sorting the suffix of every window would shuffle a
hundred times the corpus size. Instead, each window selects an *anchor* (its minimizer): the position where the
next few bytes have the smallest hash. Equal windows select the same offset, and adjacent windows usually share
an anchor. The windows of one anchor form a *piece*, and all contain its *core*, the first bytes after the anchor.

1. Pieces whose core is unique in the corpus can't match anything, and are filtered out by fingerprint.
2. The suffixes at the remaining anchors are merge-sorted, each followed by the bytes of its piece that precede
   the anchor. The longest common prefix (LCP) array then identifies the equal windows at each offset.
3. A hot core, one too frequent for a single task, is spread across tasks that can only compare whole pieces.
   Its distinct pieces are then sorted again, with one suffix per window.

Fingerprints are only used to rule out matches. Every removal is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, flatten, when

from tickloom.llm.arrays import (
    to_binary_array,
    rebatch_by_size,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
    slice_by_size,
)
from tickloom.llm.fingerprints import HOT_KEY_THRESHOLD, count_fingerprints
from tickloom.llm.steps import MaterializedTable, get_document_bytes
from tickloom.llm.suffix_sort import (
    RUN_BYTES,
    MergedBucket,
    Suffixes,
    as_byte_strings,
    common_prefix_lengths,
    merge_spans,
    sort_suffixes,
)

_MAX_WINDOW_BYTES = 2**14
_MAX_CORE_BYTES = 32
# Anchors are computed in blocks that fit in the CPU cache and whose positions fit in 16 bits.
_STRIDE = 2**15
_ANCHOR_HASH = 0x9E3779B97F4A7C15
# Rows with a null key are spans to remove. Rows with a key are pieces that still need sorting.
_PIECE_SCHEMA = "doc_id long, start long, end long, key binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text; occurrences may overlap. Returns
    each document's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 byte offsets, and the
    ``kept`` bytes, which may contain partial characters. A core that occurs at least ``hot_key_threshold``
    times is spread across several tasks, which doesn't change the result.

    Null text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and texts of any length are
    searched in full. Rows with a null id are dropped, the rest are deduplicated by id, and other columns are
    ignored. Empty input returns no rows.
    """
    layout = _SortKeyLayout(min_bytes, min(hot_key_threshold, HOT_KEY_THRESHOLD))
    texts_df = get_document_bytes(docs)
    repeated_cores = count_fingerprints(texts_df, layout.core_fingerprints).repeated
    pieces = MaterializedTable(
        texts_df.join(repeated_cores.rows, "doc_id").mapInArrow(
            layout.candidate_pieces, _PIECE_SCHEMA
        )
    )
    repeated_cores.drop()

    is_unresolved = col("key").isNotNull()
    num_windows = col("end") - col("start") - min_bytes + 1
    anchor_matches_df = sort_suffixes(
        pieces.rows,
        pieces["rows"],
        layout.width,
        layout.anchored,
        layout.match_windows,
        _PIECE_SCHEMA,
        layout.routes,
    )
    matches = MaterializedTable(
        anchor_matches_df, open_windows=F.sum(when(is_unresolved, num_windows))
    )
    pieces.drop()
    duplicates_df = matches.rows.filter(~is_unresolved)
    if num_unresolved_windows := matches["open_windows"]:
        hot_pieces_df = matches.rows.filter(is_unresolved)
        window_matches_df = sort_suffixes(
            hot_pieces_df,
            num_unresolved_windows,
            layout.window_width,
            layout.windows,
            _copies,
            _PIECE_SCHEMA,
        )
        duplicates_df = duplicates_df.union(MaterializedTable(window_matches_df).rows)

    spans_df = duplicates_df.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("cuts")
    )
    return texts_df.join(
        spans_df.withColumn("cuts", flatten("cuts")), "doc_id", "left"
    ).mapInArrow(_remove_spans, _RESULT_SCHEMA)


class _Pieces(NamedTuple):
    """The pieces of a batch of texts. Positions are offsets into the batch's flattened bytes."""

    owners: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    fingerprints: np.ndarray


class _SortKeyLayout:
    """Builds sort keys for a fixed window length and finds matches among the sorted keys.

    A piece's key holds its bytes from the anchor onward, then its bytes before the anchor, each zero-padded on
    the side away from the anchor. The last 8 bytes hold the number of bytes before the anchor and a flag that
    marks hot cores.
    """

    def __init__(self, window_bytes: int, hot_key_threshold: int) -> None:
        if not 2 <= window_bytes <= _MAX_WINDOW_BYTES:
            raise ValueError(f"min_bytes must be between 2 and {_MAX_WINDOW_BYTES}")
        self.window = window_bytes
        self.crowd = hot_key_threshold
        self.core = min(_MAX_CORE_BYTES, max(1, window_bytes // 3))
        self.reach = window_bytes - self.core
        self.width = -(-(window_bytes + self.reach) // 8) * 8 + 8
        self.window_width = -(-window_bytes // 8) * 8

    def core_fingerprints(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint of each piece's core and the offsets of each text's pieces."""
        pieces = self._pieces(*flatten_bytes(texts))
        return pieces.fingerprints, np.searchsorted(
            pieces.owners, np.arange(len(texts) + 1)
        )

    def candidate_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans and keys of pieces whose cores are among their documents' repeated ``fingerprints``."""
        for chunk in rebatch_by_size(batches, "text"):
            data, offsets = flatten_bytes(chunk["text"])
            pieces = self._pieces(data, offsets)
            repeated = flatten_lists(chunk["fingerprints"])[0]
            counts = flatten_lists(chunk["counts"])[0]
            candidates = np.flatnonzero(np.isin(pieces.fingerprints, repeated))
            contexts = sliding_window_view(
                np.pad(data, (self.reach, self.window)), self.reach + self.window
            )
            rel_offsets = np.arange(-self.reach, self.window, dtype=np.int16)
            for batch_slice in slice_by_size(
                np.full(len(candidates), self.width), RUN_BYTES
            ):
                doc_indices, starts, anchors, ends, fingerprints = (
                    column[candidates[batch_slice]] for column in pieces
                )
                rel_starts, rel_ends = (
                    (bound - anchors).astype(np.int16)[:, None]
                    for bound in (starts, ends)
                )
                piece_bytes = contexts[anchors] * (
                    (rel_offsets >= rel_starts) & (rel_offsets < rel_ends)
                )
                keys = np.zeros((len(anchors), self.width), np.uint8)
                keys[:, : piece_bytes.shape[1]] = np.roll(
                    piece_bytes, -self.reach, axis=1
                )
                self._leads(keys)[:] = anchors - starts
                self._crowded(keys)[:] = np.isin(
                    fingerprints, repeated[counts >= self.crowd]
                )
                doc_ids = chunk["doc_id"].to_numpy()[doc_indices]
                yield _to_record_batch(
                    np.column_stack(
                        [
                            doc_ids,
                            starts - offsets[doc_indices],
                            ends - offsets[doc_indices],
                        ]
                    ),
                    keys,
                )

    def anchored(
        self, batches: Iterator[pa.RecordBatch], batch_bytes: int = RUN_BYTES
    ) -> Iterator[Suffixes]:
        """Yield batches with one suffix per stored piece."""
        for chunk in rebatch_by_size(batches, "key", batch_bytes):
            spans = np.column_stack(
                [chunk[name].to_numpy() for name in ("doc_id", "start", "end")]
            )
            yield Suffixes(
                flatten_bytes(chunk["key"])[0].reshape(-1, self.width), spans
            )

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
        """Yield batches with one suffix per window of each stored piece."""
        for keys, spans in self.anchored(batches, RUN_BYTES // self.reach):
            doc_ids, starts, ends = spans.T
            counts = ends - starts - self.window + 1
            piece_bytes = np.roll(
                keys[:, : self.window + self.reach], self.reach, axis=1
            )
            piece_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
            columns = concat_ranges(self.reach - self._leads(keys), counts)
            windows = sliding_window_view(piece_bytes, self.window, axis=1)[
                piece_indices, columns
            ]
            window_starts = concat_ranges(starts, counts)
            yield Suffixes(
                np.pad(windows, ((0, 0), (0, self.window_width - self.window))),
                np.column_stack(
                    [doc_ids[piece_indices], window_starts, window_starts + self.window]
                ),
            )

    def routes(self, keys: np.ndarray) -> np.ndarray:
        """Return partition keys that co-locate pieces with the same core, or only identical pieces for hot cores."""
        partition_keys = keys.copy()
        partition_keys[self._crowded(keys) == 0, self.core :] = 0
        return partition_keys

    def match_windows(self, merged: MergedBucket) -> pa.Table:
        """Return a bucket's spans to remove and its distinct hot-core pieces, which need a second sort."""
        (keys, spans), lcps, duplicates = merged
        is_hot = self._crowded(keys) != 0
        shares_core = lcps >= self.core
        is_candidate = ~is_hot & (shares_core | np.roll(shares_core, -1))
        partial_matches = self._repeated_parts(
            keys[is_candidate], spans[is_candidate], lcps[is_candidate]
        )
        to_remove = _to_record_batch(np.vstack([duplicates, partial_matches]))
        unresolved = _to_record_batch(spans[is_hot], keys[is_hot])
        return pa.Table.from_batches([to_remove, unresolved])

    def _repeated_parts(
        self, keys: np.ndarray, spans: np.ndarray, lcps: np.ndarray
    ) -> np.ndarray:
        """Return the span of each sorted piece covered by windows that also occur in earlier pieces.

        Two windows that start ``anchor_offset`` bytes before their anchors are equal if their pieces match for
        that many bytes backward and for the rest forward. Each match corresponds to an interval of an LCP array.
        All windows of a piece contain its anchor, so the duplicate windows form a single span.
        """
        reversed_prefixes = keys[:, self.window : self.window + self.reach][:, ::-1]
        backward_order = np.argsort(as_byte_strings(reversed_prefixes))
        backward_lcps = common_prefix_lengths(reversed_prefixes[backward_order])
        backward_ranks = np.argsort(backward_order)
        doc_ids, starts, ends = spans.T
        anchors = starts + self._leads(keys)
        corpus_order = np.lexsort((starts, doc_ids))
        max_offsets = (anchors - starts)[corpus_order]
        min_offsets = (anchors + self.window - ends)[corpus_order]
        dup_starts = anchors.copy()
        dup_ends = anchors.copy()
        for anchor_offset in range(self.reach + 1):
            candidates = corpus_order[
                (min_offsets <= anchor_offset) & (anchor_offset <= max_offsets)
            ]
            forward_groups = np.cumsum(lcps < self.window - anchor_offset)[candidates]
            backward_groups = np.cumsum(backward_lcps < anchor_offset)[
                backward_ranks[candidates]
            ]
            dup_indices = np.delete(
                candidates,
                np.unique(forward_groups << 32 | backward_groups, return_index=True)[1],
            )
            dup_starts[dup_indices] = anchors[dup_indices] - anchor_offset
            dup_ends[dup_indices] = np.maximum(
                dup_ends[dup_indices],
                anchors[dup_indices] - anchor_offset + self.window,
            )
        return np.column_stack([doc_ids, dup_starts, dup_ends])[dup_ends > dup_starts]

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> _Pieces:
        padded = np.pad(data, (0, self.reach + 8))
        uint64_view = np.ndarray(len(data) + self.reach, "<u8", padded, strides=(1,))
        anchors = self._anchors(uint64_view, len(data))
        start_limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_boundary = np.diff(anchors, prepend=-1, append=-2) != 0
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < start_limits[doc_indices]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds] - 1 + self.window
        anchors = anchors[starts].astype(np.int64)
        fingerprints = np.zeros(len(starts), np.uint64)
        for core_offset in range(0, self.core, 8):
            fingerprints = splitmix64(
                fingerprints
                + (
                    uint64_view[anchors + core_offset]
                    << _unused_bits(self.core - core_offset)
                )
            )
        return _Pieces(
            doc_indices[in_bounds], starts, anchors, ends, fingerprints.view(np.int64)
        )

    def _anchors(self, uint64_view: np.ndarray, num_positions: int) -> np.ndarray:
        """Return the position of each window's leftmost minimum hash, using a sliding minimum computed by doubling."""
        anchors = np.empty(num_positions, np.int32)
        positions = np.arange(_STRIDE + self.reach, dtype=np.uint32)
        multiplier = np.uint64((_ANCHOR_HASH << _unused_bits(self.core)) % 2**64)
        for start in range(0, num_positions, _STRIDE):
            hashes = (
                uint64_view[start : start + _STRIDE + self.reach] * multiplier >> 48
            ).astype(np.uint32)
            minima = hashes << 16 | positions[: len(hashes)]
            covered = 1
            while step := min(covered, self.reach + 1 - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            anchors[start : start + _STRIDE] = start + (minima & 0xFFFF)
        return anchors

    @staticmethod
    def _leads(keys: np.ndarray) -> np.ndarray:
        return keys.view("<i4")[:, -2]

    @staticmethod
    def _crowded(keys: np.ndarray) -> np.ndarray:
        return keys.view("<i4")[:, -1]


def _unused_bits(used_bytes: int) -> int:
    return 8 * max(0, 8 - used_bytes)


def _to_record_batch(
    spans: np.ndarray, keys: np.ndarray | None = None
) -> pa.RecordBatch:
    key = (
        pa.nulls(len(spans), pa.binary())
        if keys is None
        else to_binary_array(keys, np.arange(len(keys) + 1))
    )
    return pa.record_batch(
        [*np.ascontiguousarray(spans.T), key], ["doc_id", "start", "end", "key"]
    )


def _copies(merged: MergedBucket) -> pa.Table:
    return pa.table(_to_record_batch(merge_spans(merged.copies)))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_size(batches, "text"):
        data, offsets = flatten_bytes(chunk["text"])
        bounds, bound_offsets = flatten_lists(chunk["cuts"])
        doc_indices, starts, ends = merge_spans(
            np.column_stack(
                [offsets_to_parent_indices(bound_offsets // 2), bounds.reshape(-1, 2)]
            )
        ).T
        span_offsets = np.searchsorted(doc_indices, np.arange(len(chunk) + 1))
        flat_bounds = (
            np.column_stack([starts, ends]) + offsets[doc_indices, None]
        ).reshape(-1)
        keep_mask = np.repeat(
            np.arange(len(flat_bounds) + 1) % 2 == 0,
            np.diff(flat_bounds, prepend=0, append=len(data)),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                    span_offsets,
                ),
                "kept": to_binary_array(
                    data[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
