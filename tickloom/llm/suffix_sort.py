"""Distributed merge sort of suffixes that tracks longest common prefixes (LCPs).

Each task sorts its suffixes into runs, partitions the runs at sampled splitters, and shuffles them front-coded:
each suffix is stored as the length of the prefix it shares with its predecessor, plus the remaining bytes.
The reducer merges its runs with an LCP-aware loser tree, so it never compares bytes already known to be equal
and produces the LCP array of the result at no extra cost (Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting", 2020).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    group_offsets,
    lengths_to_offsets,
    splitmix64,
)
from tickloom.llm.exchange import (
    bucket_count,
    apply_per_bucket,
    pack_buckets,
    unpack_column,
)
from tickloom.llm.steps import share, get_shuffle_partitions

RUN_BYTES = 16 * 2**20

_SAMPLES_PER_RANGE = 32
_RUN_SCHEMA = "bucket int, spans binary, lcps binary, tails binary"


class Suffixes(NamedTuple):
    """Suffixes truncated to a fixed width (a multiple of 8 bytes), with their source spans."""

    keys: np.ndarray
    """One row of bytes for each suffix."""
    spans: np.ndarray
    """One row of ``doc_id``, ``start`` and ``end`` for each suffix."""


class MergedBucket(NamedTuple):
    """One bucket of the sorted output."""

    firsts: Suffixes
    """The distinct keys in sorted order, each with its earliest span."""
    lcps: np.ndarray
    """The length of the prefix that each distinct key shares with the previous one."""
    copies: np.ndarray
    """Duplicate spans, whose key also occurs at an earlier span."""


def sort_suffixes(
    df: DataFrame,
    num_suffixes: int,
    width: int,
    extract_suffixes: Callable[[Iterator[pa.RecordBatch]], Iterator[Suffixes]],
    process_bucket: Callable[[MergedBucket], pa.Table],
    schema: str,
    get_partition_keys: Callable[[np.ndarray], np.ndarray] = lambda keys: keys,
) -> DataFrame:
    """Sort the ``num_suffixes`` suffixes that ``extract_suffixes`` yields from ``df``, about ``RUN_BYTES`` at a time.

    ``get_partition_keys`` may zero the trailing bytes of keys. Keys with the same partition key go to the same
    ``process_bucket`` call. There is one range of partition keys per shuffle partition, and each range is hashed
    into enough buckets to fit in memory, so the number of splitters is bounded by the number of partitions.
    Each run is deduplicated before the shuffle, and only the earliest occurrence of a key goes to its bucket,
    so a very frequent string doesn't cause skew.
    """
    spark = df.sparkSession
    num_ranges = get_shuffle_partitions(spark)
    num_buckets = bucket_count(spark, num_suffixes, RUN_BYTES // width)

    def emit_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in extract_suffixes(batches):
            yield pa.record_batch(
                {"routes": [get_partition_keys(suffixes.keys).tobytes()]}
            )

    sample_df = df.sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(num_suffixes, 1)), seed=0
    )
    sample_bytes = b"".join(
        row.routes
        for row in sample_df.mapInArrow(emit_partition_keys, "routes binary").collect()
    )
    sample_keys = np.unique(np.frombuffer(sample_bytes, f"S{width}"))
    splitters = share(
        spark,
        (
            sample_keys[np.arange(1, num_ranges) * len(sample_keys) // num_ranges]
            if len(sample_keys)
            else sample_keys
        ),
    )

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in extract_suffixes(batches):
            order = np.argsort(as_byte_strings(suffixes.keys), kind="stable")
            keys = suffixes.keys[order]
            (keys, spans), _, duplicates = _separate_duplicates(
                keys, suffixes.spans[order], common_prefix_lengths(keys)
            )
            partition_keys = get_partition_keys(keys)
            sub_buckets = (
                _hash_keys(partition_keys) % np.uint64(num_buckets // num_ranges)
            ).astype(np.int64)
            yield front_code_runs(
                sub_buckets * num_ranges
                + np.searchsorted(splitters.value, as_byte_strings(partition_keys)),
                keys,
                spans,
            )
            duplicates = merge_spans(duplicates)
            empty = np.zeros((len(duplicates), 0), np.uint8)
            yield pack_buckets(
                splitmix64(duplicates[:, 0]) % np.uint64(num_buckets),
                spans=duplicates,
                lcps=empty,
                tails=empty,
            )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        is_run = pc.greater(pc.binary_length(bucket["lcps"]), 0)
        runs = bucket.filter(is_run)
        known_duplicates = bucket.filter(pc.invert(is_run))
        keys, order, lcps = merge_runs(runs, width)
        merged = _separate_duplicates(
            keys, unpack_column(runs, "spans").reshape(-1, 3)[order], lcps
        )
        return process_bucket(
            merged._replace(
                copies=np.vstack(
                    [
                        merged.copies,
                        unpack_column(known_duplicates, "spans").reshape(-1, 3),
                    ]
                )
            )
        )

    return apply_per_bucket(
        df.mapInArrow(build_runs, _RUN_SCHEMA), merge_bucket, schema
    )


def front_code_runs(
    buckets: np.ndarray, keys: np.ndarray, spans: np.ndarray
) -> pa.RecordBatch:
    """Partition sorted keys into one run per bucket, omitting the prefix each key shares with the previous one."""
    order = np.argsort(buckets, kind="stable")
    buckets, keys = buckets[order], keys[order]
    run_offsets = group_offsets(buckets)
    lcps = common_prefix_lengths(keys)
    width = keys.shape[1]
    lcps[run_offsets[:-1]] = 0
    tails = to_binary_array(
        keys[np.arange(width, dtype=np.int32) >= lcps[:, None]],
        lengths_to_offsets(width - lcps)[run_offsets],
    )
    return pack_buckets(buckets, spans=spans[order], lcps=lcps).append_column(
        "tails", tails
    )


def merge_runs(runs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge front-coded runs and return the sorted keys, their input indices and their LCP array.

    Each node of the loser tree stores the run that lost there, and ``head_lcps`` holds the LCP of that run's
    head with the key that beat it. Along the last winner's path, that key is always the last output key.
    The head with the longer LCP is therefore the smaller one, and bytes are compared only on a tie, starting
    after the common prefix. An exhausted run has an LCP of -1.
    """
    packed_lcps, lcp_offsets = flatten_bytes(runs["lcps"])
    lcps = packed_lcps.view(np.int32).tolist()
    bounds = (lcp_offsets // 4).tolist()
    readers = [
        _read_run(tails, lcps[start:end], start, width)
        for tails, (start, end) in zip(runs["tails"].to_pylist(), pairwise(bounds))
    ]
    num_runs, sentinel = len(readers), (b"", -1, -1)
    heads = [b""] * num_runs
    head_lcps = [0] * num_runs
    head_indices = [0] * num_runs
    losers = [None] * num_runs

    def advance_run(run: int) -> int | None:
        """Push a run's next key up the tree and return the winning run, or None while the tree is being built."""
        heads[run], head_lcps[run], head_indices[run] = next(readers[run], sentinel)
        node, lcp = (num_runs + run) >> 1, head_lcps[run]
        while node:
            other_run = losers[node]
            if other_run is None:
                losers[node] = run
                return None
            if head_lcps[other_run] > lcp:
                losers[node], run, lcp = run, other_run, head_lcps[other_run]
            elif head_lcps[other_run] == lcp >= 0:
                tail = int.from_bytes(heads[run][lcp:])
                other_tail = int.from_bytes(heads[other_run][lcp:])
                if other_tail < tail:
                    losers[node], run = run, other_run
                head_lcps[losers[node]] = width - (
                    (tail ^ other_tail).bit_length() + 7 >> 3
                )
            node >>= 1
        return run

    winner = None
    keys = bytearray()
    order = []
    merged_lcps = []
    for run in range(num_runs):
        winner = advance_run(run)
    for _ in lcps:
        keys += heads[winner]
        order.append(head_indices[winner])
        merged_lcps.append(head_lcps[winner])
        winner = advance_run(winner)
    return (
        np.frombuffer(keys, np.uint8).reshape(-1, width),
        np.array(order, np.int64),
        np.array(merged_lcps, np.int32),
    )


def _read_run(
    tails: bytes, lcps: list[int], start_index: int, width: int
) -> Iterator[tuple[bytes, int, int]]:
    key, position = b"", 0
    for index, lcp in enumerate(lcps, start_index):
        key = key[:lcp] + tails[position : (position := position + width - lcp)]
        yield key, lcp, index


def as_byte_strings(keys: np.ndarray) -> np.ndarray:
    """View rows of bytes as fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").reshape(-1)


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the length of the prefix that each row shares with the previous row."""
    differs = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1).astype(np.int32)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort ``(doc_id, start, end)`` rows and merge overlapping or adjacent spans within each document."""
    if not len(spans):
        return spans
    doc_ids, starts, _ = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    ends = spans[np.lexsort((spans[:, 2], spans[:, 0])), 2]
    has_gap = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
    is_start = np.append(True, has_gap)
    is_end = np.append(has_gap, True)
    return np.column_stack([doc_ids[is_start], starts[is_start], ends[is_end]])


def _separate_duplicates(
    keys: np.ndarray, spans: np.ndarray, lcps: np.ndarray
) -> MergedBucket:
    is_first = lcps < keys.shape[1]
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0], np.cumsum(is_first)))]
    return MergedBucket(
        Suffixes(keys[is_first], spans[is_first]), lcps[is_first], spans[~is_first]
    )


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    words = keys.view(np.uint64)
    return splitmix64(
        words @ (splitmix64(np.arange(1, words.shape[1] + 1)) | np.uint64(1))
    )
