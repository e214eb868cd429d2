"""Count fingerprints across a corpus and find, for each document, those that occur more than once.

Most fingerprints are unique and so can't contribute to a match. Filtering them out costs about ten bytes
of shuffle each and lets downstream steps skip most of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tickloom.llm.arrays import (
    rebatch_by_size,
    group_offsets,
    to_list_array,
    splitmix64,
)
from tickloom.llm.exchange import (
    bucket_count,
    apply_per_bucket,
    pack_buckets,
    unpack_column,
)
from tickloom.llm.steps import MaterializedTable, share

HOT_KEY_THRESHOLD = 4096
"""Counts are capped at this value: lower counts are exact, and a count equal to it is a lower bound."""

_CHUNK_BYTES = 4 * 2**20
_ENTRIES_PER_BUCKET = 2**20
_MIN_CHUNK_FREQUENCY = 3
_MAX_SALTED_KEYS = 2**18
_ENTRIES_SCHEMA = "bucket int, doc_ids binary, fingerprints binary"
_SIZES_SCHEMA = "bucket int, doc_ids binary, sizes binary"
_REPEATED_SCHEMA = (
    "doc_id long, size long, fingerprints array<long>, counts array<short>"
)

Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
"""Maps a batch of texts to a flat array of 64-bit fingerprints and per-text offsets."""


class FingerprintCounts(NamedTuple):
    """Result of :func:`count_fingerprints`."""

    sizes: DataFrame
    """The number of fingerprints (``size``) for every ``doc_id``."""
    repeated: MaterializedTable
    """``doc_id``, ``size``, sorted repeated ``fingerprints`` and their ``counts``, for documents with enough repeats."""


def count_fingerprints(
    docs_df: DataFrame,
    fingerprinter: Fingerprinter,
    least_share: Fraction = Fraction(0),
) -> FingerprintCounts:
    """Count the fingerprints that ``fingerprinter`` extracts from the ``text`` of each ``doc_id``.

    A document appears in ``repeated`` if it has repeated fingerprints making up at least ``least_share`` of its total.

    All occurrences of a fingerprint are shuffled to the same bucket, except for hot keys. A profiling pass finds
    fingerprints guaranteed to reach ``HOT_KEY_THRESHOLD``. These need no exact count and are salted by document
    ID, so even a fingerprint present in a third of all documents causes no skew.
    """
    spark = docs_df.sparkSession
    profile = MaterializedTable(
        _profile_fingerprints(docs_df, fingerprinter),
        entries=F.sum(when(col("doc_id").isNotNull(), col("count"))),
    )
    frequencies_df = (
        profile.rows.filter(col("doc_id").isNull())
        .groupBy("fingerprint")
        .agg(F.sum("count").alias("count"))
    )
    hot_keys_df = (
        frequencies_df.filter(col("count") >= HOT_KEY_THRESHOLD)
        .orderBy(desc("count"), "fingerprint")
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys = share(
        spark,
        np.sort(np.array([row.fingerprint for row in hot_keys_df.collect()], np.int64)),
    )
    num_buckets = np.uint64(
        bucket_count(spark, profile["entries"] or 0, _ENTRIES_PER_BUCKET)
    )

    def pack_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            fingerprints, offsets = fingerprinter(chunk["text"])
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
            shuffle_keys = fingerprints.astype(np.uint64)
            is_hot_key = _isin_sorted(fingerprints, hot_keys.value)
            shuffle_keys[is_hot_key] += splitmix64(doc_ids[is_hot_key])
            yield pack_buckets(
                shuffle_keys % num_buckets, doc_ids=doc_ids, fingerprints=fingerprints
            )

    def count_repeats(entries: pa.Table) -> pa.Table:
        fingerprints = unpack_column(entries, "fingerprints")
        distinct, counts = np.unique(fingerprints, return_counts=True)
        counts = np.where(
            _isin_sorted(distinct, hot_keys.value),
            HOT_KEY_THRESHOLD,
            counts.clip(max=HOT_KEY_THRESHOLD),
        ).astype(np.int16)
        distinct = distinct[counts > 1]
        counts = counts[counts > 1]
        indices = pc.index_in(fingerprints, pa.array(distinct)).fill_null(-1).to_numpy()
        doc_ids = unpack_column(entries, "doc_ids")[indices >= 0]
        indices = indices[indices >= 0]
        repeats = {"fingerprints": distinct[indices], "counts": counts[indices]}
        return pa.table(
            pack_buckets(splitmix64(doc_ids) % num_buckets, doc_ids=doc_ids, **repeats)
        )

    def pack_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            yield pack_buckets(
                splitmix64(doc_ids) % num_buckets,
                doc_ids=doc_ids,
                sizes=batch["size"].to_numpy(),
            )

    def build_document_rows(bucket_rows: pa.Table) -> pa.Table:
        is_size_row = bucket_rows["sizes"].is_valid()
        return _group_by_document(
            bucket_rows.filter(pc.invert(is_size_row)),
            bucket_rows.filter(is_size_row),
            least_share,
        )

    sizes_df = profile.rows.filter(col("doc_id").isNotNull()).select(
        "doc_id", col("count").alias("size")
    )
    repeats_df = apply_per_bucket(
        docs_df.mapInArrow(pack_fingerprints, _ENTRIES_SCHEMA),
        count_repeats,
        f"{_ENTRIES_SCHEMA}, counts binary",
    )
    combined_df = repeats_df.unionByName(
        sizes_df.mapInArrow(pack_sizes, _SIZES_SCHEMA), allowMissingColumns=True
    )
    return FingerprintCounts(
        sizes_df,
        MaterializedTable(
            apply_per_bucket(combined_df, build_document_rows, _REPEATED_SCHEMA)
        ),
    )


def _profile_fingerprints(
    docs_df: DataFrame, fingerprinter: Fingerprinter
) -> DataFrame:
    """Return the fingerprint ``count`` per ``doc_id``, plus per-chunk counts for each frequent ``fingerprint``."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            fingerprints, offsets = fingerprinter(chunk["text"])
            distinct, counts = np.unique(fingerprints, return_counts=True)
            distinct = distinct[counts >= _MIN_CHUNK_FREQUENCY]
            counts = counts[counts >= _MIN_CHUNK_FREQUENCY]
            column_names = ["doc_id", "fingerprint", "count"]
            yield pa.record_batch(
                [chunk["doc_id"], pa.nulls(len(chunk), pa.int64()), np.diff(offsets)],
                column_names,
            )
            yield pa.record_batch(
                [pa.nulls(len(counts), pa.int64()), distinct, counts], column_names
            )

    return docs_df.mapInArrow(
        count_per_chunk, "doc_id long, fingerprint long, count long"
    )


def _group_by_document(
    repeats: pa.Table, doc_sizes: pa.Table, least_share: Fraction
) -> pa.Table:
    doc_ids = unpack_column(repeats, "doc_ids")
    fingerprints = unpack_column(repeats, "fingerprints")
    order = np.lexsort((fingerprints, doc_ids))
    order = order[group_offsets(doc_ids[order], fingerprints[order])[:-1]]
    offsets = group_offsets(doc_ids[order])
    doc_ids = doc_ids[order[offsets[:-1]]]
    sizes = unpack_column(doc_sizes, "sizes")[
        pc.index_in(doc_ids, pa.array(unpack_column(doc_sizes, "doc_ids"))).to_numpy()
    ]
    columns = {
        "doc_id": doc_ids,
        "size": sizes,
        "fingerprints": to_list_array(fingerprints[order], offsets),
        "counts": to_list_array(
            unpack_column(repeats, "counts", np.int16)[order], offsets
        ),
    }
    return pa.table(columns).filter(
        np.diff(offsets) * least_share.denominator >= sizes * least_share.numerator
    )


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values
