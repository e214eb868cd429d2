"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

``shards/`` contains one compressed Parquet file per shard. Its single row holds the ids and lengths of a range
of documents in ascending ``doc_id`` order, plus the bit planes and block counts of their tokens, all as
little-endian arrays. This file serves token access, count and occurrence queries for the shard; the token
ids aren't stored anywhere else. ``manifest/`` records each shard's start position in the global token stream.
Files are committed by Spark's writer, so task retries leave no orphaned shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, lit

from tickloom.llm.arrays import (
    to_binary_array,
    rebatch_by_size,
    lengths_to_offsets,
    slice_by_size,
)
from tickloom.llm.steps import get_document_bytes, share, with_running_total
from tickloom.llm.text_encoder import TextEncoder, WordEncoder
from tickloom.llm.wavelet import WaveletMatrix

_SHARD_SCHEMA = "first_doc_id long, n_tokens long, doc_ids binary, lengths binary, planes binary, ones_before binary"
_MANIFEST_SCHEMA = "first_doc_id long, n_tokens long, start long"
_MAX_BROADCAST_SHARDS = 4_000_000
_ROWS_PER_BATCH = 2**18
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_bytes: int = 24 * 2**20,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the token ids to the new directory ``path``.

    Each shard covers about ``shard_bytes`` of text, or one entire document if it is larger. Use ``by_word``
    with tokenizers that drop whitespace and encode each word independently: frequent words are then cached
    and tokenized only once per worker.

    Null or empty text is encoded as just ``end_id``. Rows with a null id are dropped, the rest are deduplicated
    by id, and other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = share(
        spark,
        (
            WordEncoder(tokenizer_json, end_id)
            if by_word
            else TextEncoder(tokenizer_json, end_id)
        ),
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_size(batches, "text", shard_bytes):
            doc_ids = shard["doc_id"].to_numpy()
            ids, lengths = encoder.value.encode(shard["text"])
            matrix = WaveletMatrix.build(ids, encoder.value.bits)
            yield pa.record_batch(
                {
                    "first_doc_id": doc_ids[:1],
                    "n_tokens": [len(ids)],
                    "doc_ids": [doc_ids.astype("<i8").tobytes()],
                    "lengths": [lengths.astype("<i8").tobytes()],
                    "planes": [matrix.planes.tobytes()],
                    "ones_before": [matrix.ones_before.tobytes()],
                }
            )

    sorted_df = (
        get_document_bytes(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_df.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
        **_SHARD_WRITE_OPTIONS
    ).parquet(f"{path}/shards")
    sizes_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select("first_doc_id", "n_tokens")
    )
    with_running_total(sizes_df, ["first_doc_id"], "n_tokens", "start").write.parquet(
        f"{path}/manifest"
    )
    return TokenStore(spark, path)


class _Shard(NamedTuple):
    start: int
    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix

    def located(
        self, positions: np.ndarray, token_ids: np.ndarray
    ) -> dict[str, np.ndarray]:
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "token_id": token_ids,
            "doc_id": self.doc_ids[doc_indices],
            "offset": positions - self.offsets[doc_indices],
        }

    def count(self, token_id: int) -> int:
        return int(self.matrix.rank(token_id, self.offsets[-1:])[0])


class TokenStore:
    """Query interface for a stored corpus. A *position* is a zero-based index into the global token stream."""

    _LOCATED = "position long, token_id long, doc_id long, offset long"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        self._manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            ids = shard.matrix.decode()
            lengths = np.diff(shard.offsets)
            for batch_slice in slice_by_size(lengths, _ROWS_PER_BATCH):
                batch_token_ids = ids[
                    shard.offsets[batch_slice.start] : shard.offsets[batch_slice.stop]
                ].astype("<u4")
                yield {
                    "doc_id": shard.doc_ids[batch_slice],
                    "start": shard.start + shard.offsets[batch_slice],
                    "n_tokens": lengths[batch_slice],
                    "ids": to_binary_array(
                        batch_token_ids, lengths_to_offsets(lengths[batch_slice])
                    ),
                }

        return self._ask(
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
            self._manifest,
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id``, ``doc_id`` and ``offset`` within the document for each in-range ``position``."""
        query_positions = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: _Shard) -> Iterator[dict]:
            local_positions = (
                query_positions[
                    (query_positions >= shard.start)
                    & (query_positions < shard.start + shard.matrix.length)
                ]
                - shard.start
            )
            yield shard.located(local_positions, shard.matrix.access(local_positions))

        start = col("start")
        end = col("start") + col("n_tokens")
        contains_position = exists(
            lit(query_positions),
            lambda position: (position >= start) & (position < end),
        )
        return self._ask(
            lookup_tokens, self._LOCATED, self._manifest.filter(contains_position)
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` using only rank queries."""
        query_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            counts = [shard.count(token_id) for token_id in query_ids]
            yield {
                "token_id": np.array(query_ids, np.int64),
                "occurrences": np.array(counts, np.int64),
            }

        shard_counts_df = self._ask(
            count_tokens, "token_id long, occurrences long", self._manifest
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and ``offset`` within the document."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            total = shard.count(token_id)
            for batch_start in range(0, total, _ROWS_PER_BATCH):
                positions = shard.matrix.select(
                    token_id,
                    np.arange(batch_start, min(total, batch_start + _ROWS_PER_BATCH)),
                )
                yield shard.located(positions, np.full(len(positions), token_id))

        return self._ask(find_occurrences, self._LOCATED, self._manifest)

    def _ask(
        self,
        query_fn: Callable[[_Shard], Iterator[dict]],
        schema: str,
        manifest_df: DataFrame,
    ) -> DataFrame:
        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    yield from map(
                        pa.record_batch, query_fn(_load_shard(batch, row_index))
                    )

        starts_df = manifest_df.drop("n_tokens")
        starts_df = (
            broadcast(starts_df)
            if starts_df.count() <= _MAX_BROADCAST_SHARDS
            else starts_df
        )
        return self._shards.join(starts_df, "first_doc_id").mapInArrow(
            query_shards, schema
        )


def _load_shard(batch: pa.RecordBatch, row_index: int) -> _Shard:
    def read_array(column: str, dtype: str) -> np.ndarray:
        return np.frombuffer(batch[column][row_index].as_buffer(), dtype)

    matrix = WaveletMatrix(
        batch["n_tokens"][row_index].as_py(),
        read_array("planes", "<u8"),
        read_array("ones_before", "<u4"),
    )
    return _Shard(
        batch["start"][row_index].as_py(),
        read_array("doc_ids", "<i8"),
        lengths_to_offsets(read_array("lengths", "<i8")),
        matrix,
    )
