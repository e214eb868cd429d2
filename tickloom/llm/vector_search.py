"""Exact top-k search by inner product over a forest of M-trees.

Vectors are hash-partitioned by id into trees of bounded size, so duplicate vectors are evenly distributed. Each
task loads a shard (the ``grove`` column) of as many trees as fit its memory budget, and processes queries in blocks.
Each block is sent once per shard, hits from one tree prune the search of the next, and only the shard's top ``k``
per query are passed to the final ranking.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.arrays import flatten_lists
from tickloom.llm.mtree import MTree, search_trees
from tickloom.llm.steps import MaterializedTable, get_shuffle_partitions


def quantize(vector: Column | str, scale: float = 1024.0) -> Column:
    """Cast each component to double and apply ``floor(scale * x)``. Return null if any is null or not finite."""
    doubles = (col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


class VectorIndex:
    """An M-tree index over rows of ``vec_id`` and an integer ``vector``, materialized in the shared directory.

    Rows with a null id, vector or component are excluded from both the index and the queries. Ids are
    deduplicated by keeping the greatest vector. Shorter vectors are zero-padded, other columns are ignored,
    and an empty table returns no hits.
    """

    def __init__(
        self, vectors: DataFrame, tree_size: int = 8192, page_size: int = 32
    ) -> None:
        if page_size < 2:
            raise ValueError("A page needs room for two entries")

        def build_tree(table: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "part": table["part"][:1],
                    "arrays": [
                        _serialize_arrays(
                            MTree.build(*_to_ids_and_matrix(table), page_size)
                        )
                    ],
                }
            )

        trees = (
            _assign_partitions(vectors, tree_size)
            .groupBy("part")
            .applyInArrow(build_tree, "part int, arrays binary")
        )
        self._trees = MaterializedTable(trees, bytes=F.sum(length("arrays")))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        block_size: int = 512,
        grove_bytes: int = 2**26,
    ) -> DataFrame:
        """Return the top ``k`` matches for each query's ``vec_id`` and ``vector``, excluding self-matches.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and
        scores are clamped to the 64-bit range. A shard holds up to about ``grove_bytes`` of trees, or a single
        larger tree. The size parameters do not affect the result.
        """

        def serialize_block(table: pa.Table) -> pa.Table:
            return pa.table({"arrays": [_serialize_arrays(_to_ids_and_matrix(table))]})

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["grove"], batch["is_block"], batch["arrays"])
            )
            for _, shard_rows in groupby(rows, key=itemgetter(0)):
                trees = []
                for _, is_block, serialized in shard_rows:
                    arrays = np.load(io.BytesIO(serialized.as_py())).values()
                    if not is_block.as_py():
                        trees.append(MTree(*arrays))
                        continue
                    query_ids, vectors = arrays
                    hits, _ = search_trees(trees, query_ids, vectors, k)
                    columns = {
                        "query_id": query_ids[hits.queries],
                        "vec_id": hits.ids,
                        "score": hits.scores,
                    }
                    yield pa.record_batch(columns)

        min_shards = math.ceil((self._trees["bytes"] or 0) / grove_bytes)
        num_shards = min(
            max(min_shards, get_shuffle_partitions(queries.sparkSession)),
            self._trees["rows"] or 1,
        )
        blocks = MaterializedTable(
            _assign_partitions(queries, block_size)
            .groupBy("part")
            .applyInArrow(serialize_block, "arrays binary")
        ).rows
        shard_id = explode(sequence(lit(0), lit(num_shards - 1))).alias("grove")
        replicated_blocks = blocks.select(
            shard_id, "arrays", lit(True).alias("is_block")
        )
        sharded_trees = self._trees.rows.withColumns(
            {"grove": col("part") % num_shards, "is_block": lit(False)}
        )
        search_input = sharded_trees.select(replicated_blocks.columns).union(
            replicated_blocks
        )
        trees_first = search_input.repartitionById(
            num_shards, "grove"
        ).sortWithinPartitions("grove", "is_block")
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        hits = trees_first.mapInArrow(
            search_shards, "query_id long, vec_id long, score long"
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def _assign_partitions(df: DataFrame, partition_size: int) -> DataFrame:
    """Drop invalid rows, deduplicate by ``vec_id`` and add the hash partition id as ``part``."""
    valid = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).filter(col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
    num_partitions = max(1, math.ceil(df.count() / partition_size))
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduplicated.withColumn(
        "part", pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and a matrix with one vector per row, using the narrowest dtype that fits."""
    table = table.sort_by("vec_id")
    components, offsets = flatten_lists(table["vector"].combine_chunks())
    lengths = np.diff(offsets)
    dtype = np.min_scalar_type(
        min(int(components.min(initial=-1)), -1 - int(components.max(initial=0)))
    )
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = components
    return table["vec_id"].to_numpy(), matrix


def _serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    np.savez(buffer := io.BytesIO(), *arrays)
    return buffer.getvalue()
