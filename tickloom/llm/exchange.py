"""Shuffle small records in bulk: each task emits one row per bucket, with packed arrays as its columns.

Spark's per-row overhead is several times the size of a small record such as a fingerprint. Buckets are
sized to fit in task memory and distributed evenly across shuffle partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.arrays import to_binary_array, flatten_bytes, group_offsets
from tickloom.llm.steps import get_shuffle_partitions


def bucket_count(spark: SparkSession, num_records: int, records_per_bucket: int) -> int:
    """Return the number of buckets needed, rounded up to a multiple of the shuffle partition count."""
    shuffle_partitions = get_shuffle_partitions(spark)
    return shuffle_partitions * max(
        1, math.ceil(num_records / (shuffle_partitions * records_per_bucket))
    )


def pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per non-empty ``bucket``, preserving input order within each bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = group_offsets(bucket_ids[order])
    packed_columns = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32), **packed_columns}
    )


def unpack_column(table: pa.Table, column: str, dtype: type = np.int64) -> np.ndarray:
    """Unpack a binary column from all rows into one flat array of ``dtype``."""
    return flatten_bytes(table[column])[0].view(dtype)


def apply_per_bucket(
    packed_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Repartition by ``bucket`` and apply ``func`` to each bucket's rows."""
    partitioned_df = packed_df.repartitionById(
        get_shuffle_partitions(packed_df.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(func, schema)
