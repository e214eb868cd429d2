"""Range-partition series into slices of roughly equal size, to limit how much of a series one task sorts."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import takewhile

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    get,
    lit,
    unix_micros,
    xxhash64,
)

from tickloom.functions.clock import period_index

SLICE_SETTING = "spark.tickloom.sliceSeconds"
TASK_ROWS_SETTING = "spark.tickloom.rowsPerTask"

# Roughly 100 MB of sort memory.
_ROWS_PER_TASK = 500_000
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 2**16
_SAMPLES_PER_SLICE = 8
_MOST_SAMPLES = _MAX_SLICES * _SAMPLES_PER_SLICE
_FIRST_SAMPLE = 1 / 64
_MIN_LONG = -(2**63)
_INTEGRAL_TYPES = ("timestamp", "bigint", "int", "boolean")


def rows_per_task(rows: DataFrame) -> int:
    """Return the number of rows a task can sort without spilling to disk."""
    return int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, None) or _ROWS_PER_TASK)


def estimate_sort_tasks(rows: DataFrame, count: float) -> int | None:
    """Estimate the tasks needed to sort ``count`` rows in memory, or return ``None`` if Spark's default suffices.

    Spark relies on a fixed partition count and compressed sizes, but rows are several times larger during a sort.
    """
    spark = rows.sparkSession
    required_tasks = math.ceil(count / rows_per_task(rows))
    cores = spark.sparkContext.defaultParallelism
    return (
        max(required_tasks, cores)
        if required_tasks
        > min(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
        else None
    )


def with_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_width_s: int | None = None,
) -> DataFrame:
    """Add ``_slice``, an ID that is non-decreasing along each series' ``order``. Boundaries only affect performance.

    Rows are range-partitioned by series and ``order`` into equal-sized slices, estimated from a sample. A short
    series thus stays whole, while a long one is split by row density, even between rows with the same timestamp.
    ``order`` must start with a timestamp, and no slice spans more than ``max_width_s`` seconds. Set
    :data:`SLICE_SETTING` to slice by time alone and skip sampling when rows are known to be evenly distributed.
    """
    return plan_slices(rows, keys, order, max_width_s)[0]


def plan_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_width_s: int | None = None,
    sample_by: Sequence[str] = (),
) -> tuple[DataFrame, int | None]:
    """Return the results of :func:`with_slices` and :func:`estimate_sort_tasks`, computed from the same sample.

    Rows are sampled by a hash of ``keys`` and ``order``, or of ``keys`` and ``sample_by`` if provided.
    """
    conf = rows.sparkSession.conf
    if fixed_width := conf.get(SLICE_SETTING, None):
        width_s = min(int(fixed_width), max_width_s or int(fixed_width))
        return rows.withColumn("_slice", period_index(order[0], width_s)), None
    dtypes = dict(rows.dtypes)
    leading_cols = list(takewhile(lambda name: dtypes[name] in _INTEGRAL_TYPES, order))
    long_cols = (
        unix_micros(name) if dtypes[name] == "timestamp" else F.col(name).cast("long")
        for name in leading_cols
    )
    sort_key = array(
        xxhash64(lit(0), *keys), *(coalesce(col, lit(_MIN_LONG)) for col in long_cols)
    )
    sample, fraction = _sample_sort_keys(
        rows, sort_key, xxhash64(*keys, *(sample_by or leading_cols))
    )
    num_tasks = estimate_sort_tasks(rows, len(sample) / fraction)
    target_slices = _SLICES_PER_PARTITION * max(
        num_tasks or 0, int(conf.get("spark.sql.shuffle.partitions"))
    )
    search_depth = (
        max(1, min(target_slices, len(sample) // _SAMPLES_PER_SLICE)).bit_length() - 1
    )

    # Unrolled binary search: each level splits every slice at its sample median.
    sliced = rows.withColumns({"_place": sort_key, "_slice": lit(0)})
    for level in range(search_depth):
        medians = sample[np.arange(1, 2 << level, 2) * len(sample) >> level + 1]
        boundary = get(
            from_json(lit(json.dumps(medians.tolist())), "array<array<long>>"), "_slice"
        )
        sliced = sliced.withColumn(
            "_slice", 2 * F.col("_slice") + (F.col("_place") >= boundary).cast("int")
        )
    if max_width_s:
        sliced = sliced.withColumn(
            "_slice", F.col("_slice") + period_index(order[0], max_width_s)
        )
    return sliced.drop("_place"), num_tasks


def _sample_sort_keys(
    rows: DataFrame, sort_key: Column, row_hash: Column
) -> tuple[np.ndarray, float]:
    """Return an ordered, size-limited sample of sort keys and the sampling fraction used.

    Spark pushes the sampling filter below any aggregation grouped by the hashed columns.
    """

    def sample_by_hash(fraction: float) -> DataFrame:
        return rows.filter(row_hash < _MIN_LONG + int(fraction * 2**64)).select(
            sort_key.alias("place")
        )

    fraction = _FIRST_SAMPLE
    sample = sample_by_hash(fraction).limit(_MOST_SAMPLES + 1).collect()
    if len(sample) > _MOST_SAMPLES:
        # Hash sampling selects all duplicates of a row or none. No boundary can separate them, so count them once.
        fraction = _FIRST_SAMPLE * min(
            1, _MOST_SAMPLES / sample_by_hash(_FIRST_SAMPLE).distinct().count()
        )
        sample = sample_by_hash(fraction).distinct().limit(_MOST_SAMPLES).collect()
    return np.array(sorted(row.place for row in sample), np.int64), fraction
