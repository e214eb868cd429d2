"""Resample irregular readings onto a regular time grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
)

from tickloom.functions.clock import MINUTE, add_seconds, next_grid_index
from tickloom.operators.picking import latest_by_key

_CHUNK_SIZE = 10_000


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer in ``[first, last]``, dropping rows whose range is empty.

    The range is exploded in chunks, so a multi-year gap never produces a single huge array.
    """
    chunks = df.filter(first <= last).withColumn(
        "_chunk", explode(sequence(first, last, lit(_CHUNK_SIZE)))
    )
    indices = sequence("_chunk", least(col("_chunk") + (_CHUNK_SIZE - 1), last))
    return chunks.withColumn(output_col, explode(indices)).drop("_chunk")


def sample_and_hold(
    readings: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step_s: int = MINUTE,
    max_age_s: int | None = None,
    until: Column | None = None,
) -> DataFrame:
    """Return the latest reading per series at every multiple of ``step_s``, with the grid time as ``sample_ts``.

    ``order`` must start with the timestamp column. A reading is forward-filled while its age is below
    ``max_age_s``, and no further than the first grid point at or after ``until``. If neither is set, a
    series ends at its last reading. An initial map-side aggregation keeps one reading per step, so each
    window partition is bounded by the grid length regardless of how often the series was written.
    """
    if step_s <= 0 or (max_age_s is not None and max_age_s <= 0):
        raise ValueError("step_s and max_age_s must be positive")
    time_col = order[0]
    latest_per_step = latest_by_key(
        readings.withColumn("_first", next_grid_index(time_col, step_s)),
        ["_first", *keys],
        order,
    )
    end_bounds = [lead("_first").over(Window.partitionBy(*keys).orderBy("_first")) - 1]
    if max_age_s is not None:
        end_bounds.append(next_grid_index(add_seconds(time_col, max_age_s), step_s) - 1)
    if until is not None:
        end_bounds.append(next_grid_index(until, step_s))
    fill_ranges = latest_per_step.withColumn(
        "_last", coalesce(array_min(array(*end_bounds)), "_first")
    )
    grid = explode_range(fill_ranges, col("_first"), col("_last"), "_slot")
    return grid.select(
        *readings.columns, timestamp_seconds(col("_slot") * step_s).alias("sample_ts")
    )
