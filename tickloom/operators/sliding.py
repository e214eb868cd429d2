"""Per-row sliding-window and exponentially weighted statistics that avoid sorting a whole series in one task."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expm1,
    first,
    greatest,
    lag,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.functions.clock import MICROS_PER_SECOND, period_index, seconds_between
from tickloom.operators.running import (
    BEFORE_TIES,
    RunningAggregate,
    tie_breaker,
    with_running_aggregates,
)
from tickloom.operators.slices import with_slices

# Values are divided by the decay factor since the start of their slice. Capping the slice width prevents overflow.
_HALF_LIVES_PER_SLICE = 64


def with_trailing_stats(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, span_s: int
) -> DataFrame:
    """Add a ``trailing`` struct with the ``count``, ``sum``, ``min`` and ``max`` over ``(time - span_s, time]``.

    Spark recomputes a sliding frame for each row, which is quadratic for dense series. With time bucketed
    into blocks of ``span_s``, every frame is a prefix of its own block plus a suffix of the previous one.
    Per-timestamp aggregates are therefore copied into the next block and combined in a forward and a backward
    pass. Input rows only read the results, so rows with the same timestamp can be split across tasks.
    """
    measures = {
        "count": (count, F.sum),
        "sum": (F.sum, F.sum),
        "min": (F.min, F.min),
        "max": (F.max, F.max),
    }
    timestamp_stats = df.groupBy(time_col, *keys).agg(
        *(agg_fn(value_col).alias(name) for name, (agg_fn, _) in measures.items())
    )
    replicated_stats = timestamp_stats.withColumn(
        "_shift", explode(lit([0, 1]))
    ).select(
        time_col,
        *keys,
        "_shift",
        struct(*measures).alias("_totals"),
        lit(BEFORE_TIES).alias("_tie"),
    )
    probe_rows = df.withColumns({"_shift": lit(0), "_tie": tie_breaker(df)})
    bucketed = probe_rows.unionByName(
        replicated_stats, allowMissingColumns=True
    ).withColumns(
        {
            "_block": period_index(time_col, span_s) + col("_shift"),
            "_offset": timestamp_micros(
                pmod(unix_micros(time_col), lit(span_s * MICROS_PER_SECOND))
            ),
        }
    )
    aggregates = {}
    for name, (_, merge_fn) in measures.items():
        aggregates[f"_head_{name}"] = RunningAggregate(
            merge_fn, when(col("_shift") == 0, col("_totals")[name])
        )
        aggregates[f"_tail_{name}"] = RunningAggregate(
            merge_fn, when(col("_shift") == 1, col("_totals")[name]), backward=True
        )
    trailing = struct(
        (col("_head_count") + zeroifnull("_tail_count")).alias("count"),
        (col("_head_sum") + zeroifnull("_tail_sum")).alias("sum"),
        least("_head_min", "_tail_min").alias("min"),
        greatest("_head_max", "_tail_max").alias("max"),
    )
    aggregated = with_running_aggregates(
        bucketed, [*keys, "_block"], ["_offset"], aggregates, tie_break="_tie"
    )
    return aggregated.filter(col("_tie") != BEFORE_TIES).select(
        *df.columns, trailing.alias("trailing")
    )


def with_centered_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    radius: int,
) -> DataFrame:
    """Add a ``neighbourhood`` array with the values of the current row and up to ``radius`` rows on each side.

    Most frames fall within a single slice. Rows near a slice boundary use a second window over the
    series, restricted to the ``2 * radius`` rows at each end of each slice.
    """

    def collect_neighbours(window: WindowSpec) -> Column:
        return collect_list(value_col).over(
            window.orderBy(*order).rowsBetween(-radius, radius)
        )

    slice_window = Window.partitionBy("_slice", *keys)
    row_number = F.row_number().over(slice_window.orderBy(*order))
    sliced = with_slices(df, keys, order)
    ranked = sliced.withColumn(
        "_from_end", least(row_number, count("*").over(slice_window) + 1 - row_number)
    )
    interior_rows = ranked.withColumn(
        "neighbourhood", collect_neighbours(slice_window)
    ).filter(col("_from_end") > radius)
    boundary_rows = (
        ranked.filter(col("_from_end") <= 2 * radius)
        .withColumn("neighbourhood", collect_neighbours(Window.partitionBy(*keys)))
        .filter(col("_from_end") <= radius)
    )
    return interior_rows.unionByName(boundary_rows).drop("_slice", "_from_end")


def with_ema(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    half_life_s: int,
) -> DataFrame:
    """Add ``smoothed``, an exponential moving average (EMA) over irregular timestamps, seeded with the first value.

    The EMA is linear in its initial value: at any row, it equals the decayed EMA from the slice's first
    row plus the contributions of the slice's later rows. The second term is a running sum within the
    slice. Only the first needs a sequential pass over the series, using one row per slice.
    """
    time_col = order[0]
    slice_key = ["_slice", *keys]

    def log_decay(start: Column | str, end: Column | str) -> Column:
        return seconds_between(start, end) * (-math.log(2) / half_life_s)

    sliced = with_slices(
        df, keys, order, max_width_s=_HALF_LIVES_PER_SLICE * half_life_s
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    weight = -expm1(log_decay(lag(time_col).over(slice_window), time_col))
    decay = exp(log_decay(first(time_col).over(slice_window), time_col))
    weighted = sliced.withColumns(
        {"_remains": decay, "_added": zeroifnull(weight * col(value_col))}
    )
    partial_ema = weighted.withColumn(
        "_added",
        col("_remains") * F.sum(col("_added") / col("_remains")).over(slice_window),
    )
    slice_endpoints = partial_ema.groupBy(*slice_key).agg(
        F.min(struct(*order, value_col)).alias("head"),
        F.max(struct(*order, "_remains", "_added")).alias("tail"),
    )
    prev_tail = lag("tail").over(Window.partitionBy(*keys).orderBy("_slice"))
    gap_log_decay = coalesce(
        log_decay(prev_tail[time_col], col("head")[time_col]), lit(-math.inf)
    )
    coefficients = slice_endpoints.select(
        *slice_key,
        zeroifnull(exp(gap_log_decay) * prev_tail["_remains"]).alias("factor"),
        (
            zeroifnull(exp(gap_log_decay) * prev_tail["_added"])
            - expm1(gap_log_decay) * col("head")[value_col]
        ).alias("term"),
    )
    initial_values = _solve_recurrence(
        coefficients.repartition(*keys).sortWithinPartitions(*keys, "_slice")
    )
    smoothed = col("_start") * col("_remains") + col("_added")
    return partial_ema.join(
        initial_values.select(*slice_key, col("term").alias("_start")), slice_key
    ).select(*df.columns, smoothed.alias("smoothed"))


def _solve_recurrence(coefficients: DataFrame) -> DataFrame:
    """Replace ``term`` with ``x[i] = factor * x[i - 1] + term``. A factor of 0 starts a new series."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = 0.0
        for batch in batches:
            pairs = zip(
                batch["factor"].to_numpy().tolist(), batch["term"].to_numpy().tolist()
            )
            results = [
                x := factor * x + term if factor else term for factor, term in pairs
            ]
            yield batch.set_column(
                batch.schema.get_field_index("term"),
                "term",
                pa.array(results, pa.float64()),
            )

    return coefficients.mapInArrow(solve_partition, coefficients.schema.toNullable())
