"""As-of joins, and the lookback rule that finds a quote's reference price from one day earlier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    lookback_bounds,
    period_index,
)
from tickloom.operators.picking import earliest
from tickloom.operators.quotes import PAIR, QUOTE_ORDER
from tickloom.operators.running import (
    AFTER_TIES,
    BEFORE_TIES,
    RunningAggregate,
    tie_breaker,
    last_present,
    with_running_aggregates,
)
from tickloom.operators.slices import rows_per_task, estimate_sort_tasks
from tickloom.sources.tables import get_time_range

_TIME_BUCKET_S = 10 * MINUTE
_SAMPLES_PER_TASK = 200


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    asof_ts: Column,
    *,
    forward: bool,
    lags_s: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add ``match``, the latest ``right`` row with the same join keys at or before ``asof_ts``.

    With ``forward``, match the earliest row at or after ``asof_ts`` instead. ``right`` must have a timestamp
    column ``at``, at most one row per key and timestamp, and no nulls. Both sides are unioned and sorted by
    time, and each left row takes the nearest right row, which avoids a pairwise comparison. For unmatched
    rows, all fields of ``match`` are null.

    ``lags_s`` replaces ``match`` with several named matches, each as of that many seconds before ``asof_ts``.
    Right rows are shifted forward by each lag, so a left row is shuffled once and co-located with all of
    its matches. All lags share a single pass over ``right``.
    """
    lags_s = lags_s or {"match": 0}
    fields = right.drop("at", *keys).columns
    right_tie = lit(AFTER_TIES if forward else BEFORE_TIES)
    values, matches = {}, []
    for match, lag in lags_s.items():
        temp_names = {name: f"_{match}_{name}" for name in fields}
        values |= {
            column: when(col("_lag") == lag, col(name))
            for name, column in temp_names.items()
        }
        matches.append(
            struct(
                *(col(column).alias(name) for name, column in temp_names.items())
            ).alias(match)
        )
    lags = sorted(set(lags_s.values()))
    shifted_right = (
        right.withColumn("_lag", explode(lit(lags)) if len(lags) > 1 else lit(lags[0]))
        .withColumns(
            {
                **values,
                "_at": add_seconds("at", col("_lag")),
                "_unmoved": col("at"),
                "_tie": right_tie,
            }
        )
        .drop("at", "_lag", *fields)
    )
    probes = left.withColumns(
        {
            "_at": asof_ts,
            "_unmoved": asof_ts,
            "_tie": tie_breaker(left),
            "_is_probe": lit(True),
        }
    )
    timeline = probes.unionByName(shifted_right, allowMissingColumns=True)
    nearest = {
        column: RunningAggregate(last_present, col(column), backward=forward)
        for column in values
    }
    # Sampling on lag-independent columns happens at the scan, before any shuffle that produces the right side.
    filled = with_running_aggregates(
        timeline,
        keys,
        ["_at"],
        nearest,
        tie_break="_tie",
        sample_by=["_unmoved", "_tie"],
    )
    return filled.filter("_is_probe").select(*left.columns, *matches)


def lookback_price(
    quotes: DataFrame,
    history: DataFrame,
    lookback_s: Column | int | Mapping[str, int] = DAY,
    tolerance_s: Column | int | Mapping[str, int] = HOUR,
) -> DataFrame:
    """Add ``ref_seq``, ``ref_ts`` and ``ref_price`` from the pair's first priced quote in the lookback range.

    The search runs forward, so a quote just before the range never matches. Ties go to the lowest
    ``seq``. Ranges begin on whole seconds, so only the first quote of each second can match,
    and the history is downsampled to those quotes before the shuffle.

    Multiple named lookbacks share one as-of join. Each adds the three columns with its name as the prefix
    instead of ``ref``, and may have its own tolerance under the same name.
    """
    priced = history.filter(col("price").isNotNull())
    # Each second falls in one time bucket. Grouping by both avoids another shuffle after partition_by_time_bucket.
    periods = {"_stretch": _stretch(), "second": unix_seconds("ts")}
    by_second = priced.select(*PAIR, *QUOTE_ORDER, "price").withColumns(periods)
    # Align history to the end of each second, so quotes keep the sub-second precision used to split bursts.
    second_end = timestamp_micros((col("second") + 1) * MICROS_PER_SECOND - 1)
    # Grouping by pair first sorts the output by series, which compresses much better in the as-of join's shuffle.
    ref_quotes = (
        earliest(by_second, [*PAIR, *periods], QUOTE_ORDER)
        .withColumn("at", second_end)
        .drop(*periods)
    )
    if isinstance(lookback_s, Mapping):
        lookbacks, asof_ts, lags_s = lookback_s, col("ts"), lookback_s
    else:
        # A single lookback may vary per quote, so shift the quotes instead of the history.
        lookbacks, asof_ts, lags_s = (
            {"ref": lookback_s},
            add_seconds("ts", -lookback_s),
            {"ref": 0},
        )
    matched = asof_join(
        quotes,
        ref_quotes,
        PAIR,
        asof_ts,
        forward=True,
        lags_s={f"_{ref}": lag for ref, lag in lags_s.items()},
    )
    ref_columns = []
    for ref, lookback in lookbacks.items():
        match = col(f"_{ref}")
        tolerance = (
            tolerance_s[ref] if isinstance(tolerance_s, Mapping) else tolerance_s
        )
        in_range = match["ts"] <= lookback_bounds("ts", lookback, tolerance)["hi"]
        ref_columns += [
            when(in_range, match[name]).alias(f"{ref}_{name}")
            for name in ("seq", "ts", "price")
        ]
    return matched.select(*quotes.columns, *ref_columns)


def partition_by_time_bucket(quotes: DataFrame, lookbacks: int = 1) -> DataFrame:
    """Partition quotes for a lookback self-join and add the time bucket index as ``_stretch``.

    A large table is repartitioned by pair and time bucket into tasks that fit in memory. Deduplication (while
    ``_stretch`` is still present) and the history downsampling in :func:`lookback_price` then need no further
    shuffle. If a burst would skew one task, repartitioning is skipped and both steps aggregate map-side.

    A task emits each history row once per lookback, so more ``lookbacks`` result in more, smaller tasks.
    """
    max_rows = rows_per_task(quotes)
    fraction = min(1.0, _SAMPLES_PER_TASK / max_rows)
    sizes = (
        quotes.sample(fraction, seed=0)
        .groupBy(*PAIR, _stretch())
        .agg((count("*") / fraction).alias("size"))
    )
    total_rows, max_bucket_size = sizes.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    if max_bucket_size <= max_rows and (
        num_tasks := estimate_sort_tasks(quotes, total_rows * lookbacks)
    ):
        quotes = quotes.repartition(num_tasks, *PAIR, _stretch())
    return quotes.withColumn("_stretch", _stretch())


def _stretch() -> Column:
    return period_index("ts", _TIME_BUCKET_S)


def filter_to_lookback(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Filter ``history`` to the lookback range of a batch of ``quotes``, with a predicate pushed down to the scan."""
    min_ts, max_ts = get_time_range(quotes, "ts")
    return history.filter(
        col("ts").between(lookback_bounds(min_ts)["lo"], lookback_bounds(max_ts)["hi"])
    )
