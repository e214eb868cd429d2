"""Compare the time-sliced operators with brute-force results, using narrow, wide and adaptive slices."""

from __future__ import annotations

import operator
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    explode,
    lit,
    spark_partition_id,
    timestamp_millis,
    timestamp_seconds,
    when,
    xxhash64,
)

from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    frame,
    group_rows_by,
    stated,
    collect_task_metrics,
    tuples,
)
from tickloom.catalog import named_queries
from tickloom.operators import running, slices, sliding
from tickloom.operators.asof import asof_join, partition_by_time_bucket, lookback_price
from tickloom.operators.quantiles import exact_median
from tickloom.operators.resample import explode_range, sample_and_hold
from tickloom.operators.running import RunningAggregate
from tickloom.operators.slices import SLICE_SETTING, TASK_ROWS_SETTING, with_slices
from tickloom.plans.market.changes import horizon_returns

SERIES_SCHEMA = "key string, ts timestamp, seq long, value double"
ORDER_COLUMNS = ["ts", "seq"]


@pytest.fixture(params=[7, 600, 10**9, ""])
def series(request, configure, monkeypatch):
    """Return sorted rows grouped by key: a long series with ties, gaps and a burst, a short one, and a single row."""
    configure(SLICE_SETTING, request.param)
    # Raise the sample fraction; otherwise adaptive slicing would put this small dataset in a single slice.
    monkeypatch.setattr(slices, "_FIRST_SAMPLE", 0.9)
    rng = random.Random(request.param)
    keys = ["long"] * 300 + ["short"] * 4 + ["single"]
    times = [
        at(rng.randrange(80) / 2, minutes=rng.choice([0, 1, 10, 500])) for _ in keys
    ]
    keys, times = keys + ["long"] * 600, times + [
        at(600 + i / 1_000) for i in range(600)
    ]
    rows = [
        (key, ts, seq, float(rng.randrange(1, 50)))
        for seq, (key, ts) in enumerate(zip(keys, times))
    ]
    return list(group_rows_by(sorted(rows), lambda row: row[0]).values())


def create_series_df(spark, series):
    return frame(
        spark,
        SERIES_SCHEMA,
        sorted((row for rows in series for row in rows), key=lambda row: row[2]),
    )


def test_burst_is_split_into_ordered_slices(spark):
    times = [at(minutes=i) for i in range(20_000)] + [
        at(30 + i / 100_000, hours=5) for i in range(40_000)
    ]
    slice_ids = [
        slice_id
        for _, slice_id in tuples(
            with_slices(frame(spark, "ts timestamp", zip(times)), [], ["ts"])
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(times) / 20


def test_sparse_series_get_few_slices_despite_many_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 20_000)
    df = spark.range(100_000).select(
        (col("id") % 100).alias("key"), timestamp_seconds("id").alias("ts")
    )
    assert len(set(tuples(with_slices(df, ["key"], ["ts"]), "key", "_slice"))) < 500


def test_duplicate_rows_do_not_dominate_sample(spark, monkeypatch):
    monkeypatch.setattr(slices, "_MOST_SAMPLES", 1_000)
    df = spark.range(60_000).select(timestamp_seconds("id").alias("ts"))
    always_sampled = df.orderBy(xxhash64("ts")).limit(1)
    duplicates = always_sampled.select(explode(array_repeat("ts", 30_000)).alias("ts"))
    sizes = Counter(
        slice_id
        for _, slice_id in tuples(
            with_slices(df.union(duplicates), [], ["ts"]).distinct()
        )
    )
    assert max(sizes.values()) < 3_000


def test_running_aggregates(spark, series):
    value = col("value")
    large_value = when(value > 47, value)
    aggregates = {
        "sum": RunningAggregate(F.sum, value),
        "max_before": RunningAggregate(F.max, value, exclusive=True),
        "min_ahead": RunningAggregate(F.min, value, backward=True),
        "count": running.running_count(value > 47),
        "previous": running.previous(large_value),
        "following": running.following(large_value),
    }
    expected = []
    for rows in series:
        values = [row[3] for row in rows]
        for i, row in enumerate(rows):
            before = [v for v in values[:i] if v > 47]
            after = [v for v in values[i + 1 :] if v > 47]
            stats = (
                sum(values[: i + 1]),
                max(values[:i], default=None),
                min(values[i:]),
                len(before) + (row[3] > 47),
            )
            expected.append(
                (
                    *row,
                    *stats,
                    before[-1] if before else None,
                    after[0] if after else None,
                )
            )
    assert_rows(
        tuples(
            running.with_running_aggregates(
                create_series_df(spark, series), ["key"], ORDER_COLUMNS, aggregates
            )
        ),
        expected,
    )


def test_trailing_stats_include_ties_and_exclude_window_start(spark, series):
    expected = []
    for rows in series:
        for _, ts, seq, _ in rows:
            values = [
                row[3] for row in rows if ts - timedelta(seconds=60) < row[1] <= ts
            ]
            expected.append((seq, len(values), sum(values), min(values), max(values)))
    result = sliding.with_trailing_stats(
        create_series_df(spark, series), ["key"], "ts", "value", 60
    )
    assert_rows(tuples(result.select("seq", "trailing.*")), expected)


def test_centered_window_spans_slice_boundaries(spark, series):
    expected = [
        (row[2], [other[3] for other in rows[max(0, i - 3) : i + 4]])
        for rows in series
        for i, row in enumerate(rows)
    ]
    result = sliding.with_centered_window(
        create_series_df(spark, series), ["key"], ORDER_COLUMNS, "value", 3
    )
    assert_rows(tuples(result, "seq", "neighbourhood"), expected)


def test_ema_does_not_reset_at_slice_boundaries(spark, series):
    expected = []
    for rows in series:
        ema, prev_ts = rows[0][3], rows[0][1]
        for _, ts, seq, value in rows:
            weight = 0.5 ** ((ts - prev_ts).total_seconds() / 900)
            ema = weight * ema + (1 - weight) * value
            prev_ts = ts
            expected.append((seq, ema))
    result = sliding.with_ema(
        create_series_df(spark, series), ["key"], ORDER_COLUMNS, "value", 900
    )
    assert_rows(tuples(result, "seq", "smoothed"), expected)


@pytest.mark.parametrize(
    ("pick", "on_its_side"), [(min, operator.ge), (max, operator.le)]
)
def test_asof_join_finds_nearest_point_in_either_direction(
    spark, series, pick, on_its_side
):
    points = [list({row[1]: row for row in rows[::9]}.values()) for rows in series[:-1]]
    expected = []
    for key, ts, seq, _ in (row for rows in series for row in rows):
        candidates = [
            point[1:]
            for rows in points
            for point in rows
            if point[0] == key and on_its_side(point[1], ts)
        ]
        expected.append((seq, *pick(candidates, default=(None, None, None))))
    points_df = create_series_df(spark, points).withColumn("at", col("ts"))
    result = asof_join(
        create_series_df(spark, series),
        points_df,
        ["key"],
        col("ts"),
        forward=pick is min,
    )
    assert_rows(tuples(result.select("seq", "match.*")), expected)


def test_lookback_returns_first_non_null_price_within_one_hour(spark):
    cases = {
        "forward, not nearest": ([(-1, 1.0), (300, 2.0), (600, 3.0)], 2.0),
        "from the whole second": ([(0, 4.0), (0.7, 9.0)], 4.0),
        "through the last instant": ([(3_600, 5.0)], 5.0),
        "but no further": ([(3_600.000001, 6.0)], None),
        "ties go to the lowest seq": ([(300, 8.0), (300, 7.0)], 8.0),
        "zero is a price, null is not": ([(1, None), (2, 0.0)], 0.0),
    }
    # The one-hour tolerance window starts at 23:30 and crosses midnight.
    points = [
        (at(s - 1_800), asset, "usd", price)
        for asset, (rows, _) in cases.items()
        for s, price in rows
    ]
    history = frame(
        spark, "price_quotes", [(seq, *point) for seq, point in enumerate(points)]
    )
    quotes = frame(
        spark,
        "price_quotes",
        [(0, at(0.7, hours=23.5), asset, "usd", 1.0) for asset in cases],
    )
    actual = dict(tuples(lookback_price(quotes, history), "asset", "ref_price"))
    assert actual == {asset: price for asset, (_, price) in cases.items()}


def test_each_named_lookback_matches_first_quote_in_its_range(spark, series):
    lookbacks = {"now": 0, "near": 55, "far": 29_410}
    tolerances = {"now": 0, "near": 2, "far": 600}
    expected = []
    for rows in series:
        for _, ts, seq, _ in rows:
            matches = []
            for name, lookback in lookbacks.items():
                lo = ts.replace(microsecond=0) - timedelta(seconds=lookback)
                hi = lo + timedelta(seconds=tolerances[name])
                matches += next(
                    (row[1:] for row in rows if lo <= row[1] <= hi), [None] * 3
                )
            expected.append((seq, *matches))
    quotes = (
        create_series_df(spark, series)
        .toDF("asset", "ts", "seq", "price")
        .withColumn("currency", lit("usd"))
    )
    columns = [
        f"{name}_{field}" for name in lookbacks for field in ("ts", "seq", "price")
    ]
    assert_rows(
        tuples(lookback_price(quotes, quotes, lookbacks, tolerances), "seq", *columns),
        expected,
    )


def test_quotes_are_not_shuffled_once_per_horizon(spark):
    num_rows = 20_000
    times = spark.range(num_rows).select(
        col("id").alias("seq"), timestamp_millis(col("id") * 10).alias("ts")
    )
    quotes = times.withColumns(
        {"asset": lit("a"), "currency": lit("usd"), "price": col("seq") + 1.0}
    )
    shuffle_records = collect_task_metrics(
        spark, lambda: horizon_returns(quotes).toArrow(), "shuffleWriteRecords"
    )
    # Quotes are shuffled once for deduplication and once for the as-of join, plus a few lookup points per second.
    assert num_rows <= sum(shuffle_records) < 2.1 * num_rows


def make_evenly_spaced_quotes(spark, num_rows, gap_s):
    """Build quotes alternating between two asset/currency pairs, as Spark would drop constant grouping keys."""
    asset = (col("id") % 2).cast("string")
    ts = timestamp_seconds(col("id") * gap_s)
    quotes = spark.range(num_rows).select(
        "id", ts, asset, concat(asset, asset), col("id") + 1.0
    )
    return quotes.toDF("seq", "ts", "asset", "currency", "price")


def max_partition_rows(df):
    return max(
        Counter(tuples(df.withColumn("task", spark_partition_id()), "task")).values()
    )


def test_sparse_quotes_share_one_shuffle_for_deduplication_and_history(
    spark, configure
):
    configure(TASK_ROWS_SETTING, 2_000)
    num_rows = 30_000
    quotes = make_evenly_spaced_quotes(spark, num_rows, gap_s=10)
    shuffle_records = collect_task_metrics(
        spark, lambda: horizon_returns(quotes).toArrow(), "shuffleWriteRecords"
    )
    # After the shared shuffle, the as-of join shuffles each quote plus a lookup point for each of the three horizons.
    assert num_rows <= sum(shuffle_records) < 5.5 * num_rows


@pytest.mark.parametrize(("rows_per_task", "scans"), [(2_000, 4), (500_000, 5)])
def test_history_is_not_scanned_or_aggregated_once_per_horizon(
    spark, configure, output, rows_per_task, scans
):
    configure(TASK_ROWS_SETTING, rows_per_task)
    num_rows = 20_000
    make_evenly_spaced_quotes(spark, num_rows, gap_s=10).write.parquet(output)
    quotes = spark.read.parquet(output)
    assert (
        sum(
            collect_task_metrics(
                spark, lambda: horizon_returns(quotes).toArrow(), "inputRecords"
            )
        )
        <= scans * num_rows
    )
    # Quotes and lookup points are read once for the slices' initial values and once for the as-of join,
    # which then sorts each quote along with three points.
    assert (
        sum(
            collect_task_metrics(
                spark, lambda: horizon_returns(quotes).toArrow(), "shuffleReadRecords"
            )
        )
        < 8.5 * num_rows
    )


def test_more_lookbacks_produce_smaller_partitions(spark, configure):
    configure(TASK_ROWS_SETTING, 3_000)
    assert (
        max_partition_rows(
            partition_by_time_bucket(
                make_evenly_spaced_quotes(spark, 30_000, gap_s=60), lookbacks=3
            )
        )
        < 1_500
    )


def test_equal_length_lookbacks_use_separate_tolerances(spark):
    quotes = frame(
        spark,
        "price_quotes",
        [(1, at(5), "a", "usd", 1.0), (2, at(60), "a", "usd", 2.0)],
    )
    result = lookback_price(
        quotes, quotes, {"tight": 60, "loose": 60}, {"tight": 1, "loose": 10}
    )
    assert tuples(result, "seq", "tight_seq", "loose_seq") == [
        (1, None, None),
        (2, None, 1),
    ]


@pytest.mark.parametrize("rows_per_task", [3, 500_000])
def test_horizon_returns_handles_nulls_duplicates_and_empty_input(
    spark, configure, rows_per_task
):
    configure(TASK_ROWS_SETTING, rows_per_task)
    expected = [
        (1, at(), "a", "usd", 1.0, None, None, None),
        (2, at(hours=48), "a", "usd", 2.0, None, None, None),
        (3, at(hours=71), "a", "usd", 4.0, None, 1.0, 3.0),
        (4, at(hours=72), "a", "usd", 8.0, 1.0, 3.0, 7.0),
        (4, at(hours=73), "a", "usd", 4.0, -0.5, None, None),
        (5, None, "a", "usd", 9.0, None, None, None),
        (6, at(), None, "usd", 2.0, None, None, None),
        (7, at(hours=1), None, "usd", 3.0, 0.5, None, None),
        (8, at(hours=1), "usd", None, 5.0, None, None, None),
    ]
    invalid_rows = [
        (0, at(), "a", "usd", price)
        for price in (None, 0.0, -1.0, float("nan"), float("inf"))
    ]
    quotes = frame(
        spark, "price_quotes", [row[:5] for row in expected] * 2 + invalid_rows
    )
    assert_rows(tuples(horizon_returns(quotes)), expected)
    assert tuples(horizon_returns(frame(spark, "price_quotes", []))) == []


def test_long_series_scales_beyond_configured_shuffle_partitions(spark, configure):
    configure(TASK_ROWS_SETTING, 2_000)
    result = running.with_running_aggregates(
        make_evenly_spaced_quotes(spark, 100_000, 1),
        ["asset"],
        ORDER_COLUMNS,
        {"n": running.running_count()},
    )
    assert max_partition_rows(result) < 8_000


def test_burst_is_distributed_across_partitions(spark, configure):
    configure(TASK_ROWS_SETTING, 2_000)
    assert (
        max_partition_rows(
            partition_by_time_bucket(
                make_evenly_spaced_quotes(spark, 40_000, gap_s=0).repartition(8)
            )
        )
        < 8_000
    )


@pytest.mark.parametrize("name", ["multi_horizon_returns", "lookback_price"])
def test_smaller_partitions_do_not_change_lookback_results(
    spark, configure, sample_dir, name
):
    configure(TASK_ROWS_SETTING, 2_500)
    assert_same_table(
        named_queries()[name](spark, sample_dir), stated(name, sample_dir)
    )


@pytest.mark.parametrize(("max_age_s", "last_minute"), [(None, 3), (300, 7), (270, 6)])
def test_sample_and_hold_forward_fills_latest_value_until_stale(
    spark, max_age_s, last_minute
):
    readings = frame(
        spark,
        SERIES_SCHEMA,
        [("k", at(10), 3, 1.0), ("k", at(50), 2, 2.0), ("k", at(150), 1, 3.0)],
    )
    resampled = tuples(
        sample_and_hold(readings, ["key"], ORDER_COLUMNS, 60, max_age_s),
        "sample_ts",
        "value",
    )
    assert resampled == [
        (at(minutes=minute), 2.0 if minute < 3 else 3.0)
        for minute in range(1, last_minute + 1)
    ]


def test_explode_range_expands_multi_chunk_ranges_and_drops_empty_ranges(spark):
    ranges = frame(spark, "first long, last long", [(-5, 25_000), (3, 2)])
    numbers = tuples(explode_range(ranges, col("first"), col("last"), "n"), "n")
    assert numbers == [(n,) for n in range(-5, 25_001)]


def test_median_is_exact_regardless_of_sketch_bounds(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.uniform(-5, 5) for _ in range(size)]
        for size in (1, 2, 3, 40, 41, 42, 43, 5_000, 5_001)
    }
    groups |= {-1: [1.0] * 500 + [2.0] * 500, -2: [7.0] * 300}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        frame(spark, "key long, value double", rows).repartition(5),
        ["key"],
        "value",
        "m",
        20,
    )
    assert_rows(
        tuples(medians),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )
