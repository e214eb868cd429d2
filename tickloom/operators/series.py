"""Operators for metric time series, keyed by ``(job, instance, metric)``, and metrics derived from the producer log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from tickloom.functions.clock import add_seconds, next_grid_index
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.picking import latest_by_key
from tickloom.operators.running import running_count, with_running_aggregates

TARGET = ["job", "instance"]
SERIES = [*TARGET, "metric"]
SAMPLE_ORDER = ["ts", "seq"]
STALE_AFTER_S = 300

# Stages recorded in the producer log. Uptime is logged when the producer terminates.
FETCH, SEND, UPTIME = "fetch", "send", "uptime"
STAGES = (FETCH, SEND, UPTIME)
SENT_COUNTER = "messages_sent_total"
ERROR_COUNTER = "errors_sending_total"


def drop_null_samples(samples: DataFrame) -> DataFrame:
    """Drop samples with a null value. NaN values are kept."""
    return samples.filter(col("sample_value").isNotNull())


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate non-null samples by series and timestamp, keeping the latest write."""
    return (
        drop_null_samples(samples)
        .groupBy(*SERIES, "ts")
        .agg(max_by("sample_value", "seq").alias("sample_value"))
    )


def latest_values(samples: DataFrame) -> DataFrame:
    """Return the latest non-null sample per series by event time. Write order only breaks ties."""
    return latest_by_key(drop_null_samples(samples), SERIES, SAMPLE_ORDER).drop("seq")


def select_series(
    samples: DataFrame, metric_names: Sequence[str], end: Column | datetime, span_s: int
) -> DataFrame:
    """Filter samples to the given metrics and the inclusive time range ``[end - span_s, end]``.

    Every predicate compares a stored column with a constant, so it is pushed down to the Parquet scan.
    """
    end = lit(end)
    return samples.filter(
        col("metric").isin(*metric_names)
        & col("ts").between(add_seconds(end, -span_s), end)
    )


def union_series(readings_by_job: Mapping[str, DataFrame]) -> DataFrame:
    """Union the readings of several jobs, labelling each row with its ``job``."""
    columns = ["instance", "metric", "ts", col("sample_value").cast("double")]
    labelled = (
        readings.select(lit(job).alias("job"), *columns)
        for job, readings in readings_by_job.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def delivery_counts() -> list[Column]:
    """Return aggregates that count acknowledged and failed sends in the log, excluding sends with no response."""
    is_send = col("stage") == SEND
    return [
        count_if(is_send & col("ok")).alias(SENT_COUNTER),
        count_if(is_send & ~col("ok")).alias(ERROR_COUNTER),
    ]


def stage_timings(stages: Sequence[str] = STAGES) -> list[Column]:
    """Return aggregates for the count and sum of finite durations logged for each stage."""
    timings = []
    for stage in stages:
        duration = when(col("stage") == stage, finite_or_null(col("duration_s")))
        timings.append(count(duration).alias(f"{stage}_count"))
        timings.append(coalesce(F.sum(duration), lit(0.0)).alias(f"{stage}_seconds"))
    return timings


def counters_after_each_send(log: DataFrame) -> DataFrame:
    """Return the cumulative sent and error counters after each send. Counters start at 0 for each process run."""
    counters = {
        SENT_COUNTER: running_count(col("ok")),
        ERROR_COUNTER: running_count(~col("ok")),
    }
    return with_running_aggregates(
        _distinct_sends(log).drop("stage"), ["instance"], SAMPLE_ORDER, counters
    ).drop("ok")


def counters_by_step(log: DataFrame, step_s: int) -> DataFrame:
    """Return the cumulative counters at the last send of each ``step_s`` interval, without sorting individual sends."""
    grouped_sends = _distinct_sends(log).groupBy(
        "instance", next_grid_index("ts", step_s)
    )
    cumulative_window = Window.partitionBy("instance").orderBy("ts")
    counters = (
        F.sum(name).over(cumulative_window).alias(name)
        for name in (SENT_COUNTER, ERROR_COUNTER)
    )
    return grouped_sends.agg(F.max("ts").alias("ts"), *delivery_counts()).select(
        "instance", "ts", *counters
    )


def _distinct_sends(log: DataFrame) -> DataFrame:
    return (
        log.filter(col("stage") == SEND)
        .select("seq", "instance", "ts", "stage", "ok")
        .distinct()
    )
