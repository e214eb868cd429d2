"""Derive hourly rates, mean durations and outages from scraped counters and health checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from tickloom.functions.clock import HOUR, period_start, seconds_between
from tickloom.functions.numbers import is_finite
from tickloom.operators.running import following, previous, with_running_aggregates
from tickloom.operators.series import SERIES, TARGET, deduplicate_samples
from tickloom.sources.tables import read_table


def counter_deltas(
    readings: DataFrame, keys: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Compute the ``counters`` deltas, elapsed time and hour bucket for each reading after a series' first.

    A decrease in any counter indicates a process restart (``is_reset``), so all deltas are then measured from zero.
    """
    with_prev = with_running_aggregates(
        readings, keys, ["ts"], {"before": previous(struct("ts", *counters))}
    )
    prev = col("before")
    is_reset = array_max(array(*(col(name) < prev[name] for name in counters)))
    return with_prev.filter(prev.isNotNull()).select(
        *keys,
        period_start("ts", HOUR).alias("hour_start"),
        seconds_between(prev["ts"], "ts").alias("elapsed"),
        is_reset.alias("is_reset"),
        *(
            when(is_reset, col(name)).otherwise(col(name) - prev[name]).alias(name)
            for name in counters
        ),
    )


def hourly_increases(samples: DataFrame) -> DataFrame:
    """Compute the hourly increase, reset count and per-second rate of every metric ending in ``_total``."""
    readings = deduplicate_samples(
        samples.filter(col("metric").endswith("_total"))
    ).filter(is_finite("sample_value"))
    return (
        counter_deltas(readings, SERIES, ["sample_value"])
        .groupBy(*SERIES, "hour_start")
        .agg(
            F.sum("sample_value").alias("increase"),
            count_if("is_reset").alias("resets"),
            (F.sum("sample_value") / F.sum("elapsed")).alias("per_second"),
        )
    )


def hourly_timer_means(samples: DataFrame) -> DataFrame:
    """Compute each timer's hourly call count, total and mean duration from its ``_count`` and ``_sum`` series."""
    metric = col("metric")
    value = col("sample_value")
    is_count = metric.endswith("_count")
    is_sum = metric.endswith("_sum")
    keys = [*TARGET, "timer"]
    readings = (
        deduplicate_samples(samples.filter(is_count | is_sum))
        .filter(is_finite(value))
        .groupBy(
            *TARGET, regexp_replace(metric, r"_(count|sum)\z", "").alias("timer"), "ts"
        )
        .agg(
            F.max(when(is_count, value)).alias("calls"),
            F.max(when(is_sum, value)).alias("seconds"),
        )
        .dropna()
    )
    return (
        counter_deltas(readings, keys, ["calls", "seconds"])
        .groupBy(*keys, "hour_start")
        .agg(F.sum("calls").alias("calls"), F.sum("seconds").alias("seconds"))
        .withColumn("mean_seconds", try_divide("seconds", "calls"))
    )


def find_outages(samples: DataFrame) -> DataFrame:
    """Group each target's consecutive failed scrapes into outages, keyed by the next successful scrape."""
    checks = deduplicate_samples(samples.filter(col("metric") == "up"))
    is_down = col("sample_value") == 0
    return (
        with_running_aggregates(
            checks,
            TARGET,
            ["ts"],
            {"recovered_at": following(when(~is_down, col("ts")))},
        )
        .filter(is_down)
        .groupBy(*TARGET, "recovered_at")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("last_down_at"),
            count("*").alias("failed_scrapes"),
        )
        .select(*TARGET, "started_at", "last_down_at", "failed_scrapes", "recovered_at")
        .withColumn("outage_seconds", seconds_between("started_at", "recovered_at"))
    )


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counter increases and rates, accounting for counter resets."""
    return hourly_increases(read_table(spark, data_dir, "metric_samples"))


def timer_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fetch and send duration per hour."""
    return hourly_timer_means(read_table(spark, data_dir, "metric_samples"))


def target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a target could not be scraped."""
    return find_outages(read_table(spark, data_dir, "metric_samples"))
