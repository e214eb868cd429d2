"""Reports built from the producer log. Duplicate entries with the same ``seq`` are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnull,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.clock import seconds_between, utc_day
from tickloom.functions.numbers import finite_or_null, is_finite
from tickloom.operators import series
from tickloom.operators.quantiles import approx_quantiles
from tickloom.operators.running import running_count, previous, with_running_aggregates
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_table


def stage_report(log: DataFrame) -> DataFrame:
    """Aggregate each stage's outcomes and timings by producer and day, with producer and fleet rollups."""
    ok = col("ok")
    duration = finite_or_null(col("duration_s"))
    additive_aggs = {
        "calls": count("*"),
        "succeeded": count_if(ok),
        "failed": count_if(~ok),
        "unacknowledged": count_if(ok.isNull()),
        "timed": count(duration),
        "total_seconds": F.sum(zeroifnull(duration)),
    }
    keys = ["stage", "producer", "day"]
    level = (
        when(isnull("producer"), "fleet")
        .when(isnull("day"), "producer")
        .otherwise("day")
    )
    mean = try_divide("total_seconds", "timed")
    # Pre-aggregate by day, because the grouping sets triple their input rows.
    return (
        log.distinct()
        .groupBy("stage", "producer", utc_day("ts").alias("day"))
        .agg(
            *(expr.alias(name) for name, expr in additive_aggs.items()),
            F.max(duration).alias("max_seconds"),
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            *(F.sum(name).alias(name) for name in additive_aggs),
            F.max("max_seconds").alias("max_seconds"),
        )
        .select(
            level.alias("level"),
            *keys,
            *additive_aggs,
            mean.alias("mean_seconds"),
            "max_seconds",
        )
    )


def stage_latencies(log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per producer and stage using bounded-size sketches."""
    durations = (
        log.filter(is_finite("duration_s"))
        .select("seq", "producer", "stage", "duration_s")
        .distinct()
    )
    return approx_quantiles(
        durations, ["producer", "stage"], "duration_s", (50, 95, 99)
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    """Number each producer's runs in order, reporting whether each terminated and the downtime before it."""
    runs = (
        log.select("seq", "ts", "producer", "instance", "stage")
        .distinct()
        .groupBy("producer", "instance")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("entries"),
            bool_or(col("stage") == series.UPTIME).alias("died"),
        )
    )
    running_aggs = {"run_no": running_count(), "silent_since": previous(col("last_ts"))}
    downtime = seconds_between("silent_since", greatest("silent_since", "first_ts"))
    return with_running_aggregates(
        materialize(runs), ["producer"], ["first_ts", "instance"], running_aggs
    ).select(
        "producer",
        "instance",
        col("run_no").cast("int"),
        "first_ts",
        "last_ts",
        "entries",
        "died",
        downtime.alias("silent_seconds"),
    )


def running_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative sent and error counters after each send, for charting."""
    return series.counters_after_each_send(read_table(spark, data_dir, "producer_log"))


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the acknowledged and failed sends of each run."""
    return (
        read_table(spark, data_dir, "producer_log")
        .distinct()
        .groupBy("instance")
        .agg(*series.delivery_counts())
    )


def stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the call count and total duration of each stage per run."""
    return (
        read_table(spark, data_dir, "producer_log")
        .distinct()
        .groupBy("instance")
        .agg(*series.stage_timings())
    )


def producer_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successes, failures and timings at day, producer and fleet level."""
    return stage_report(read_table(spark, data_dir, "producer_log"))


def producer_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the process runs of every producer."""
    return summarize_runs(read_table(spark, data_dir, "producer_log"))


def approx_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations of fetches, sends and runs."""
    return stage_latencies(read_table(spark, data_dir, "producer_log"))
