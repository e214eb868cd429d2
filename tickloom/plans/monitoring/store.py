"""Build the metric store from the readings of all jobs, and downsample it for long-range charts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct

from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    add_seconds,
    next_grid_index,
    period_start,
    utc_day,
)
from tickloom.functions.numbers import is_finite
from tickloom.operators import resample, series
from tickloom.operators.documents import accepted
from tickloom.operators.metrics import validate_metrics, decode_metrics, unpivot_metrics
from tickloom.operators.picking import latest_by_key
from tickloom.operators.series import SAMPLE_ORDER, SERIES, STALE_AFTER_S
from tickloom.operators.ticks import batch_total, decode_ticks
from tickloom.sources import folders
from tickloom.sources.scratch import create_scratch_dir
from tickloom.sources.tables import read_table, read_tables
from tickloom.sources.topics import MESSAGE_ORDER

# Labels of the monitored jobs, and the instance label for single-instance jobs.
BROKER_JOB = "kafka"
PRODUCER_JOB = "crypto_producer"
METRICS_JOB = "spark_consumer"
CONSUMER_JOB = "processed_data_consumer"
DEFAULT_INSTANCE = "main"

SAMPLED_TABLES = ("metric_samples", "producer_log", "tick_messages", "metric_messages")


def job_readings(
    samples: DataFrame, log: DataFrame, ticks: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return the last value of each of the four jobs' metrics for every minute in which it was updated.

    A scrape never observes intermediate values, so each job is reduced to minute granularity before unpivoting.
    """
    minute = next_grid_index("ts", MINUTE).alias("minute")
    broker_samples = (
        series.drop_null_samples(samples)
        .filter(col("job") == BROKER_JOB)
        .select("*", minute)
    )
    counters = series.counters_by_step(log, MINUTE).unpivot(
        ["instance", "ts"], None, "metric", "sample_value"
    )
    minute_end = add_seconds(period_start("ts", MINUTE), MINUTE).alias("ts")
    totals = batch_total(decode_ticks(ticks), minute_end).unpivot(
        "ts", "total_usd", "metric", "sample_value"
    )
    gauge_updates = (
        accepted(validate_metrics(metrics)).drop("payload").select("*", minute)
    )
    gauges = unpivot_metrics(latest_by_key(gauge_updates, ["minute"], MESSAGE_ORDER))
    by_job = {
        BROKER_JOB: latest_by_key(broker_samples, ["minute", *SERIES], SAMPLE_ORDER),
        PRODUCER_JOB: counters,
        METRICS_JOB: totals.withColumn("instance", lit(DEFAULT_INSTANCE)),
        CONSUMER_JOB: gauges.withColumn("instance", lit(DEFAULT_INSTANCE)),
    }
    return series.union_series(by_job)


def collect_samples(
    samples: DataFrame,
    log: DataFrame,
    ticks: DataFrame,
    metrics: DataFrame,
    output: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write per-minute samples of all jobs' metrics to one store, overwriting the affected date partitions.

    To reprocess specific dates, pass them in ``days`` instead of filtering the input: counters accumulate from
    process start, and a value forward-filled past midnight would also overwrite the next date's partition.
    """
    filled = resample.sample_and_hold(
        job_readings(samples, log, ticks, metrics),
        SERIES,
        ["ts"],
        MINUTE,
        STALE_AFTER_S,
    )
    input_times = reduce(
        DataFrame.union,
        (source.select("ts") for source in (samples, log, ticks, metrics)),
    )
    if days:
        filled = filled.filter(utc_day("sample_ts").isin(*days))
        input_times = input_times.filter(utc_day("ts").isin(*days))
    minute_samples = filled.select(*SERIES, "sample_ts", "sample_value")
    return folders.write_samples(
        minute_samples, f"{output}/samples", covering=input_times
    )


def regular_samples(
    samples: DataFrame, step_s: int = MINUTE, max_age_s: int = STALE_AFTER_S
) -> DataFrame:
    """Resample all series to one grid, forward-filling each value until the next or until it is ``max_age_s`` old."""
    filled = resample.sample_and_hold(
        series.drop_null_samples(samples), SERIES, SAMPLE_ORDER, step_s, max_age_s
    )
    return filled.select(
        *SERIES, "sample_ts", "sample_value", col("ts").alias("source_ts")
    )


def downsample(
    samples: DataFrame, output: str, steps_s: Sequence[int] = (5 * MINUTE, HOUR)
) -> DataFrame:
    """Write summaries of the finite samples at each resolution, overwriting the affected date partitions."""
    periods = [
        struct(
            lit(step).alias("step_seconds"),
            period_start("ts", step).alias("period_start"),
        )
        for step in steps_s
    ]
    summaries = (
        series.deduplicate_samples(samples)
        .filter(is_finite("sample_value"))
        .select("*", inline(array(*periods)))
        .groupBy(*SERIES, "step_seconds", "period_start")
        .agg(
            count("*").alias("samples"),
            F.min("sample_value").alias("min_value"),
            F.max("sample_value").alias("max_value"),
            F.sum("sample_value").alias("sum_value"),
            max_by("sample_value", "ts").alias("last_value"),
        )
    )
    input_times = samples.select("ts")
    return folders.replace_date_partitions(
        summaries,
        f"{output}/summaries",
        "period_start",
        input_times,
        within=["step_seconds"],
    )


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four jobs' last readings per minute, labelled by job."""
    return job_readings(*read_tables(spark, data_dir, *SAMPLED_TABLES))


def collect_metric_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store of per-minute samples from all four jobs."""
    return collect_samples(
        *read_tables(spark, data_dir, *SAMPLED_TABLES),
        create_scratch_dir(spark, "store"),
    )


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the scraped series to a one-minute grid."""
    return regular_samples(read_table(spark, data_dir, "metric_samples"))


def write_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples by series and timestamp, write them partitioned by date and return the stored rows."""
    samples = series.deduplicate_samples(read_table(spark, data_dir, "metric_samples"))
    return folders.write_samples(samples, create_scratch_dir(spark, "store"), "ts")


def sample_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the six price gauges to a one-minute grid, forward-filling with no staleness limit."""
    readings = decode_metrics(read_table(spark, data_dir, "metric_messages"))
    return resample.sample_and_hold(readings, ["metric"], MESSAGE_ORDER).select(
        "metric", "sample_ts", "sample_value"
    )


def downsample_metric_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every series to five-minute and hourly summaries."""
    return downsample(
        read_table(spark, data_dir, "metric_samples"),
        create_scratch_dir(spark, "store"),
    )
