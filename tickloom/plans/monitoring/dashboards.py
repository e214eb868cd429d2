"""Dashboard queries: recent samples of selected metrics and the current value of each series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, when
from pyspark.sql.types import StructType

from tickloom.functions.clock import DAY, MINUTE, seconds_between
from tickloom.operators import series
from tickloom.operators.metrics import GAUGES
from tickloom.sources.folders import read_date_partitions
from tickloom.sources.schemas import TABLE_SCHEMAS
from tickloom.sources.tables import read_table, get_time_range


class Panel(NamedTuple):
    """A dashboard panel that charts a set of metrics over a trailing window."""

    metrics: Sequence[str]
    span_s: int = 30 * MINUTE


# The panels of the price, result and monitoring dashboards.
PANELS = {
    "performance": Panel(["btc_performance", "eth_performance"]),
    "growth": Panel(["btc_growth", "eth_growth"]),
    "diff": Panel(["btc_diff", "eth_diff"]),
    "result": Panel(["total_usd"], 5 * MINUTE),
    "errors": Panel(["errors_sending_total"]),
    "sent": Panel(["messages_sent_total"]),
    "scrape": Panel(["scrape_duration_seconds"]),
}


def query_panels(
    samples: DataFrame, panels: Mapping[str, Panel], end: datetime | None = None
) -> DataFrame:
    """Select every panel's samples up to ``end`` (default: the latest sample timestamp) in one filtered scan."""
    end_ts = get_time_range(samples, "ts")[1] if end is None else lit(end)
    metric_names = [name for panel in panels.values() for name in panel.metrics]
    recent = series.deduplicate_samples(
        series.select_series(
            samples,
            metric_names,
            end_ts,
            max(panel.span_s for panel in panels.values()),
        )
    )
    panel_matches = [
        when(
            col("metric").isin(*metrics) & (seconds_between("ts", end_ts) <= span_s),
            name,
        )
        for name, (metrics, span_s) in panels.items()
    ]
    return recent.select(
        explode(array_compact(array(*panel_matches))).alias("panel"), *recent.columns
    )


def chart(
    samples: DataFrame,
    metrics: Sequence[str],
    span_s: int = 30 * MINUTE,
    end: datetime | None = None,
) -> DataFrame:
    """Select samples of the given metrics over a trailing window, as a single ad hoc panel."""
    return query_panels(samples, {"chart": Panel(metrics, span_s)}, end).drop("panel")


def chart_store(
    spark: SparkSession,
    store: str,
    metrics: Sequence[str],
    end: datetime,
    span_s: int = 30 * MINUTE,
) -> DataFrame:
    """Query the given metrics from a metric store, reading only the date partitions in the time range."""
    start_date, end_date = (
        ts.astimezone(UTC).date() for ts in (end - timedelta(seconds=span_s), end)
    )
    days = (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    )
    samples = read_date_partitions(
        spark, store, StructType.fromDDL(TABLE_SCHEMAS["metric_samples"]), days
    )
    return chart(samples, metrics, span_s, end)


def current_values(
    samples: DataFrame, stale_after_s: int = series.STALE_AFTER_S
) -> DataFrame:
    """Return each series' latest value, its age relative to the table's latest timestamp, and a staleness flag."""
    max_ts = samples.agg(F.max("ts")).scalar()
    with_age = series.latest_values(samples).withColumn(
        "age_seconds", seconds_between("ts", max_ts)
    )
    return with_age.withColumn("stale", col("age_seconds") >= stale_after_s)


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query all seven panels as of the latest sample."""
    return query_panels(read_table(spark, data_dir, "metric_samples"), PANELS)


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the last 24 hours of samples for the six price gauges."""
    return chart(read_table(spark, data_dir, "metric_samples"), GAUGES, DAY)


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample of each series."""
    return series.latest_values(read_table(spark, data_dir, "metric_samples"))


def latest_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of each series with a staleness flag."""
    return current_values(read_table(spark, data_dir, "metric_samples"))
