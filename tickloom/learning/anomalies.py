"""Fit a baseline for each monitored series and flag anomalous samples.

The monitored signal depends on the metric: the per-second rate for counters, the level for health
metrics, and the first difference for other gauges, since price drift is not anomalous. The model is
a table with one baseline band per series. The bands are quantile-based and therefore robust to outages
and spikes, so they can also be used to score the training samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tickloom.functions.clock import MINUTE, seconds_between
from tickloom.functions.numbers import is_finite
from tickloom.operators.running import previous, with_running_aggregates
from tickloom.operators.series import SERIES, deduplicate_samples
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.scratch import materialize, create_scratch_dir
from tickloom.sources.tables import read_table

_COUNTER_NAME = r"_(total|count|sum|offset)\z"
_HEALTH_METRICS = ("up", "scrape_duration_seconds", "kafka_brokers")
_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# With fewer samples, the outer quantiles would be set by the outliers we want to detect.
_SUFFICIENT_SAMPLES = 40
# Ratio of the 5th-95th percentile range to the interquartile range for a normal distribution.
_IQR_TO_BAND_FACTOR = 2.44
_MIN_RELATIVE_SPREAD, _MIN_SPREAD = 0.01, 1e-9


def derive_signals(samples: DataFrame) -> DataFrame:
    """Return the deduplicated finite samples with their monitored ``signal`` and its ``kind``.

    A decrease in a counter indicates a reset. The increase before the reset is unknown, so no rate is computed.
    """
    metric = col("metric")
    value = col("sample_value")
    prev_sample = col("before")
    finite_df = deduplicate_samples(samples).filter(is_finite(value))
    lagged_df = with_running_aggregates(
        finite_df, SERIES, ["ts"], {"before": previous(struct("ts", value))}
    )
    delta = value - prev_sample["sample_value"]
    elapsed_s = seconds_between(prev_sample["ts"], "ts")
    kind = (
        when(metric.rlike(_COUNTER_NAME), "rate")
        .when(metric.isin(*_HEALTH_METRICS), "level")
        .otherwise("step")
    )
    signal = (
        when(kind == "rate", when(delta >= 0, delta / elapsed_s))
        .when(kind == "level", value)
        .otherwise(delta / sqrt(greatest(elapsed_s / MINUTE, lit(1.0))))
    )
    return (
        lagged_df.withColumns({"kind": kind, "signal": signal})
        .filter(is_finite("signal"))
        .drop("before")
    )


def fit_baseline_bands(signals: DataFrame) -> DataFrame:
    """Compute a baseline band per series, plus one per metric across all targets (rows with a null ``instance``).

    Every series gets a band. With too few samples, the bounds are extrapolated from the quartiles.
    """
    quantiles = percentile_approx("signal", list(_QUANTILES))
    low, first_quartile, median, third_quartile, high = (
        quantiles[i] for i in range(len(_QUANTILES))
    )

    def compute_bound(empirical_bound: Column, quartile: Column) -> Column:
        estimated_bound = median + _IQR_TO_BAND_FACTOR * (quartile - median)
        return when(count("*") >= _SUFFICIENT_SAMPLES, empirical_bound).otherwise(
            estimated_bound
        )

    return signals.groupingSets([SERIES, ["job", "metric"]], *SERIES).agg(
        count("*").alias("samples"),
        compute_bound(low, first_quartile).alias("low"),
        median.alias("expected"),
        compute_bound(high, third_quartile).alias("high"),
    )


def score_signals(signals: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the ``expected`` signal and an anomaly ``score``: the distance outside the band, in band widths.

    Series with too few samples fall back to the metric-level band. The score is null, not zero, for
    metrics missing from ``bands``.
    """
    band_struct = struct("low", "expected", "high")
    series_bands = bands.filter(col("samples") >= _SUFFICIENT_SAMPLES).select(
        *SERIES, band_struct.alias("own")
    )
    metric_bands = bands.filter(isnull("instance")).select(
        "job", "metric", band_struct.alias("shared")
    )
    band = coalesce("own", "shared")
    signal = col("signal")
    width = greatest(
        band["high"] - band["low"],
        F.abs(band["expected"]) * _MIN_RELATIVE_SPREAD,
        lit(_MIN_SPREAD),
    )
    score = when(
        band.isNotNull(),
        greatest(band["low"] - signal, signal - band["high"], lit(0.0)) / width,
    )
    joined_df = signals.join(series_bands, SERIES, "left").join(
        metric_bands, ["job", "metric"], "left"
    )
    return joined_df.select(
        *signals.columns, band["expected"].alias("expected"), score.alias("score")
    )


def detect_anomalies(
    samples: DataFrame, output: str, min_score: float = 3.0
) -> DataFrame:
    """Fit the baseline ``bands`` on all samples, save them, and return the anomalous samples."""
    signals = materialize(derive_signals(samples))
    bands_table = KeyedTable(samples.sparkSession, f"{output}/bands", SERIES)
    bands_table.overwrite(fit_baseline_bands(signals))
    return score_signals(signals, bands_table.read()).filter(col("score") >= min_score)


def learn_series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous samples, such as slow scrapes and error spikes."""
    return detect_anomalies(
        read_table(spark, data_dir, "metric_samples"),
        create_scratch_dir(spark, "model"),
    )
