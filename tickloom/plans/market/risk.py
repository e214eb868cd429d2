"""Volatility, drawdowns and correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.clock import utc_day
from tickloom.operators.picking import earliest
from tickloom.operators.quotes import (
    PAIR,
    QUOTE_ORDER,
    clean_quotes,
    hourly_returns,
    filter_usd,
    watched,
)
from tickloom.operators.running import RunningAggregate, with_running_aggregates
from tickloom.sources.tables import read_table, read_tables


def realised_volatility(quotes: DataFrame) -> DataFrame:
    """Compute the root sum of squares of hourly log returns and the largest absolute return, per pair and day."""
    log_return = col("log_return")
    return (
        hourly_returns(quotes)
        .groupBy(*PAIR, utc_day("hour_start").alias("day"))
        .agg(
            count("*").cast("int").alias("hours"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown and the time at which the price recovered to the prior peak.

    A drawdown episode (``spell``) starts after a quote at the running peak and runs through the next such
    quote. It contains both the trough and its recovery, so no second pass over the quotes is needed.
    """
    price = col("price")
    last_peak_key = struct(price, *QUOTE_ORDER)
    first_peak_key = struct((-price).alias("negated_price"), "ts")
    peaks = {
        "visit": RunningAggregate(F.max, last_peak_key, exclusive=True),
        "first_visit": RunningAggregate(F.min, first_peak_key),
    }
    episodes = with_running_aggregates(
        clean_quotes(quotes), PAIR, QUOTE_ORDER, peaks
    ).select(
        *PAIR,
        *QUOTE_ORDER,
        "price",
        coalesce("visit.seq", "seq").alias("spell"),
        (price / greatest("visit.price", price) - 1).alias("fall"),
        greatest("visit.price", price).alias("peak_price"),
        col("first_visit.ts").alias("peak_ts"),
        when(price >= col("visit.price"), col("ts")).alias("recovered_ts"),
    )
    trough_order = ["fall", *QUOTE_ORDER]
    troughs = earliest(
        episodes, [*PAIR, "spell"], trough_order, recovered_ts=F.min("recovered_ts")
    )
    return earliest(troughs, PAIR, trough_order).select(
        *PAIR,
        F.abs("fall").alias("drawdown"),
        "peak_ts",
        "peak_price",
        col("ts").alias("trough_ts"),
        price.alias("trough_price"),
        "recovered_ts",
    )


def benchmark_correlations(
    quotes: DataFrame, watchlist: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Compute the correlation and beta of each asset's hourly USD returns against each watchlist asset.

    Each hour has at most one return per watchlist asset, so the join grows linearly with the number of assets.
    """
    returns = hourly_returns(filter_usd(quotes))
    benchmarks = hourly_returns(watched(filter_usd(quotes), watchlist)).select(
        col("asset").alias("benchmark"),
        "hour_start",
        col("log_return").alias("benchmark_return"),
    )

    def variance_or_null(column: str) -> Column:
        return when(F.min(column) < F.max(column), var_pop(column))

    covariance = covar_pop("log_return", "benchmark_return")
    stddev_product = sqrt(
        variance_or_null("log_return") * variance_or_null("benchmark_return")
    )
    return (
        returns.join(benchmarks, "hour_start")
        .filter(col("asset") != col("benchmark"))
        .groupBy("asset", "benchmark")
        .agg(
            count("*").alias("hours"),
            try_divide(covariance, stddev_product).alias("correlation"),
            try_divide(covariance, variance_or_null("benchmark_return")).alias("beta"),
        )
        .filter(col("hours") >= min_hours)
    )


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily realised volatility."""
    return realised_volatility(read_table(spark, data_dir, "price_quotes"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's maximum drawdown over the whole archive."""
    return max_drawdowns(read_table(spark, data_dir, "price_quotes"))


def asset_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's correlation and beta against each watchlist asset."""
    return benchmark_correlations(
        *read_tables(spark, data_dir, "price_quotes", "watchlist")
    )
