"""Data quality checks for quotes: gaps, price spikes and inconsistent exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    isnull,
    lead,
    shiftright,
    size,
    sort_array,
    when,
)

from tickloom.functions.clock import HOUR, period_index, seconds_between
from tickloom.operators.quantiles import exact_median
from tickloom.operators.quotes import (
    PAIR,
    QUOTE_ORDER,
    USD,
    clean_quotes,
    hourly_closes,
    filter_valid_quotes,
)
from tickloom.operators.sliding import with_centered_window
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_table


def find_gaps(quotes: DataFrame, tolerance_s: int = HOUR) -> DataFrame:
    """Find intervals longer than ``tolerance_s`` in which a pair has no valid quote, up to the table's latest ``ts``.

    No such gap fits inside a time bucket of that length, so each bucket is reduced to its first and last timestamp.
    """
    max_ts = quotes.agg(F.max("ts")).scalar()
    buckets = (
        filter_valid_quotes(quotes)
        .groupBy(*PAIR, period_index("ts", tolerance_s).alias("period"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("gap_start"))
        .withColumn(
            "resumed",
            lead("first_ts").over(Window.partitionBy(*PAIR).orderBy("period")),
        )
        .withColumn("gap_end", coalesce("resumed", max_ts))
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    return buckets.filter(gap_seconds > tolerance_s).select(
        *PAIR,
        "gap_start",
        "gap_end",
        gap_seconds.alias("gap_seconds"),
        isnull("resumed").alias("ongoing"),
    )


def find_spikes(quotes: DataFrame, radius: int = 5, factor: float = 2.0) -> DataFrame:
    """Find quotes that deviate by more than ``factor`` from the rolling median (up to ``radius`` quotes per side)."""
    windowed = with_centered_window(
        clean_quotes(quotes), PAIR, QUOTE_ORDER, "price", radius
    )
    prices = col("neighbourhood")
    count = size("neighbourhood")
    price = col("price")
    median = col("local_median")
    median_expr = (prices[shiftright(count - 1, 1)] + prices[shiftright(count, 1)]) / 2
    # Filter before sorting: in nearly all windows the price range is too narrow to contain a spike.
    return (
        windowed.filter(
            (count >= 3) & (array_max(prices) >= factor * array_min(prices))
        )
        .withColumn("neighbourhood", sort_array(prices))
        .select(*quotes.columns, median_expr.alias("local_median"))
        .filter((price > median * factor) | (price < median / factor))
    )


def exchange_rates(quotes: DataFrame) -> DataFrame:
    """Compute the median and range of the USD exchange rates implied by closing prices, per currency and hour."""
    usd_close = F.max(when(col("currency") == USD, col("close"))).over(
        Window.partitionBy("asset", "hour_start")
    )
    keys = ["currency", "hour_start"]
    implied_rates = materialize(
        hourly_closes(quotes)
        .select(*keys, (col("close") / usd_close).alias("implied"))
        .filter((col("currency") != USD) & col("implied").isNotNull())
    )
    rate_stats = implied_rates.groupBy(*keys).agg(
        F.count("*").alias("assets"),
        F.min("implied").alias("min_rate"),
        F.max("implied").alias("max_rate"),
    )
    return rate_stats.join(
        exact_median(implied_rates, keys, "implied", "rate"), keys
    ).select(*keys, "assets", "rate", "min_rate", "max_rate")


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that exceed the lookback tolerance and therefore need a backfill."""
    return find_gaps(read_table(spark, data_dir, "price_quotes"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier quotes that are likely feed errors."""
    return find_spikes(read_table(spark, data_dir, "price_quotes"))


def implied_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hourly exchange rates from assets quoted in multiple currencies."""
    return exchange_rates(read_table(spark, data_dir, "price_quotes"))
