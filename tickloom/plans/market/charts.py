"""Time series for price charts: OHLC candles, averages, rolling ranges and basket values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    unix_micros,
    zeroifnull,
)

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    period_start,
)
from tickloom.operators.candles import (
    quotes_to_candles,
    finalize_candles,
    merge_candles,
)
from tickloom.operators.quotes import (
    PAIR,
    QUOTE_ORDER,
    clean_quotes,
    filter_valid_quotes,
    watched,
)
from tickloom.operators.resample import sample_and_hold
from tickloom.operators.running import following, with_running_aggregates
from tickloom.operators.sliding import with_ema, with_trailing_stats
from tickloom.sources.tables import read_table, read_tables, get_time_range

RESOLUTIONS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def candles(quotes: DataFrame) -> DataFrame:
    """Build candles at every resolution. Each is rolled up from the next finer one, so quotes are read once."""
    level = quotes_to_candles(clean_quotes(quotes), col("ts").alias("period_start"))
    levels = []
    for name, seconds in RESOLUTIONS.items():
        level = merge_candles(
            level, period_start("period_start", seconds).alias("period_start")
        )
        levels.append(
            level.select(
                *PAIR, lit(name).alias("resolution"), *level.drop(*PAIR).columns
            )
        )
    return finalize_candles(reduce(DataFrame.unionByName, levels))


def time_weighted_averages(quotes: DataFrame) -> DataFrame:
    """Compute each pair's hourly TWAP, weighting each price by the time to the next quote, capped at an hour."""
    deduplicated = (
        filter_valid_quotes(quotes)
        .groupBy(*PAIR, "ts")
        .agg(max_by("price", "seq").alias("price"))
    )
    intervals = with_running_aggregates(
        deduplicated, PAIR, ["ts"], {"next_ts": following(col("ts"))}
    )
    quote_hour = period_start("ts", HOUR)
    interval_end = least(
        "next_ts", add_seconds("ts", HOUR), add_seconds("hour_start", HOUR)
    )
    micros = col("micros")
    return (
        intervals.withColumn(
            "hour_start", explode(array(quote_hour, add_seconds(quote_hour, HOUR)))
        )
        .withColumn(
            "micros",
            unix_micros(interval_end) - unix_micros(greatest("ts", "hour_start")),
        )
        .filter(micros > 0)
        .groupBy(*PAIR, "hour_start")
        .agg(
            (F.sum(micros) / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(micros * col("price")) / F.sum(micros)).alias("avg_price"),
        )
    )


def trailing_day_range(quotes: DataFrame) -> DataFrame:
    """Add the pair's trailing 24-hour quote count and low, high and mean price to each valid quote."""
    stats = col("trailing")
    return with_trailing_stats(clean_quotes(quotes), PAIR, "ts", "price", DAY).select(
        *quotes.columns,
        stats["count"].alias("quotes_24h"),
        stats["min"].alias("low_24h"),
        stats["max"].alias("high_24h"),
        (stats["sum"] / stats["count"]).alias("mean_24h"),
    )


def smooth_quotes(quotes: DataFrame, half_life_s: int = HOUR) -> DataFrame:
    """Add the pair's exponential moving average to each valid quote."""
    return with_ema(clean_quotes(quotes), PAIR, QUOTE_ORDER, "price", half_life_s)


def basket_values(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Value a basket of one unit of each watchlist asset per currency and minute, using forward-filled prices."""
    watched_quotes = watched(filter_valid_quotes(quotes), watchlist)
    start, end = get_time_range(watched_quotes, "ts")
    # Seed each pair with a null-price quote at the start so it has a row in every minute, even without a price.
    seed_rows = watchlist.withColumn("ts", start).filter(start.isNotNull())
    filled = sample_and_hold(
        watched_quotes.unionByName(seed_rows, allowMissingColumns=True),
        PAIR,
        QUOTE_ORDER,
        until=end,
    )
    return filled.groupBy("currency", "sample_ts").agg(
        F.sum(zeroifnull("price")).alias("total"),
        count("price").cast("int").alias("priced"),
        count_if(isnull("price")).cast("int").alias("unpriced"),
    )


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles for every pair by minute, hour and day."""
    return candles(read_table(spark, data_dir, "price_quotes"))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted average prices, which bursts of quotes do not bias."""
    return time_weighted_averages(read_table(spark, data_dir, "price_quotes"))


def rolling_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour price range and mean at every quote."""
    return trailing_day_range(read_table(spark, data_dir, "price_quotes"))


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an exponential moving average with a one-hour half-life to each valid quote."""
    return smooth_quotes(read_table(spark, data_dir, "price_quotes"))


def basket_value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of the watchlist basket for each minute."""
    return basket_values(*read_tables(spark, data_dir, "price_quotes", "watchlist"))
