"""Price changes of archived quotes over lookback periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, struct, when

from tickloom.functions import clock
from tickloom.functions.prices import HOURS_PER_DAY, is_valid_price, price_performance
from tickloom.operators import asof
from tickloom.operators.picking import latest_by_key
from tickloom.operators.quotes import (
    PAIR,
    QUOTE_ORDER,
    clean_quotes,
    filter_usd,
    filter_valid_quotes,
    with_price_changes,
)
from tickloom.sources.tables import read_table


def join_daily_references(quotes: DataFrame) -> DataFrame:
    """Match each distinct quote to its reference quote from 24 hours earlier with an as-of self-join."""
    history = asof.partition_by_time_bucket(quotes)
    return asof.lookback_price(history.distinct().drop("_stretch"), history)


def daily_changes(quotes: DataFrame) -> DataFrame:
    """Return each distinct quote with its 24-hour reference price, difference, return and hourly growth."""
    return with_price_changes(join_daily_references(quotes).drop("ref_seq"))


def horizon_returns(quotes: DataFrame, hours: Sequence[int] = (1, 24, 72)) -> DataFrame:
    """Add a ``return_<h>h`` column per horizon to each valid quote, with a tolerance of 1/24 of the horizon.

    All horizons are resolved in a single as-of pass, without expanding quotes into one row per horizon.
    """
    lookbacks = {f"ref_{h}h": h * clock.HOUR for h in hours}
    tolerances = {ref: lookback // HOURS_PER_DAY for ref, lookback in lookbacks.items()}
    history = asof.partition_by_time_bucket(filter_valid_quotes(quotes), len(lookbacks))
    matched = asof.lookback_price(
        clean_quotes(history).drop("_stretch"), history, lookbacks, tolerances
    )
    returns = (
        price_performance(col("price"), col(f"ref_{h}h_price")).alias(f"return_{h}h")
        for h in hours
    )
    return matched.select(*quotes.columns, *returns)


def rank_movers(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by each asset's last 24-hour USD return of the day.

    Quotes in the same second share a reference price, so only the last quote of each second is looked up.
    Spark pushes the limit on ``place`` below the shuffle, so no single task receives all of a day's assets.
    """
    usd_quotes = filter_usd(quotes)
    closes = (
        filter_valid_quotes(usd_quotes)
        .groupBy(clock.period_start("ts", 1).alias("ts"), *PAIR)
        .agg(max_by("price", struct(*QUOTE_ORDER)).alias("price"))
    )
    matched = asof.lookback_price(closes, usd_quotes).filter(
        is_valid_price(col("ref_price"))
    )
    by_day = matched.select(
        "asset", clock.utc_day("ts").alias("day"), "ts", "price", "ref_price"
    )
    performance = price_performance(col("price"), col("ref_price"))
    side = when(performance > 0, "gainer").when(performance < 0, "loser")
    rank = row_number().over(
        Window.partitionBy("day", "side").orderBy(F.abs("performance").desc(), "asset")
    )
    return (
        latest_by_key(by_day, ["asset", "day"], ["ts"])
        .withColumns({"performance": performance, "side": side})
        .filter(col("side").isNotNull())
        .select(
            "day",
            "side",
            rank.alias("place"),
            "asset",
            "price",
            "ref_price",
            "performance",
        )
        .filter(col("place") <= top_n)
    )


def lookback_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour difference, return and hourly growth of every archived quote."""
    return daily_changes(read_table(spark, data_dir, "price_quotes"))


def lookback_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range searched for each quote's reference price."""
    quotes = read_table(spark, data_dir, "price_quotes").select("seq", "ts").distinct()
    return quotes.withColumn("bounds", clock.lookback_bounds("ts")).select(
        "seq", "ts", "bounds.*"
    )


def lookback_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived quote with its 24-hour reference quote."""
    return join_daily_references(read_table(spark, data_dir, "price_quotes"))


def multi_horizon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid quote's return over one hour, one day and three days."""
    return horizon_returns(read_table(spark, data_dir, "price_quotes"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return rank_movers(read_table(spark, data_dir, "price_quotes"))
