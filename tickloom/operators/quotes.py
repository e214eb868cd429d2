"""Transform quotes with schema ``(seq, ts, asset, currency, price)``. Rows with the same ``seq`` are duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, log, max_by, struct, when

from tickloom.functions.clock import HOUR, add_seconds, period_start
from tickloom.functions.prices import is_valid_price, price_changes

PAIR = ["asset", "currency"]
QUOTE_ORDER = ["ts", "seq"]
USD = "usd"


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a finite, positive price, without removing duplicates."""
    return quotes.filter(is_valid_price(col("price")))


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Return the distinct valid quotes. Duplicates are combined map-side, regardless of their number."""
    return filter_valid_quotes(quotes).distinct()


def filter_usd(quotes: DataFrame) -> DataFrame:
    """Keep rows whose currency is exactly ``usd``."""
    return quotes.filter(col("currency") == USD)


def watched(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose pair is on the watchlist, which Spark broadcasts if it is small enough."""
    return quotes.join(watchlist, PAIR, "left_semi").select(*quotes.columns)


def with_price_changes(quotes: DataFrame) -> DataFrame:
    """Add ``diff``, ``performance`` and ``growth`` columns computed from ``price`` and ``ref_price``."""
    return quotes.withColumns(price_changes(col("price"), col("ref_price")))


def hourly_closes(quotes: DataFrame) -> DataFrame:
    """Return the last valid price per pair and UTC hour."""
    return (
        filter_valid_quotes(quotes)
        .groupBy(period_start("ts", HOUR).alias("hour_start"), *PAIR)
        .agg(max_by("price", struct(*QUOTE_ORDER)).alias("close"))
    )


def hourly_returns(quotes: DataFrame) -> DataFrame:
    """Compute the ``log_return`` per pair and hour, where both that hour and the previous one have a close.

    The window processes one row per pair and hour, regardless of quote frequency.
    """
    window = Window.partitionBy(*PAIR).orderBy("hour_start")
    is_consecutive = lag("hour_start").over(window) == add_seconds("hour_start", -HOUR)
    log_return = when(is_consecutive, log(col("close") / lag("close").over(window)))
    return (
        hourly_closes(quotes)
        .select(*PAIR, "hour_start", log_return.alias("log_return"))
        .filter(col("log_return").isNotNull())
    )
