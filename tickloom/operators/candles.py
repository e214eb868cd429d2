"""Mergeable OHLC candles that support rollups to coarser periods and incremental updates from new quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tickloom.operators.quotes import PAIR, QUOTE_ORDER


def quotes_to_candles(quotes: DataFrame, period: Column) -> DataFrame:
    """Convert each quote to a single-quote candle. ``open`` and ``close`` retain the quote's ordering columns."""
    quote = struct(*QUOTE_ORDER, "price")
    return quotes.select(
        *PAIR,
        period,
        quote.alias("open"),
        col("price").alias("high"),
        col("price").alias("low"),
        quote.alias("close"),
        lit(1).cast("long").alias("quotes"),
    )


def merge_candles(candles: DataFrame, period: Column | str) -> DataFrame:
    """Aggregate to one candle per pair and ``period``. Input candles must cover disjoint sets of quotes."""
    merged = candles.groupBy(period, *PAIR).agg(
        F.min("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("close").alias("close"),
        F.sum("quotes").alias("quotes"),
    )
    return merged.select(*candles.columns)


def finalize_candles(candles: DataFrame) -> DataFrame:
    """Replace the ``open`` and ``close`` structs with their prices. The result can no longer be merged."""
    return candles.withColumns({"open": col("open.price"), "close": col("close.price")})
