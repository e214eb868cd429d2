"""24-hour price changes per poll, and reconciliation of the two reference price sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tickloom.functions.clock import utc_day
from tickloom.functions.prices import is_valid_price, price_performance
from tickloom.operators import polls
from tickloom.operators.asof import lookback_price
from tickloom.operators.quotes import PAIR, with_price_changes
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_table, read_tables


def polled_prices(spot: DataFrame, history: DataFrame) -> DataFrame:
    """Join each spot price to the 24-hour reference price fetched by the same poll."""
    return polls.attach_reference(
        polls.parse_spot_prices(spot), polls.first_price(history)
    )


def compare_lookback_sources(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reconcile response and archive reference prices per pair and day: coverage and maximum relative difference."""
    response_price = col("response_price")
    archive_price = col("ref_price")
    in_response = is_valid_price(response_price).eqNullSafe(True)
    in_archive = is_valid_price(archive_price).eqNullSafe(True)
    return (
        lookback_price(
            prices.select(*PAIR, "ts", col("ref_price").alias("response_price")), quotes
        )
        .groupBy(*PAIR, utc_day("ts").alias("day"))
        .agg(
            count("*").alias("polls"),
            count_if(in_response & in_archive).alias("in_both"),
            count_if(in_response & ~in_archive).alias("response_only"),
            count_if(~in_response & in_archive).alias("archive_only"),
            count_if(~in_response & ~in_archive).alias("in_neither"),
            F.max(
                when(
                    in_response & in_archive,
                    F.abs(price_performance(response_price, archive_price)),
                )
            ).alias("max_gap"),
        )
    )


def first_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour reference price fetched by each poll, per pair."""
    return polls.first_price(read_table(spark, data_dir, "history_responses"))


def attach_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polled price with its timestamp and 24-hour reference price."""
    return polled_prices(
        *read_tables(spark, data_dir, "spot_responses", "history_responses")
    )


def poll_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour difference, return and hourly growth of every polled price."""
    return with_price_changes(attach_reference(spark, data_dir).drop("ts"))


def lookback_route_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and discrepancies between history responses and the quote archive, per pair and day."""
    prices = materialize(
        attach_reference(spark, data_dir).select(*PAIR, "ts", "ref_price")
    )
    return compare_lookback_sources(prices, read_table(spark, data_dir, "price_quotes"))
