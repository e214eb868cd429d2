"""Compare Bitcoin and Ethereum by USD fees and active address counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    when,
    xxhash64,
)

from tickloom.functions.bitcoin import SATOSHIS_PER_COIN
from tickloom.functions.clock import HOUR, add_seconds, utc_day
from tickloom.functions.text import lower_ascii
from tickloom.operators import bitcoin, ethereum
from tickloom.operators.asof import asof_join
from tickloom.operators.quotes import filter_usd, filter_valid_quotes
from tickloom.sources.folders import read_folders, replace_partitions
from tickloom.sources.scratch import materialize, create_scratch_dir
from tickloom.sources.tables import read_tables

# Each chain's name matches the name of the asset its fees are paid in.
BITCOIN, ETHEREUM = CHAINS = ("bitcoin", "ethereum")

# At most 16 KiB per sketch, for a standard error under 1%.
_SKETCH_BITS = 14


def convert_fees_to_usd(
    btc_details: DataFrame,
    eth_transactions: DataFrame,
    quotes: DataFrame,
    max_age_s: int = HOUR,
) -> DataFrame:
    """Convert each fee to USD as of the transaction's first-seen time, ignoring quotes older than ``max_age_s``."""
    fee_btc = col("fee") / SATOSHIS_PER_COIN
    fees = materialize(
        bitcoin.transactions(btc_details, "fee")
        .select(lit(BITCOIN), "txid", "first_seen", fee_btc)
        .union(eth_transactions.select(lit(ETHEREUM), "txid", "first_seen", "fee"))
        .toDF("chain", "txid", "seen_at", "fee_coins")
    )
    prices = (
        filter_valid_quotes(filter_usd(quotes))
        .filter(col("asset").isin(*CHAINS))
        .groupBy(col("asset").alias("chain"), "ts")
        .agg(max_by("price", "seq").alias("price"))
    )
    matched = asof_join(
        fees,
        prices.withColumn("at", col("ts")),
        ["chain"],
        col("seen_at"),
        forward=False,
    )
    price = when(
        col("match.ts") >= add_seconds("seen_at", -max_age_s), col("match.price")
    )
    return matched.select(
        *fees.columns, price.alias("price"), (col("fee_coins") * price).alias("fee_usd")
    )


def store_address_sketches(
    responses: DataFrame, pages: DataFrame, output: str
) -> DataFrame:
    """Write a HyperLogLog sketch of active addresses per chain and day, overwriting the affected partitions."""
    btc_addrs = concat(bitcoin.addresses("vin.prevout"), bitcoin.addresses("vout"))
    eth_addrs = array(lower_ascii("from_id"), lower_ascii("to_id"))
    sketches = (
        bitcoin.parse_valid_details(responses)
        .select(lit(BITCOIN), utc_day("fetched_at"), explode(btc_addrs))
        .union(
            ethereum.parse_observations(pages).select(
                lit(ETHEREUM), utc_day("fetched_at"), explode(eth_addrs)
            )
        )
        .toDF("chain", "day", "address")
        .groupBy("chain", "day")
        .agg(hll_sketch_agg(xxhash64("address"), _SKETCH_BITS).alias("sketch"))
    )
    path = f"{output}/sketches"
    replace_partitions(sketches, path, "chain", "day")
    return read_folders(responses.sparkSession, [path], sketches.schema)


def estimate_addresses_between(
    sketches: DataFrame, start: date, end: date
) -> DataFrame:
    """Estimate distinct addresses per chain over an inclusive date range from stored sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.filter(col("day").between(start, end))
        .groupBy("chain")
        .agg(estimate.alias("addresses"))
    )


def estimate_addresses_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct addresses per chain from stored sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("chain").orderBy("day")
    )
    return sketches.select(
        "chain",
        "day",
        hll_sketch_estimate("sketch").alias("day_addresses"),
        hll_sketch_estimate(cumulative_sketch).alias("addresses_to_date"),
    )


def chain_fees_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD fee of every transaction on both chains."""
    responses, pages, quotes = read_tables(
        spark, data_dir, "btc_tx_responses", "eth_pages", "price_quotes"
    )
    return convert_fees_to_usd(
        bitcoin.parse_valid_details(responses), ethereum.transactions(pages), quotes
    )


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct addresses per chain."""
    responses, pages = read_tables(spark, data_dir, "btc_tx_responses", "eth_pages")
    return estimate_addresses_by_day(
        store_address_sketches(responses, pages, create_scratch_dir(spark, "addresses"))
    )
