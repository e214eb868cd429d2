"""Ethereum address activity, display name history and fee statistics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tickloom.functions.clock import utc_day
from tickloom.functions.text import lower_ascii, strip
from tickloom.operators import ethereum
from tickloom.operators.quantiles import exact_median
from tickloom.operators.running import running_count, previous, with_running_aggregates
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.scratch import materialize, create_scratch_dir
from tickloom.sources.tables import read_table

_TRACKED_RECIPIENTS = 10_000


def address_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction counts, amounts, fees, counterparties and block range per address.

    Pre-aggregating by address pair gives an exact counterparty count without a count distinct.
    """
    is_sender = col("is_sender")

    def by_side(
        sender_value: Column | float, recipient_value: Column | float
    ) -> Column:
        return when(is_sender, sender_value).otherwise(recipient_value)

    metrics = {
        "sent": by_side(1, 0),
        "received": by_side(0, 1),
        "amount_sent": by_side(col("amount"), 0.0),
        "amount_received": by_side(0.0, col("amount")),
        "fees_paid": by_side(col("fee"), 0.0),
    }
    sender = col("from_id")
    recipient = col("to_id")
    return (
        transactions.withColumn("is_sender", explode(lit([True, False])))
        .groupBy(
            by_side(sender, recipient).alias("address"),
            by_side(recipient, sender).alias("other"),
        )
        .agg(
            *(F.sum(metric).alias(name) for name, metric in metrics.items()),
            F.min("blockno").alias("first_block"),
            F.max("blockno").alias("last_block"),
        )
        .groupBy("address")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            count_if(col("other") != col("address")).alias("counterparties"),
            F.min("first_block").alias("first_block"),
            F.max("last_block").alias("last_block"),
        )
    )


def build_name_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each address's display name, with each version valid until the next begins."""
    sides = [
        struct(
            lower_ascii(f"{side}_id").alias("address"),
            col(f"{side}_name").alias("name"),
        )
        for side in ("from", "to")
    ]
    order_by = [*ethereum.OBSERVATION_ORDER, "side"]
    parties = observations.select(
        *ethereum.OBSERVATION_ORDER, posexplode(array(*sides)).alias("side", "party")
    )
    names = materialize(parties.select(*order_by, "party.*").filter(col("name") != ""))
    lagged = materialize(
        with_running_aggregates(
            names, ["address"], order_by, {"before": previous(col("name"))}
        )
    )
    is_renamed = ~col("name").eqNullSafe(col("before"))
    versions = (
        with_running_aggregates(
            lagged, ["address"], order_by, {"version": running_count(is_renamed)}
        )
        .groupBy("address", col("version").cast("int").alias("version"), "name")
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("observations"))
    )
    # Copy each version into its predecessor's group, so its valid_from becomes the predecessor's valid_to.
    is_same_version = col("ends") == col("version")
    return (
        versions.withColumn("ends", explode(array("version", col("version") - 1)))
        .filter(col("ends") > 0)
        .groupBy("address", "ends")
        .agg(
            F.max(when(is_same_version, col("name"))).alias("name"),
            F.min("valid_from").alias("valid_from"),
            F.max(when(~is_same_version, col("valid_from"))).alias("valid_to"),
            F.max(when(is_same_version, col("observations"))).alias("observations"),
        )
        .withColumnRenamed("ends", "version")
    )


def store_name_directory(pages: DataFrame, output: str) -> DataFrame:
    """Rebuild the name history table. Late-arriving pages can renumber versions, so it is fully overwritten."""
    table = KeyedTable(pages.sparkSession, f"{output}/names", ["address", "version"])
    table.overwrite(build_name_history(ethereum.parse_observations(pages)))
    return table.read()


def method_fees(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction counts, value and fees by day and method, trimming and lowercasing method names."""
    keys = ["day", "method"]
    method = lower_ascii(strip(col("method"))).alias("method")
    calls = materialize(
        transactions.select(
            utc_day("first_seen").alias("day"), method, "from_id", "value_usd", "fee"
        )
    )
    totals = calls.groupBy(*keys).agg(
        count("*").alias("transactions"),
        count_distinct("from_id").alias("senders"),
        F.sum("value_usd").alias("total_value_usd"),
        F.sum("fee").alias("total_fee"),
    )
    return (
        totals.join(exact_median(calls, keys, "fee", "median_fee"), keys)
        .join(calls.groupBy("day").count(), "day")
        .withColumn("share", col("transactions") / col("count"))
        .drop("count")
    )


def find_frequent_recipients(
    transactions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find addresses that receive at least ``min_share`` of all transactions, using a frequent-items sketch.

    The sketch has a fixed size and a count error below 0.04% of the total. A threshold of 75% of
    ``min_share`` therefore yields no false negatives for shares down to 0.2%.
    """
    cutoff = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        col("to_id"),
        lit(math.ceil(1 / cutoff)),
        lit(_TRACKED_RECIPIENTS),
    )
    return (
        transactions.agg(top_k.alias("top"), count("*").alias("total"))
        .select(inline("top"), "total")
        .toDF("address", "received", "total")
        .filter(col("received") >= cutoff * col("total"))
    )


def eth_address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an activity profile for every address."""
    return address_profiles(
        ethereum.transactions(read_table(spark, data_dir, "eth_pages"))
    )


def eth_address_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the versioned history of address display names."""
    return store_name_directory(
        read_table(spark, data_dir, "eth_pages"), create_scratch_dir(spark, "ethereum")
    )


def eth_method_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction and fee statistics per method."""
    return method_fees(ethereum.transactions(read_table(spark, data_dir, "eth_pages")))


def approx_busy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses receive at least 1% of all transactions."""
    return find_frequent_recipients(
        ethereum.transactions(read_table(spark, data_dir, "eth_pages"))
    )
