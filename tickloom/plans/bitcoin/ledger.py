"""Bitcoin ledger entries, UTXOs, conflicting spends and balances, using each transaction's latest valid state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    transform,
    try_subtract,
    try_sum,
    when,
)

from tickloom.operators import bitcoin
from tickloom.operators.skew import join_skewed_aggregate
from tickloom.plans.bitcoin.inputs import read_valid_details
from tickloom.sources.scratch import materialize

_OUTPOINT = ["spent_txid", "spent_idx"]


def build_ledger(details: DataFrame) -> DataFrame:
    """Return one row per transaction input and output. Outpoint, sequence and witness are null for outputs."""

    def build_entry(
        side: str, idx: Column, output: Column, tx_input: Column | None = None
    ) -> Column:
        field_map = {
            "spent_txid": "txid",
            "spent_idx": "vout",
            "sequence_no": "sequence",
            "witness": "witness",
        }
        cols = [
            (lit(None) if tx_input is None else tx_input[field]).alias(name)
            for name, field in field_map.items()
        ]
        return struct(
            lit(side).alias("side"),
            idx.alias("idx"),
            *bitcoin.payment_columns(output),
            *cols,
        )

    inputs = transform(
        "vin",
        lambda tx_input, idx: build_entry("in", idx, tx_input["prevout"], tx_input),
    )
    outputs = transform("vout", lambda output, idx: build_entry("out", idx, output))
    entries = concat(inputs, outputs).alias("entries")
    return bitcoin.transactions(details, entries).select("txid", inline("entries"))


def unspent_outputs(details: DataFrame) -> DataFrame:
    """Return confirmed outputs with no confirmed spend (UTXOs), flagging those with a pending spend."""
    outputs = transform(
        "vout",
        lambda output, idx: struct(idx.alias("idx"), *bitcoin.payment_columns(output)),
    )
    transactions = materialize(
        bitcoin.transactions(
            details,
            "confirmed",
            "block_height",
            bitcoin.spent_outputs(),
            outputs.alias("outputs"),
        )
    )
    spends = (
        transactions.select("confirmed", inline("spends"))
        .groupBy(col("spent_txid").alias("txid"), col("spent_idx").alias("idx"))
        .agg(bool_or("confirmed").alias("is_final"))
    )
    return (
        transactions.filter("confirmed")
        .select("txid", inline("outputs"), "block_height")
        .join(spends, ["txid", "idx"], "left")
        .filter(~col("is_final").eqNullSafe(True))
        .withColumn("pending_spend", col("is_final").isNotNull())
        .drop("is_final")
    )


def conflicting_spends(details: DataFrame) -> DataFrame:
    """Return the transactions that spend the same outpoint as another transaction, ignoring coinbase inputs."""
    spends = materialize(
        bitcoin.transactions(details, "fee", "confirmed", bitcoin.spent_outputs())
        .select(inline(array_distinct("spends")), "txid", "fee", "confirmed")
        .filter(~col("is_coinbase"))
        .drop("is_coinbase")
    )
    conflicts = (
        spends.groupBy(*_OUTPOINT)
        .agg(count("*").alias("claimants"))
        .filter(col("claimants") > 1)
    )
    return join_skewed_aggregate(spends, conflicts, _OUTPOINT)


def address_balances(details: DataFrame) -> DataFrame:
    """Return the amounts received and spent per address and block, with a running balance starting at zero.

    Two aggregations with map-side combine reduce even skewed addresses to one row per block before the window.
    """

    def build_entries(outputs_col: str, is_received: bool) -> Column:
        direction = lit(is_received).alias("is_received")
        return transform(
            outputs_col,
            lambda output: struct(*bitcoin.payment_columns(output), direction),
        )

    entries = concat(
        build_entries("vin.prevout", False), build_entries("vout", True)
    ).alias("moves")
    value = col("value")
    is_received = col("is_received")
    amounts = {
        "received": when(is_received, value).otherwise(0),
        "spent": when(is_received, 0).otherwise(value),
    }
    address_window = Window.partitionBy("address").orderBy("block_height")
    return (
        bitcoin.transactions(details, "confirmed", "block_height", entries)
        .filter(col("confirmed") & col("block_height").isNotNull())
        .select("txid", "block_height", inline("moves"))
        .filter(col("address").isNotNull())
        .groupBy("txid", "address", "block_height")
        .agg(*(try_sum(amount).alias(name) for name, amount in amounts.items()))
        .groupBy("address", "block_height")
        .agg(
            count("*").alias("transactions"),
            *(try_sum(name).alias(name) for name in amounts),
        )
        .withColumn(
            "balance", try_sum(try_subtract("received", "spent")).over(address_window)
        )
    )


def btc_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten transactions into one row per input and output."""
    return build_ledger(read_valid_details(spark, data_dir))


def btc_unspent_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed outputs with no confirmed spend in the observed data."""
    return unspent_outputs(read_valid_details(spark, data_dir))


def btc_conflicting_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replace-by-fee transactions and double spends."""
    return conflicting_spends(read_valid_details(spark, data_dir))


def btc_address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's inflow, outflow and net balance by block."""
    return address_balances(read_valid_details(spark, data_dir))
