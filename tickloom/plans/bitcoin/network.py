"""Graph analysis of Bitcoin transactions and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    size,
    struct,
    transform,
    zeroifnull,
)

from tickloom.operators import bitcoin, graph
from tickloom.operators.skew import join_skewed_aggregate
from tickloom.plans.bitcoin.inputs import read_valid_details
from tickloom.sources.scratch import materialize


def address_clusters(details: DataFrame) -> DataFrame:
    """Cluster addresses into inferred wallets using the common-input-ownership heuristic."""
    tx_addresses = materialize(
        bitcoin.transactions(
            details,
            bitcoin.addresses("vin.prevout").alias("spenders"),
            bitcoin.addresses("vout").alias("payees"),
        ).select("spenders", "payees")
    )
    components = _cluster_wallets(tx_addresses)
    members = (
        tx_addresses.select(explode(concat("spenders", "payees")).alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("address"),
            coalesce("component", "node").alias("cluster_id"),
        )
    )
    non_root_counts = components.groupBy(col("component").alias("cluster_id")).count()
    return join_skewed_aggregate(
        members, non_root_counts, ["cluster_id"], "left"
    ).select("address", "cluster_id", (zeroifnull("count") + 1).alias("cluster_size"))


def wallet_flows(details: DataFrame) -> DataFrame:
    """Aggregate confirmed payments between inferred wallets, flagging payments to the same wallet as change."""
    outputs = transform(
        "vout",
        lambda output: struct(*bitcoin.payment_columns(output)).dropFields(
            "script_type"
        ),
    )
    spenders = bitcoin.addresses("vin.prevout").alias("spenders")
    transactions = materialize(
        bitcoin.transactions(details, "confirmed", spenders, outputs.alias("outputs"))
    )
    components = _cluster_wallets(transactions)

    def with_wallet(df: DataFrame, wallet_col: str) -> DataFrame:
        joined = df.filter(isnotnull("address")).join(
            components.toDF("address", wallet_col), "address", "left"
        )
        return joined.withColumn(wallet_col, coalesce(wallet_col, "address")).drop(
            "address"
        )

    confirmed = transactions.filter("confirmed").select(
        "txid", array_min("spenders").alias("address"), "outputs"
    )
    payments = with_wallet(
        with_wallet(confirmed, "payer").select("txid", "payer", inline("outputs")),
        "payee",
    )
    return payments.groupBy("payer", "payee").agg(
        count_distinct("txid").alias("transactions"),
        count("*").alias("outputs"),
        F.sum(col("value").cast("decimal(28)")).try_cast("long").alias("value"),
        (col("payer") == col("payee")).alias("is_change"),
    )


def _cluster_wallets(df: DataFrame) -> DataFrame:
    """Find connected components, linking each transaction's ``spenders`` to their minimum to avoid pairwise edges."""
    edges = df.withColumn("dst", array_min("spenders")).select(
        explode("spenders").alias("src"), "dst"
    )
    return graph.connected_components(edges)


def spend_depths(details: DataFrame) -> DataFrame:
    """Return the length and origin of the longest path to each transaction in the observed spend graph."""
    tx_refs = materialize(
        bitcoin.transactions(details, array_distinct("vin.txid").alias("named")).drop(
            "first_seen"
        )
    )
    known_txids = tx_refs.select(col("txid").alias("parent"))
    # Parents come from a transaction's own inputs, so collect_list is bounded by the size of one response.
    parents = (
        tx_refs.select("txid", explode("named").alias("parent"))
        .join(known_txids, "parent", "left_semi")
        .groupBy("txid")
        .agg(collect_list("parent").alias("parents"))
    )
    nodes = tx_refs.join(parents, "txid", "left").select(
        col("txid").alias("node"),
        coalesce("parents", array().cast("array<string>")).alias("parents"),
    )
    return nodes.join(graph.longest_paths(nodes), "node").select(
        col("node").alias("txid"),
        size("parents").alias("parents"),
        "depth",
        col("origin").alias("origin_txid"),
    )


def btc_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all addresses into inferred wallets."""
    return address_clusters(read_valid_details(spark, data_dir))


def btc_wallet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of payments between inferred wallets."""
    return wallet_flows(read_valid_details(spark, data_dir))


def btc_spend_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's depth in the observed spend graph."""
    return spend_depths(read_valid_details(spark, data_dir))
