"""Graph analysis of Ethereum, with addresses as nodes and transactions as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tickloom.functions.text import lower_ascii
from tickloom.operators import ethereum, graph
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_table


def rank_addresses(transactions: DataFrame) -> DataFrame:
    """Compute each address's PageRank, treating every transaction as one edge regardless of amount."""
    ranks = graph.page_rank(transactions.select("from_id", "to_id").toDF("src", "dst"))
    return ranks.withColumnRenamed("node", "address")


def trace_funds(pages: DataFrame, source: str | None = None) -> DataFrame:
    """Return the earliest block at which funds from ``source`` could reach each address, and the previous hop.

    Each hop must occur in a strictly later block. The source defaults to the address with the most outgoing transfers.
    """
    value_transfers = ethereum.transactions(pages).filter(col("amount") > 0)
    edges = materialize(
        value_transfers.select("from_id", "to_id", "blockno").toDF("src", "dst", "time")
    )
    if source is None:
        top_sender = edges.groupBy("src").count().orderBy(desc("count"), "src").first()
        source = top_sender.src if top_sender else ""
    origin = lower_ascii(lit(source))
    arrivals = graph.earliest_arrivals(edges, origin)
    return arrivals.select("node", origin, "time", "via").toDF(
        "address", "source", "first_block", "via"
    )


def eth_address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of every address in the transaction graph."""
    return rank_addresses(
        ethereum.transactions(read_table(spark, data_dir, "eth_pages"))
    )


def eth_funds_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that funds from the most active sender could have reached."""
    return trace_funds(read_table(spark, data_dir, "eth_pages"))
