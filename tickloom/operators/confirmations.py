"""Track Bitcoin transactions from pending to confirmed, using state that can be merged in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_subtract, unix_seconds, when

from tickloom.functions.bitcoin import fee_rate
from tickloom.operators.documents import RESPONSE_ORDER


def to_confirmation_state(details: DataFrame) -> DataFrame:
    """Convert each valid response to a state row, using it as both the ``first`` and ``last`` observation."""
    first = struct(
        *RESPONSE_ORDER,
        "confirmed",
        fee_rate(col("fee"), col("weight")).alias("fee_rate"),
    )
    last = struct(*RESPONSE_ORDER, "confirmed", "block_height", "block_time")
    return details.select("txid", first.alias("first"), last.alias("last"))


def merge_progress(progress: DataFrame) -> DataFrame:
    """Merge state into one row per transaction, keeping its earliest and latest response."""
    merged = progress.groupBy("txid").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged.withColumn("first_seen", col("first.fetched_at"))


def waits(progress: DataFrame) -> DataFrame:
    """Return transactions first seen as pending, with the block height and wait time of those now confirmed."""
    is_confirmed = col("last.confirmed")
    wait_seconds = try_subtract("last.block_time", unix_seconds("first_seen"))
    return progress.filter(~col("first.confirmed")).select(
        "txid",
        "first_seen",
        "first.fee_rate",
        is_confirmed,
        when(is_confirmed, col("last.block_height")).alias("block_height"),
        when(is_confirmed, wait_seconds).alias("wait_seconds"),
    )
