"""Load cleaned quotes into a date-partitioned archive and maintain a market snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, to_json, when

from tickloom.functions.clock import utc_day
from tickloom.functions.numbers import is_finite
from tickloom.functions.prices import is_valid_price
from tickloom.operators.picking import latest_by_key
from tickloom.operators.quotes import (
    PAIR,
    QUOTE_ORDER,
    clean_quotes,
    filter_valid_quotes,
)
from tickloom.sources.folders import append_new_rows
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.quarantine import append_quarantine, to_quarantine_records
from tickloom.sources.scratch import create_scratch_dir
from tickloom.sources.tables import read_table, split_by_range


def load_quotes(quotes: DataFrame, output: str) -> DataFrame:
    """Append a batch's new valid quotes to the archive, quarantine invalid ones and return reconciliation counts.

    Duplicates share a timestamp, so deduplication is only needed within each date partition.
    """
    price = col("price")
    error = (
        when(price.isNull(), "no price")
        .when(~is_finite(price), "the price is not finite")
        .when(price <= 0, "the price is not above zero")
    )
    content = to_json(struct(*PAIR, "price"))
    append_quarantine(
        to_quarantine_records(
            quotes.withColumn("error", error), "quotes", "seq", "ts", content
        ),
        output,
    )
    append_new_rows(clean_quotes(quotes), f"{output}/archive", "ts", ["seq"])
    return reconcile_quote_counts(quotes)


def reconcile_quote_counts(quotes: DataFrame) -> DataFrame:
    """Break down the rows received per day and pair into duplicate, rejected and stored counts."""
    valid_ts = when(is_valid_price(col("price")), col("ts"))
    return (
        quotes.groupBy(*quotes.columns)
        .count()
        .groupBy(utc_day("ts").alias("day"), *PAIR)
        .agg(
            F.sum("count").alias("received"),
            (F.sum("count") - count("*")).alias("repeats"),
            (count("*") - count(valid_ts)).alias("rejected"),
            count(valid_ts).alias("stored"),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
        )
    )


def update_snapshot(quotes: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of quotes into the snapshot of each pair's latest, highest and lowest price."""
    price, ts = col("price"), col("ts")
    table = KeyedTable(quotes.sparkSession, f"{output}/snapshot", PAIR)
    updates = filter_valid_quotes(quotes).withColumns(
        {"high": price, "high_ts": ts, "low": price, "low_ts": ts}
    )
    table.merge(updates, _merge_snapshots)
    return table.read()


def _merge_snapshots(snapshots: DataFrame) -> DataFrame:
    return latest_by_key(
        snapshots,
        PAIR,
        QUOTE_ORDER,
        high=F.max("high"),
        high_ts=min_by("high_ts", struct(-col("high"), "high_ts")),
        low=F.min("low"),
        low_ts=min_by("low_ts", struct("low", "low_ts")),
    )


def quote_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all quotes in batches and return reconciliation counts."""
    quotes = read_table(spark, data_dir, "price_quotes")
    output = create_scratch_dir(spark, "quote-archive")
    for batch in split_by_range(quotes, col("seq")):
        load_quotes(batch, output)
    return reconcile_quote_counts(quotes)


def market_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all quotes in batches and return the resulting market snapshot."""
    output = create_scratch_dir(spark, "market-snapshot")
    for batch in split_by_range(
        read_table(spark, data_dir, "price_quotes"), col("seq")
    ):
        snapshot = update_snapshot(batch, output)
    return snapshot
