"""Reprocess the stored topics into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickloom.operators import metrics
from tickloom.operators.quotes import with_price_changes
from tickloom.operators.running import running_count, with_running_aggregates
from tickloom.operators.ticks import (
    TICK_ASSETS,
    decode_ticks,
    tick_returns,
    ticks_by_asset,
)
from tickloom.sources.folders import replace_date_partitions
from tickloom.sources.quarantine import replace_quarantine
from tickloom.sources.scratch import cached, materialize, create_scratch_dir
from tickloom.sources.tables import read_table
from tickloom.sources.topics import MESSAGE_ID, MESSAGE_ORDER


def backfill_changes(
    messages: DataFrame, output: str, assets: Sequence[str] = TICK_ASSETS
) -> DataFrame:
    """Write full-precision 24-hour changes per tick and asset, overwriting the date partitions the input covers."""
    changes = with_price_changes(ticks_by_asset(decode_ticks(messages, assets))).select(
        *MESSAGE_ID,
        "asset",
        "ts",
        "price",
        "ref_price",
        "diff",
        "performance",
        "growth",
        "total_usd",
    )
    return replace_date_partitions(
        changes, f"{output}/changes", "ts", messages.select("ts")
    )


def store_gauge_readings(messages: DataFrame, output: str) -> DataFrame:
    """Write the six gauge readings of each valid metric message and quarantine invalid messages."""
    with cached(metrics.validate_metrics(messages)) as validated:
        replace_quarantine(
            metrics.rejected_metrics(validated), output, messages.select("ts")
        )
        return replace_date_partitions(
            metrics.gauge_readings(validated),
            f"{output}/readings",
            "ts",
            messages.select("ts"),
        )


def find_move_episodes(
    returns: DataFrame, open_threshold: float = 0.02, close_threshold: float = 0.01
) -> DataFrame:
    """Find episodes from when the absolute return reaches ``open_threshold`` until it is below ``close_threshold``.

    The gap between the thresholds (hysteresis) prevents flapping. No state is carried between
    ticks: ticks below the close threshold split the series into segments, each with at most one
    episode, running from the segment's first large move to its closing tick.
    """
    abs_return = F.abs("performance")
    is_small_move = abs_return < close_threshold
    is_large_move = abs_return >= open_threshold
    counters = {"rank": running_count(), "calm_ticks": running_count(is_small_move)}
    episodes = (
        with_running_aggregates(returns, ["asset"], MESSAGE_ORDER, counters)
        .groupBy(
            "asset", (col("calm_ticks") - is_small_move.cast("long")).alias("segment")
        )
        .agg(
            F.min(when(is_large_move, col("ts"))).alias("opened_at"),
            F.min(when(is_small_move, col("ts"))).alias("closed_at"),
            (
                F.max(when(~is_small_move, col("rank")))
                - F.min(when(is_large_move, col("rank")))
                + 1
            ).alias("ticks"),
            F.max(abs_return).alias("peak_move"),
        )
        .filter(col("opened_at").isNotNull())
    )
    numbered = with_running_aggregates(
        materialize(episodes),
        ["asset"],
        ["opened_at", "segment"],
        {"episode": running_count()},
    )
    return numbered.select(
        "asset", "episode", "opened_at", "closed_at", "ticks", "peak_move"
    )


def backfill_tick_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored tick and asset, with the basket total and 24-hour changes."""
    return backfill_changes(
        read_table(spark, data_dir, "tick_messages"),
        create_scratch_dir(spark, "backfill"),
    )


def decode_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored metric messages into a long-format table of gauge readings."""
    return store_gauge_readings(
        read_table(spark, data_dir, "metric_messages"),
        create_scratch_dir(spark, "readings"),
    )


def price_move_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes in which an asset's absolute 24-hour return was large."""
    return find_move_episodes(
        materialize(tick_returns(read_table(spark, data_dir, "tick_messages")))
    )
