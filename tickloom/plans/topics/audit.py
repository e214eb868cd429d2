"""Audit topics for missing, malformed, out-of-order and duplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    sha2,
    shiftright,
    size,
    when,
)

from tickloom.functions.clock import HOUR, period_start, seconds_between
from tickloom.operators.running import RunningAggregate, with_running_aggregates
from tickloom.operators.ticks import decode_ticks
from tickloom.sources.tables import read_table
from tickloom.sources.topics import union_topics

_PARTITION_KEY = ["topic", "partition_no"]
_OFFSET_SLICE_BITS = 13


def tick_quality(messages: DataFrame) -> DataFrame:
    """Count ticks per hour that are unreadable or have complete prices for zero, one or both assets."""
    is_readable = col("error").isNull()
    priced_count = size(
        F.filter(
            "prices", lambda p: p["price"].isNotNull() & p["ref_price"].isNotNull()
        )
    )
    categories = ("no_asset", "one_asset", "both_assets")
    return (
        decode_ticks(messages)
        .select(
            period_start("ts", HOUR).alias("hour_start"),
            when(is_readable, priced_count).alias("priced"),
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("messages"),
            count_if(isnull("priced")).alias("unreadable"),
            *(
                count_if(col("priced") == asset_count).alias(name)
                for asset_count, name in enumerate(categories)
            ),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps, out-of-order timestamps and duplicate messages per ``topic`` and partition.

    Offsets are unique within a partition, so slicing by offset bounds the slice size regardless of traffic.
    Payloads are compared by SHA-256 hash to avoid shuffling them.
    """
    aggregates = {"newest": RunningAggregate(F.max, col("ts"))}
    slice_no = shiftright("offset_no", _OFFSET_SLICE_BITS)
    delay = seconds_between("ts", "newest")
    offset_stats = (
        with_running_aggregates(
            messages.drop("payload"),
            _PARTITION_KEY,
            ["offset_no"],
            aggregates,
            slice_no,
        )
        .groupBy(*_PARTITION_KEY)
        .agg(
            count("*").alias("messages"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            (F.max("offset_no") - F.min("offset_no") + 1 - count("*")).alias(
                "missing_offsets"
            ),
            count_if(delay > 0).alias("late"),
            F.max(delay).alias("max_late_seconds"),
        )
    )
    distinct_counts = (
        messages.select(*_PARTITION_KEY, "ts", sha2("payload", 256))
        .distinct()
        .groupBy(*_PARTITION_KEY)
        .count()
    )
    return (
        offset_stats.join(distinct_counts, _PARTITION_KEY)
        .withColumn("resent", col("messages") - col("count"))
        .drop("count")
    )


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of ticks that the metrics job drops or only partially uses."""
    return tick_quality(read_table(spark, data_dir, "tick_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, late messages and duplicates per partition of the tick and metric topics."""
    ticks = read_table(spark, data_dir, "tick_messages")
    metrics = read_table(spark, data_dir, "metric_messages")
    return audit_offsets(union_topics(ticks=ticks, metrics=metrics))
