"""Replay the stored topics through each stage of the live jobs, to debug incorrect values.

Prices are cast to 32-bit floats here, exactly as in the metrics job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnull

from tickloom.functions import prices
from tickloom.functions.clock import HOUR, period_start
from tickloom.operators import metrics, ticks
from tickloom.sources import topics
from tickloom.sources.scratch import create_scratch_dir
from tickloom.sources.tables import table_path
from tickloom.sources.topics import MESSAGE_ID


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tick messages, with hex-encoded payloads."""
    return _read_tick_messages(spark, data_dir).select(
        *MESSAGE_ID, "ts", F.hex("payload").alias("payload_hex")
    )


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each tick's prices by asset and flag whether its payload could be parsed."""
    is_readable = isnull("error").alias("readable")
    return _read_decoded_ticks(spark, data_dir).select(
        *MESSAGE_ID, "ts", is_readable, inline("prices")
    )


def flatten_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each tick's four prices into columns."""
    return _read_decoded_ticks(spark, data_dir).select(
        *MESSAGE_ID, "ts", *ticks.wide_price_columns()
    )


def basket_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total value of one unit of every asset for each tick."""
    return _read_decoded_ticks(spark, data_dir).select(*MESSAGE_ID, "total_usd")


def batch_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total gauge, treating the ticks in each partition and hour as one batch."""
    hour = period_start("ts", HOUR).alias("hour_start")
    return ticks.batch_total(_read_decoded_ticks(spark, data_dir), "partition_no", hour)


def price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour price difference per tick and asset."""
    return _compute_tick_metric(spark, data_dir, "diff")


def price_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour return per tick and asset."""
    return _compute_tick_metric(spark, data_dir, "performance")


def price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compound hourly growth per tick and asset."""
    return _compute_tick_metric(spark, data_dir, "growth")


def drop_empty_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics per tick and drop ticks that have none."""
    return metrics.drop_empty_metrics(
        metrics.derive_metrics(_read_decoded_ticks(spark, data_dir))
    )


def encode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode a metric message for each tick that has at least one metric."""
    return metrics.encode_metrics(drop_empty_metrics(spark, data_dir)).drop(
        *metrics.GAUGES
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first metric messages, as the metrics job prints them for a batch."""
    return topics.preview_messages(encode_metrics(spark, data_dir))


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the metric messages to a topic and read them back."""
    topic = create_scratch_dir(spark, "topic")
    topics.write_messages(encode_metrics(spark, data_dir), topic)
    return topics.read_messages(spark, topic).select(
        *MESSAGE_ID, "ts", col("payload").cast("string")
    )


def decode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the gauge values from each message in the stored metric topic."""
    return metrics.decode_metrics(
        topics.read_messages(spark, table_path(data_dir, "metric_messages"))
    )


def _read_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.read_messages(spark, table_path(data_dir, "tick_messages"))


def _read_decoded_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.decode_ticks(_read_tick_messages(spark, data_dir), price_type="float")


def _compute_tick_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    metric = prices.price_changes(col("price"), col("ref_price"))[name]
    return ticks.ticks_by_asset(_read_decoded_ticks(spark, data_dir)).select(
        *MESSAGE_ID, "asset", metric.alias(name)
    )
