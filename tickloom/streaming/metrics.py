"""Streaming stages of the price pipeline: the job that computes metrics from ticks, and the metrics consumer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators import metrics
from tickloom.operators.documents import accepted
from tickloom.operators.picking import latest_by_key
from tickloom.operators.ticks import batch_total, decode_ticks
from tickloom.sources import topics
from tickloom.sources.folders import write_batch
from tickloom.sources.keyed_table import KeyedTable, read_output
from tickloom.sources.quarantine import quarantine_path
from tickloom.sources.scratch import cached, create_scratch_dir
from tickloom.sources.tables import stream_table
from tickloom.sources.topics import MESSAGE_ID, MESSAGE_ORDER
from tickloom.streaming.runner import AVAILABLE_NOW, start_foreach_batch


def start_metrics_job(
    ticks: DataFrame, destination: str, output: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Publish each tick's 24-hour difference, return and growth, computed from 32-bit prices.

    Each batch also appends its basket total to ``totals``, and prints its schema and first messages.
    """

    def publish_metrics(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_decode_live_prices(batch_df)) as decoded:
            messages = metrics.metric_messages(decoded)
            topics.write_message_batch(messages, destination, batch_id, output)
            _write_batch_total(decoded, batch_id, output)
            messages.printSchema()
            topics.preview_messages(messages).show(topics.PREVIEW_ROWS, truncate=False)

    return start_foreach_batch(ticks, publish_metrics, output, trigger)


def start_batch_totals(
    ticks: DataFrame, output: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Record the basket total of every micro-batch, as the metrics job does, without publishing anything."""
    return start_foreach_batch(
        _decode_live_prices(ticks),
        partial(_write_batch_total, output=output),
        output,
        trigger,
    )


def start_consumer(
    messages: DataFrame, output: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest values of the six price gauges into ``gauges`` and quarantine invalid messages."""
    table = KeyedTable(messages.sparkSession, f"{output}/gauges", ["metric"])

    def get_latest_gauges(gauges: DataFrame) -> DataFrame:
        return latest_by_key(
            gauges, ["metric"], MESSAGE_ORDER, updates=F.sum("updates")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(metrics.validate_metrics(batch_df)) as validated_df:
            write_batch(
                metrics.rejected_metrics(validated_df),
                quarantine_path(output),
                batch_id,
            )
            # Every message sets all gauges, so only the latest one in a batch needs to be unpivoted.
            latest_message = latest_by_key(
                accepted(validated_df).drop("payload"),
                [],
                MESSAGE_ORDER,
                updates=count("*"),
            )
            gauges = metrics.unpivot_metrics(latest_message.filter(col("updates") > 0))
            table.merge(
                gauges.withColumnRenamed("sample_value", "gauge_value"),
                get_latest_gauges,
                batch_id,
            )

    return start_foreach_batch(messages, process_batch, output, trigger)


def _decode_live_prices(ticks: DataFrame) -> DataFrame:
    return decode_ticks(ticks, price_type="float").drop("payload", "error")


def _write_batch_total(decoded: DataFrame, batch_id: int, output: str) -> None:
    total = batch_total(decoded, first_ts=F.min("ts"), last_ts=F.max("ts"))
    write_batch(total, f"{output}/totals", batch_id)


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job and return the messages it published."""
    output = create_scratch_dir(spark, "metrics-job")
    topic = f"{output}/metrics"
    start_metrics_job(
        stream_table(spark, data_dir, "tick_messages"), topic, output
    ).awaitTermination()
    return topics.read_messages(spark, topic).select(
        *MESSAGE_ID, "ts", col("payload").cast("string")
    )


def stream_tick_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job and return its messages with the six metrics parsed into columns."""
    schema = ", ".join(
        f"{name} {'float' if name.endswith('_diff') else 'double'}"
        for name in metrics.GAUGES
    )
    decoded = stream_metrics(spark, data_dir).withColumn(
        "values", from_json("payload", schema)
    )
    return decoded.select(*MESSAGE_ID, "ts", "values.*", "payload")


def stream_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket total history: one row per micro-batch, with its tick count and time range."""
    output = create_scratch_dir(spark, "batch-totals")
    start_batch_totals(
        stream_table(spark, data_dir, "tick_messages"), output
    ).awaitTermination()
    totals = read_output(spark, f"{output}/totals")
    return totals.select(
        col("batch_id").cast("long"), "ticks", "total_usd", "first_ts", "last_ts"
    )


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer and return each gauge, the message that set it, and whether it was missing from that message."""
    output = create_scratch_dir(spark, "consumer")
    start_consumer(
        stream_table(spark, data_dir, "metric_messages"), output
    ).awaitTermination()
    return read_output(spark, f"{output}/gauges")


def stream_latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and update count of each price gauge."""
    return stream_latest_values(spark, data_dir).select(
        "metric", "gauge_value", "ts", "updates"
    )
