"""The end-to-end price pipeline: producer, metrics job, consumer, and the sample store that backs the charts."""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.documents import accepted
from tickloom.plans.polls.producer import (
    validate_polls,
    filter_history_for_polls,
    run_producer,
)
from tickloom.session import run_concurrently
from tickloom.sources import topics
from tickloom.sources.folders import write_batch
from tickloom.sources.quarantine import quarantine_path, to_quarantine_records
from tickloom.sources.schemas import TABLE_SCHEMAS
from tickloom.sources.scratch import cached, create_scratch_dir
from tickloom.sources.tables import read_parquet, read_tables, stream_table, table_path
from tickloom.streaming.metrics import start_consumer, start_metrics_job
from tickloom.streaming.run_log import RunLog
from tickloom.streaming.runner import AVAILABLE_NOW, start_foreach_batch
from tickloom.streaming.sampler import (
    compute_basket_totals,
    extract_gauge_updates,
    extract_counter_increments,
    start_sampler,
)


def run_price_chain(spot: DataFrame, history: DataFrame, output: str) -> DataFrame:
    """Run stored polls through every stage and return per-minute samples of the six gauges with their source poll.

    Each stage reads the previous stage's Parquet topic and tracks its own progress. Reruns are incremental:
    they parse only unpublished polls and recompute only the affected dates.
    """
    spark = spot.sparkSession
    tick_topic = f"{output}/topics/ticks"
    run_producer(spot, history, tick_topic, f"{output}/producer")
    _drain_downstream_stages(spark, tick_topic, output)
    return read_chart_store(spark, output).select(
        "metric", col("ts").alias("sample_ts"), "sample_value", "poll_id"
    )


def start_monitored_chain(
    spot: DataFrame,
    history_path: str,
    destination: str,
    output: str,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start the streaming pipeline, writing the gauges, basket total and producer send counts to ``samples``.

    Each batch of polls is published to the tick topic ``destination`` and recorded in the producer's run log.
    The downstream stages then catch up, so the store is up to date at the end of every batch.
    """
    spark = spot.sparkSession
    producer_dir = f"{output}/producer"
    log = RunLog(spark, producer_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with log.until_death(batch_id):
            start_time = time.monotonic()
            history = read_parquet(
                batch_df.sparkSession, history_path, TABLE_SCHEMAS["history_responses"]
            )
            with cached(batch_df):
                # The history table may grow, so materialize the validation results before acting on them.
                validation_results = validate_polls(
                    batch_df, filter_history_for_polls(batch_df, history)
                )
                validated_df = write_batch(
                    validation_results, f"{producer_dir}/polls", batch_id
                )
            write_batch(
                to_quarantine_records(validated_df, "poll", "offset_no", "ts", "body"),
                quarantine_path(producer_dir),
                batch_id,
            )
            polls = validated_df.select(
                col("offset_no").alias("poll_id"), "ts", col("error").alias("reason")
            )
            log.fetched(polls, start_time, batch_id)
            publish = partial(
                topics.write_message_batch,
                accepted(validated_df),
                destination,
                batch_id,
                producer_dir,
            )
            log.send(polls.filter(isnull("reason")), publish, batch_id)
            producer_metrics = [
                compute_basket_totals(topics.stream_messages(spark, destination)),
                extract_counter_increments(log.stream()),
            ]
            _drain_downstream_stages(spark, destination, output, producer_metrics)

    return start_foreach_batch(spot, process_batch, output, trigger)


def read_chart_store(spark: SparkSession, output: str) -> DataFrame:
    """Read the pipeline's samples in the dashboard schema, plus the ``poll_id`` that set the gauges."""
    return read_parquet(
        spark, f"{output}/samples", f"{TABLE_SCHEMAS['metric_samples']}, poll_id long"
    )


def _drain_downstream_stages(
    spark: SparkSession,
    tick_topic: str,
    output: str,
    extra_metrics: Sequence[DataFrame] = (),
) -> None:
    metric_topic = f"{output}/topics/metrics"
    ticks = topics.stream_messages(spark, tick_topic)
    start_metrics_job(ticks, metric_topic, f"{output}/metrics-job").awaitTermination()
    messages = topics.stream_messages(spark, metric_topic)
    consumer = start_consumer(messages, f"{output}/consumer")
    sampler = start_sampler(
        [extract_gauge_updates(messages), *extra_metrics],
        f"{output}/samples",
        f"{output}/sampler",
    )
    run_concurrently(spark, [consumer.awaitTermination, sampler.awaitTermination])


def prices_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price pipeline and return the resulting per-minute time series."""
    spot, history = read_tables(spark, data_dir, "spot_responses", "history_responses")
    return run_price_chain(spot, history, create_scratch_dir(spark, "price-chain"))


def stream_monitored_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline and return per-minute samples of the six gauges, basket total and two send counters."""
    output = create_scratch_dir(spark, "live-chain")
    spot = stream_table(spark, data_dir, "spot_responses")
    history_path = table_path(data_dir, "history_responses")
    start_monitored_chain(
        spot, history_path, f"{output}/topics/ticks", output
    ).awaitTermination()
    return read_chart_store(spark, output).select(
        "job", "metric", col("ts").alias("sample_ts"), "sample_value"
    )
