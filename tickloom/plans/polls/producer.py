"""Producer that builds one tick message from each poll's stored responses and publishes it once."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from tickloom.functions.variants import as_number
from tickloom.operators import polls, ticks
from tickloom.operators.documents import (
    accepted,
    with_pushdown_barrier,
    parse_responses,
)
from tickloom.operators.quotes import USD, filter_usd
from tickloom.plans.polls.changes import attach_reference
from tickloom.sources import topics
from tickloom.sources.folders import append_report
from tickloom.sources.quarantine import to_quarantine_records, replace_quarantine
from tickloom.sources.scratch import cached, materialize, create_scratch_dir
from tickloom.sources.tables import read_tables


@dataclass
class ProducerReport:
    """Metrics for one producer run. If a send fails, all of its messages count as errors."""

    messages_sent_total: int = 0
    errors_sending_total: int = 0
    fetch_seconds: float = 0.0
    send_seconds: float = 0.0

    @contextmanager
    def timing(self, field_name: str) -> Iterator[None]:
        start_time = time.monotonic()
        try:
            yield
        finally:
            setattr(self, field_name, time.monotonic() - start_time)


def validate_polls(spot: DataFrame, history: DataFrame) -> DataFrame:
    """Build a tick message per poll. Invalid polls keep their ``body`` and get an ``error`` with the reason."""
    assets = ticks.TICK_ASSETS
    ref_prices = (
        F.max(when(col("asset") == asset, col("ref_price"))).alias(asset)
        for asset in assets
    )
    yesterday_prices = (
        polls.first_price(filter_usd(history).filter(col("asset").isin(*assets)))
        .groupBy("poll_id")
        .agg(struct(*ref_prices).alias("yesterday"))
    )
    today_prices = struct(
        *(as_number(col("doc")[asset][USD]).alias(asset) for asset in assets)
    )
    parsed = with_pushdown_barrier(
        parse_responses(spot, ticks.USD_PRICES_SCHEMA), today=today_prices
    ).withColumnRenamed("fetched_at", "ts")
    price_fields = {"today": USD, "yesterday": USD + ticks.YESTERDAY_SUFFIX}

    def build_price_struct(asset: str) -> Column:
        return struct(
            *(col(day)[asset].alias(name) for day, name in price_fields.items())
        ).alias(asset)

    price_errors = (
        when(col(day)[asset].isNull(), f"no {asset} price for {day}")
        for asset in assets
        for day in price_fields
    )
    validated = parsed.join(yesterday_prices, "poll_id", "left").select(
        *ticks.poll_message_columns(struct(*map(build_price_struct, assets))),
        "body",
        coalesce("error", *price_errors).alias("error"),
    )
    return validated.withColumn("body", when(isnotnull("error"), col("body")))


def filter_history_for_polls(spot: DataFrame, history: DataFrame) -> DataFrame:
    """Filter history to the polls in ``spot`` to avoid parsing the rest. The ID range is pushed down to the scan."""
    min_id, max_id = spot.agg(F.min("poll_id"), F.max("poll_id")).first()
    return history.filter(col("poll_id").between(min_id, max_id)).join(
        spot, "poll_id", "left_semi"
    )


def run_producer(
    spot: DataFrame, history: DataFrame, destination: str, output: str
) -> ProducerReport:
    """Publish a tick for each poll not yet in the destination topic. Already published polls are not parsed.

    Polls without a complete tick are quarantined. Each run appends its counts and timings to ``reports``.
    """
    report = ProducerReport()
    try:
        with report.timing("fetch_seconds"), cached(
            _validate_unpublished(spot, history, destination)
        ) as validated:
            replace_quarantine(
                to_quarantine_records(validated, "poll", "offset_no", "ts", "body"),
                output,
                spot.select("fetched_at"),
            )
            # Pending messages depend on the topic's contents, so materialize them before writing to it.
            pending = materialize(accepted(validated).drop("body"))
        report.errors_sending_total = pending_count = pending.count()
        with report.timing("send_seconds"):
            topics.write_messages(pending, destination)
        report.messages_sent_total, report.errors_sending_total = pending_count, 0
    finally:
        append_report(spot.sparkSession, f"{output}/reports", asdict(report))
    return report


def _validate_unpublished(
    spot: DataFrame, history: DataFrame, destination: str
) -> DataFrame:
    if topics.is_new(spot.sparkSession, destination):
        return validate_polls(spot, history)
    with_offsets = spot.withColumns(
        {"partition_no": lit(ticks.POLL_PARTITION), "offset_no": col("poll_id")}
    )
    unpublished = topics.filter_unsent_messages(with_offsets, destination).select(
        spot.columns
    )
    return validate_polls(unpublished, filter_history_for_polls(unpublished, history))


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and read the published ticks back from its topic."""
    output = create_scratch_dir(spark, "producer")
    topic = f"{output}/ticks"
    spot, history = read_tables(spark, data_dir, "spot_responses", "history_responses")
    run_producer(spot, history, topic, output)
    published = ticks.decode_ticks(topics.read_messages(spark, topic))
    return published.select(
        col("offset_no").alias("poll_id"),
        "ts",
        *ticks.wide_price_columns(),
        col("payload").cast("string"),
    )


def encode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode one message per poll with all its assets and currencies, even if yesterday's price is missing."""
    return ticks.encode_ticks(attach_reference(spark, data_dir))
