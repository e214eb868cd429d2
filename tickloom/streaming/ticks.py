"""Streaming jobs for the tick topic: archiving, deduplication, per-minute totals and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    least,
    length,
    lit,
    max_by,
    sha2,
    unhex,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import utc_day
from tickloom.operators.picking import earliest
from tickloom.operators.ticks import batch_total, decode_ticks, tick_returns
from tickloom.sources.folders import filter_existing_rows, write_batch
from tickloom.sources.keyed_table import KeyedTable, read_output
from tickloom.sources.schemas import MESSAGE_SCHEMA
from tickloom.sources.scratch import cached, create_scratch_dir
from tickloom.sources.tables import stream_table
from tickloom.sources.topics import MESSAGE_ID, union_topics
from tickloom.streaming.batch_log import BatchLog, collect_periods
from tickloom.streaming.runner import (
    AVAILABLE_NOW,
    create_checkpointed_writer,
    start_foreach_batch,
    start_update_mode_query,
)

_DEDUP_KEY = ["ts", "partition_no", "digest"]
_ALERT_KEY = ["asset", "direction", "hour_start"]


def start_archive(
    ticks: DataFrame, metrics: DataFrame, output: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Write the raw messages from both topics to ``archive``, partitioned by topic and date.

    Spark's file sink guarantees exactly-once writes.
    """
    messages = union_topics(ticks=ticks, metrics=metrics).withColumn(
        "day", utc_day("ts")
    )
    writer = (
        create_checkpointed_writer(messages, output, trigger)
        .format("parquet")
        .partitionBy("topic", "day")
    )
    return writer.start(f"{output}/archive")


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the archived messages for replay, including the ``topic`` and ``day`` partition columns."""
    return spark.read.schema(f"{MESSAGE_SCHEMA}, topic string, day date").parquet(
        f"{output}/archive"
    )


def start_deduplication(
    ticks: DataFrame, output: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each distinct message to ``messages`` once, no matter how late its duplicates arrive.

    Duplicates in later batches are recorded in ``late_copies``, so stored payloads are never rewritten.
    """
    message_log = BatchLog(
        ticks.sparkSession,
        f"{output}/messages",
        "ts",
        compact=lambda df: df.select(*_DEDUP_KEY),
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        periods = collect_periods(batch_df, "ts")
        deduped = earliest(
            batch_df,
            _DEDUP_KEY,
            ["offset_no"],
            copies=count("*"),
            payload=any_value("payload"),
        )
        seen_keys = message_log.earlier(deduped.select(*_DEDUP_KEY), periods, batch_id)
        late_duplicates = write_batch(
            filter_existing_rows(seen_keys, deduped, _DEDUP_KEY).drop("payload"),
            f"{output}/late_copies",
            batch_id,
        )
        message_log.append(
            deduped.join(late_duplicates, _DEDUP_KEY, "left_anti"), periods, batch_id
        )

    digest = unhex(coalesce(sha2("payload", 256), lit("")))
    return start_foreach_batch(
        ticks.withColumn("digest", digest), deduplicate_batch, output, trigger
    )


def read_distinct_messages(spark: SparkSession, output: str) -> DataFrame:
    """Return each distinct message with its lowest offset and its total occurrence count in ``copies``."""
    messages = spark.read.schema(
        f"{MESSAGE_SCHEMA}, copies long, digest binary"
    ).parquet(f"{output}/messages")
    late_duplicates = read_output(spark, f"{output}/late_copies").groupBy(*_DEDUP_KEY)
    joined = messages.join(
        late_duplicates.agg(
            F.min("offset_no").alias("lowest"), F.sum("copies").alias("more")
        ),
        _DEDUP_KEY,
        "left",
    )
    min_offset = least("offset_no", "lowest")
    total_copies = col("copies") + zeroifnull("more")
    return joined.select(
        "partition_no",
        min_offset.alias("offset_no"),
        "ts",
        total_copies.alias("copies"),
        "payload",
    )


def start_minute_totals(
    ticks: DataFrame, output: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert per-minute basket totals into ``totals``, updating earlier windows when late ticks arrive."""
    table = KeyedTable(
        ticks.sparkSession, f"{output}/totals", ["window_start"], time="window_start"
    )
    totals = batch_total(decode_ticks(ticks), window("ts", "1 minute"))
    minute_totals = totals.select(
        col("window.start").alias("window_start"), "ticks", "total_usd"
    )
    return start_update_mode_query(
        minute_totals, lambda batch_df, _: table.upsert(batch_df), output, trigger
    )


def start_move_alerts(
    ticks: DataFrame, output: str, threshold: float = 0.02, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Raise one alert per asset, direction and hour in which the absolute 24-hour return reaches ``threshold``.

    Each new alert is written once to ``notices``, while its row in ``alerts`` is upserted as more ticks arrive.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    table = KeyedTable(
        ticks.sparkSession, f"{output}/alerts", _ALERT_KEY, time="hour_start"
    )
    performance = col("performance")
    alerts = (
        tick_returns(ticks)
        .filter(F.abs(performance) >= threshold)
        .groupBy(
            "asset",
            when(performance > 0, "up").otherwise("down").alias("direction"),
            window("ts", "1 hour"),
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by(performance, F.abs(performance)).alias("extreme"),
        )
        .select(
            "asset",
            "direction",
            col("window.start").alias("hour_start"),
            "first_ts",
            "last_ts",
            "extreme",
        )
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_alerts = (
                batch_df.join(table.read(at=batch_df), _ALERT_KEY, "left_anti")
                if table.exists()
                else batch_df
            )
            write_batch(new_alerts, f"{output}/notices", batch_id)
            table.upsert(batch_df)

    return start_update_mode_query(alerts, write_alerts, output, trigger)


def stream_archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both topics and return the payload size and SHA-256 of every message read back from the archive."""
    output = create_scratch_dir(spark, "topic-archive")
    ticks = stream_table(spark, data_dir, "tick_messages")
    metrics = stream_table(spark, data_dir, "metric_messages")
    start_archive(ticks, metrics, output).awaitTermination()
    size = length("payload").cast("long")
    digest = sha2("payload", 256)
    return read_archive(spark, output).select(
        "topic",
        *MESSAGE_ID,
        "ts",
        "day",
        size.alias("payload_bytes"),
        digest.alias("payload_sha256"),
    )


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick messages with duplicates from send retries removed."""
    output = create_scratch_dir(spark, "distinct-ticks")
    start_deduplication(
        stream_table(spark, data_dir, "tick_messages"), output
    ).awaitTermination()
    return read_distinct_messages(spark, output).drop("payload")


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute basket totals. Unlike per-batch totals, these are reproducible."""
    output = create_scratch_dir(spark, "minute-totals")
    start_minute_totals(
        stream_table(spark, data_dir, "tick_messages"), output
    ).awaitTermination()
    return read_output(spark, f"{output}/totals")


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for 24-hour returns of at least 2% in either direction."""
    output = create_scratch_dir(spark, "move-alerts")
    start_move_alerts(
        stream_table(spark, data_dir, "tick_messages"), output
    ).awaitTermination()
    return read_output(spark, f"{output}/alerts")
