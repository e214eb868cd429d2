"""Streaming jobs that split live feed frames into sections and sessionize the feed's connections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MINUTE, add_seconds, period_index, seconds_between
from tickloom.operators import feed
from tickloom.sources.folders import write_batch
from tickloom.sources.keyed_table import KeyedTable, read_output
from tickloom.sources.quarantine import quarantine_path
from tickloom.sources.scratch import cached, create_scratch_dir
from tickloom.sources.tables import stream_table
from tickloom.streaming.runner import AVAILABLE_NOW, start_deduplicated_foreach_batch


def start_sections(
    frames: DataFrame,
    output: str,
    wanted: Sequence[str] | None = None,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each new frame's top-level fields, or only those in ``wanted``, to ``sections``."""

    def write_sections(batch_df: DataFrame, batch_id: int) -> None:
        with cached(feed.validate_frames(batch_df)) as validated_df:
            write_batch(
                feed.rejected_frames(validated_df), quarantine_path(output), batch_id
            )
            write_batch(
                feed.sections(validated_df, wanted), f"{output}/sections", batch_id
            )

    return start_deduplicated_foreach_batch(
        frames, "frame_id", "received_at", write_sections, output, trigger
    )


def start_sessions(
    frames: DataFrame, output: str, gap_s: int = MINUTE, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Sessionize each connection into the ``sessions`` table, splitting on inactivity gaps longer than ``gap_s``.

    A streaming ``session_window`` emits a session only after the watermark closes it, and then drops
    late frames. This table also includes open sessions, and a late frame can still merge two sessions.
    Sessions are partitioned by end hour, and only partitions with sessions adjacent to a new frame are rewritten.
    """
    table = KeyedTable(
        frames.sparkSession,
        f"{output}/sessions",
        ["connection_id"],
        time="ended_at",
        hourly=True,
    )

    def find_adjacent_sessions(new_sessions: DataFrame) -> DataFrame:
        search_ranges = new_sessions.select(
            "connection_id",
            add_seconds("started_at", -gap_s),
            add_seconds("ended_at", gap_s),
        )
        search_ranges = search_ranges.toDF("connection", "since", "until")
        overlaps = (col("ended_at") >= col("since")) & (
            col("started_at") <= col("until")
        )
        existing_df = table.read(
            since=search_ranges.select(col("since").alias("ended_at"))
        )
        return existing_df.join(
            search_ranges,
            (col("connection_id") == col("connection")) & overlaps,
            "left_semi",
        )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        received_at = col("received_at")
        frame_sessions = batch_df.withColumns(
            {"started_at": received_at, "ended_at": received_at, "frames": lit(1)}
        )
        table.merge(
            frame_sessions,
            lambda sessions: merge_sessions(sessions, gap_s),
            batch_id,
            affected=find_adjacent_sessions,
        )

    payload_bytes = zeroifnull(octet_length("payload")).alias("payload_bytes")
    frame_sizes = frames.select(
        "frame_id", "connection_id", "received_at", payload_bytes
    )
    return start_deduplicated_foreach_batch(
        frame_sizes, "frame_id", "received_at", upsert_sessions, output, trigger
    )


def merge_sessions(sessions: DataFrame, gap_s: int) -> DataFrame:
    """Merge each connection's sessions that overlap or are at most ``gap_s`` seconds apart.

    Sessions that start in the same ``gap_s``-second period always merge, so they are pre-aggregated
    map-side. The window then sees one row per period, however many frames a connection delivers.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("frames").alias("frames"),
        F.sum("payload_bytes").alias("payload_bytes"),
    ]
    connection_window = Window.partitionBy("connection_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        connection_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("connection_id", period_index("started_at", gap_s))
        .agg(*aggregations)
        .withColumn(
            "follows_silence", seconds_between(max_previous_end, "started_at") > gap_s
        )
        .withColumn("session", count_if("follows_silence").over(connection_window))
        .groupBy("connection_id", "session")
        .agg(*aggregations)
        .drop("session")
    )


def stream_feed_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections of all streamed frames."""
    output = create_scratch_dir(spark, "feed-sections")
    start_sections(
        stream_table(spark, data_dir, "feed_frames"), output
    ).awaitTermination()
    return read_output(spark, f"{output}/sections").drop("batch_id")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of every connection. Gaps between sessions indicate that the feed stalled."""
    output = create_scratch_dir(spark, "feed-sessions")
    start_sessions(
        stream_table(spark, data_dir, "feed_frames"), output
    ).awaitTermination()
    return read_output(spark, f"{output}/sessions")
