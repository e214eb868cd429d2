"""Profile the feed's schema from its stored frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode

from tickloom.functions.variants import json_kind
from tickloom.operators import feed
from tickloom.operators.documents import accepted
from tickloom.sources.tables import read_table


def profile_paths(frames: DataFrame) -> DataFrame:
    """Return the occurrence count, frame count and first and last seen times per nested path and JSON type."""
    valid_frames = accepted(feed.validate_frames(frames.distinct()))
    fields = valid_frames.select(
        "frame_id", "received_at", explode("doc").alias("key", "member")
    )
    return (
        feed.explode_nested_values(
            fields, "member", feed.encode_path_segment(col("key"))
        )
        .groupBy("path", json_kind(col("value")).alias("kind"))
        .agg(
            count("*").alias("occurrences"),
            count_distinct("frame_id").alias("frames"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def feed_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored frames into their top-level sections."""
    return feed.sections(
        feed.validate_frames(read_table(spark, data_dir, "feed_frames").distinct())
    )


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path observed in the feed."""
    return profile_paths(read_table(spark, data_dir, "feed_frames"))
