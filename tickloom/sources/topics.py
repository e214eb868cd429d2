"""Message topics, addressed as ``kafka://host:port/name`` or as a folder of Parquet files.

A message is ``(offset_no, partition_no, ts, payload)``. On the way out, ``partition_no`` and
``offset_no`` identify what the message was made from. A folder keeps them as they are. A broker
assigns its own, so there they travel in a header, by which a rerun knows what it has sent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    struct,
)

from tickloom.sources.files import Location
from tickloom.sources.folders import filter_new_rows, write_batch
from tickloom.sources.schemas import MESSAGE_SCHEMA
from tickloom.sources.tables import read_parquet, stream_parquet

MESSAGE_ID = ["partition_no", "offset_no"]
MESSAGE_ORDER = ["ts", *MESSAGE_ID]
PREVIEW_ROWS = 20
KAFKA_CONNECTOR = "kafka"

_KAFKA_SCHEME = "kafka://"
_ORIGIN_HEADER = "origin"


def message_id() -> Column:
    """Return the message ID as a ``partition:offset`` string column."""
    return concat_ws(":", *MESSAGE_ID)


def read_messages(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages currently in the topic."""
    if _is_kafka(topic):
        return _from_kafka(
            spark.read.format(KAFKA_CONNECTOR)
            .options(**_kafka_source_options(topic))
            .load()
        )
    return read_parquet(spark, topic, MESSAGE_SCHEMA)


def stream_messages(
    spark: SparkSession, topic: str, batch_size: int | None = None
) -> DataFrame:
    """Stream the topic from the beginning. ``batch_size`` limits the Kafka messages or Parquet files per trigger."""
    if _is_kafka(topic):
        rate_limit = {"maxOffsetsPerTrigger": batch_size} if batch_size else {}
        return _from_kafka(
            spark.readStream.format(KAFKA_CONNECTOR)
            .options(**_kafka_source_options(topic), **rate_limit)
            .load()
        )
    return stream_parquet(spark, topic, MESSAGE_SCHEMA, batch_size)


def union_topics(**topics: DataFrame) -> DataFrame:
    """Union the messages of several topics, adding a ``topic`` column with the source topic's name."""
    labelled_dfs = (
        messages.select(lit(name).alias("topic"), "*")
        for name, messages in topics.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def write_messages(messages: DataFrame, topic: str) -> None:
    """Append unkeyed messages to the topic."""
    if _is_kafka(topic):
        broker_options, topic_name = _parse_kafka_address(topic)
        origin_header = struct(
            lit(_ORIGIN_HEADER).alias("key"), message_id().cast("binary").alias("value")
        )
        records = messages.select(
            col("payload").cast("binary").alias("value"),
            array(origin_header).alias("headers"),
        )
        records.write.format(KAFKA_CONNECTOR).mode("append").options(
            **broker_options, topic=topic_name
        ).save()
    else:
        _select_envelope_columns(messages).write.mode("append").parquet(topic)


def is_new(spark: SparkSession, topic: str) -> bool:
    """Return whether the topic is a Parquet directory that has not been written to yet."""
    return not _is_kafka(topic) and not Location(spark, topic).names()


def filter_unsent_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Return the ``messages`` that are not already in the topic."""
    spark = messages.sparkSession
    if _is_kafka(topic):
        records = (
            spark.read.format(KAFKA_CONNECTOR)
            .options(**_kafka_source_options(topic), includeHeaders="true")
            .load()
        )
        origin_headers = records.select(inline("headers")).filter(
            col("key") == _ORIGIN_HEADER
        )
        return messages.join(
            origin_headers,
            message_id() == origin_headers["value"].cast("string"),
            "left_anti",
        )
    return (
        messages
        if is_new(spark, topic)
        else filter_new_rows(read_messages(spark, topic), messages, MESSAGE_ID)
    )


def write_message_batch(
    messages: DataFrame, topic: str, batch_id: int, output: str
) -> None:
    """Append a micro-batch's messages idempotently, so that a replay sends no duplicates.

    Batch writes to Kafka are not atomic. The job therefore writes an attempt marker to its ``output``
    directory, and deduplicates any retry of the same batch against the topic.
    """
    if not _is_kafka(topic):
        write_batch(_select_envelope_columns(messages), topic, batch_id)
        return
    attempt_marker = Location(messages.sparkSession, f"{output}/_attempts/{batch_id}")
    if attempt_marker.exists():
        messages = filter_unsent_messages(messages, topic)
    else:
        attempt_marker.create_text(topic)
    write_messages(messages, topic)


def preview_messages(messages: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``rows`` messages in timestamp order, with their payloads decoded as text."""
    payload_text = make_valid_utf8(col("payload").cast("string")).alias("payload")
    return (
        messages.orderBy(*MESSAGE_ORDER)
        .limit(rows)
        .select(*MESSAGE_ORDER, payload_text)
    )


def _is_kafka(topic: str) -> bool:
    return topic.startswith(_KAFKA_SCHEME)


def _parse_kafka_address(topic: str) -> tuple[dict[str, str], str]:
    servers, _, topic_name = topic.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/name, not {topic}")
    return {"kafka.bootstrap.servers": servers}, topic_name


def _kafka_source_options(topic: str) -> dict[str, str]:
    broker_options, topic_name = _parse_kafka_address(topic)
    return {**broker_options, "subscribe": topic_name, "startingOffsets": "earliest"}


def _from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("offset_no"),
        col("partition").cast("long").alias("partition_no"),
        col("timestamp").alias("ts"),
        col("value").alias("payload"),
    )


def _select_envelope_columns(messages: DataFrame) -> DataFrame:
    return messages.select(
        col("offset_no").cast("long"),
        col("partition_no").cast("long"),
        "ts",
        col("payload").cast("binary"),
    )
