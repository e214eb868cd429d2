"""Tests for Kafka topic I/O, using a file-backed fake connector that exposes the Kafka connector's columns."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.support import at, frame, tuples
from tickloom.sources import topics

# Placeholder address; the tests never connect to it.
TOPIC = "kafka://broker.example:9092/ticks"


@pytest.fixture(autouse=True)
def broker(spark, tmp_path, monkeypatch):
    records_dir = str(tmp_path)
    connector_name = f"stand_in_{uuid.uuid4().hex}"

    class FakeKafkaReader(DataSourceReader):
        def read(self, _):
            for offset, file in enumerate(sorted(Path(records_dir).glob("*.json"))):
                value, headers = json.loads(file.read_text())
                yield value.encode(), 0, offset, datetime.now(UTC), [
                    (key, text.encode()) for key, text in headers
                ]

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, records):
            for record in records:
                headers = [
                    (header.key, header.value.decode()) for header in record.headers
                ]
                Path(records_dir, f"{uuid.uuid4()}.json").write_text(
                    json.dumps([record.value.decode(), headers])
                )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def __init__(self, options):
            address = (
                options["kafka.bootstrap.servers"],
                options.get("subscribe") or options["topic"],
            )
            if address != ("broker.example:9092", "ticks"):
                raise ValueError(address)

        @classmethod
        def name(cls):
            return connector_name

        def schema(self):
            headers = "array<struct<key:string,value:binary>>"
            return f"value binary, partition int, offset long, timestamp timestamp, headers {headers}"

        def reader(self, schema):
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            return FakeKafkaWriter()

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(topics, "KAFKA_CONNECTOR", connector_name)


def test_replayed_batch_sends_only_unsent_messages(spark, output):
    batch = frame(
        spark,
        "tick_messages",
        [(1, 12, at(), b"same"), (21, 1, at(), b"same"), (3, 0, at(), b"other")],
    )
    topics.write_message_batch(batch.filter("offset_no = 1"), TOPIC, 0, output)
    topics.write_message_batch(batch, TOPIC, 0, output)
    received = topics.read_messages(spark, TOPIC)
    assert received.dtypes == batch.dtypes
    assert tuples(received, "payload") == [(b"other",), (b"same",), (b"same",)]


def test_kafka_url_requires_topic_name(spark):
    with pytest.raises(ValueError, match="host:port/name"):
        topics.read_messages(spark, "kafka://broker.example:9092")
