"""Run log that records a producer's fetches, sends and uptime."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    shiftleft,
    xxhash64,
)

from tickloom.operators.series import FETCH, SEND, UPTIME
from tickloom.sources.files import Location
from tickloom.sources.folders import write_batch
from tickloom.sources.schemas import TABLE_SCHEMAS
from tickloom.sources.tables import read_parquet, stream_parquet

_LOG_ENTRY_SCHEMA = f"{TABLE_SCHEMAS['producer_log']}, poll_id long, reason string"


class RunLog:
    """Writes ``log`` entries for one process run, using the ``producer_log`` schema plus ``poll_id`` and ``reason``.

    A batch's fetches and acknowledged sends are logged once across all runs. Failed sends and uptime are
    logged separately for each run.
    """

    def __init__(
        self, spark: SparkSession, output: str, producer: str = "producer"
    ) -> None:
        self._spark = spark
        self._path = f"{output}/log"
        self._producer = producer
        self._instance = f"{producer}-{uuid.uuid4().hex[:12]}"
        self._started = time.monotonic()

    def read(self) -> DataFrame:
        """Read the log entries from all runs as a batch DataFrame."""
        return read_parquet(self._spark, self._path, _LOG_ENTRY_SCHEMA)

    def stream(self) -> DataFrame:
        """Read the log entries from all runs as a streaming DataFrame."""
        return stream_parquet(self._spark, self._path, _LOG_ENTRY_SCHEMA)

    @contextmanager
    def until_death(self, batch_id: int) -> Iterator[None]:
        """Log the run's uptime and re-raise if the batch fails, since a failure terminates the run."""
        try:
            yield
        except Exception as error:
            base_entry = self._spark.range(1).select(
                lit(None).alias("poll_id"), current_timestamp().alias("ts")
            )
            failure_entry = base_entry.withColumn("reason", lit(type(error).__name__))
            self._append(failure_entry, UPTIME, self._started, batch_id, is_own=True)
            raise

    def fetched(self, polls: DataFrame, start_time: float, batch_id: int) -> None:
        """Log a fetch for each ``poll_id`` at its ``ts``, marked as failed if ``reason`` is not null.

        The time elapsed since ``start_time`` is split evenly across the polls.
        """
        self._append(polls, FETCH, start_time, batch_id)

    def send(
        self, polls: DataFrame, publish: Callable[[], None], batch_id: int
    ) -> None:
        """Call ``publish`` and log the outcome for each poll, unless the batch is already logged as sent."""
        if Location(self._spark, f"{self._path}/{SEND}/batch_id={batch_id}").exists():
            return
        start_time = time.monotonic()
        try:
            publish()
        except Exception:
            self._append(
                polls.withColumn("reason", lit(SEND)),
                SEND,
                start_time,
                batch_id,
                is_own=True,
            )
            raise
        self._append(polls.withColumn("reason", lit(None)), SEND, start_time, batch_id)

    def _append(
        self,
        polls: DataFrame,
        stage: str,
        start_time: float,
        batch_id: int,
        is_own: bool = False,
    ) -> None:
        elapsed_s = time.monotonic() - start_time
        entries = polls.select(
            self._number(stage, is_own).alias("seq"),
            "ts",
            lit(self._producer).alias("producer"),
            lit(self._instance).alias("instance"),
            lit(stage).alias("stage"),
            isnull("reason").alias("ok"),
            lit(elapsed_s / max(polls.count(), 1)).alias("duration_s"),
            col("poll_id").cast("long"),
            col("reason").cast("string"),
        )
        stage_path = (
            f"{self._path}/{stage}-{self._instance}"
            if is_own
            else f"{self._path}/{stage}"
        )
        write_batch(entries.hint("rebalance"), stage_path, batch_id)

    def _number(self, stage: str, is_own: bool) -> Column:
        if is_own:
            return xxhash64(lit(self._instance), lit(stage), "poll_id")
        return shiftleft("poll_id", 1) + int(stage == SEND)
