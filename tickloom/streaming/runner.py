"""Helpers for starting checkpointed streaming queries with ``foreachBatch`` handlers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.streaming.batch_log import BatchLog

AVAILABLE_NOW = "available-now"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 4
_SPARK_CONF_LOCK = Lock()

BatchHandler = Callable[[DataFrame, int], None]


def create_checkpointed_writer(
    stream: DataFrame, output: str, trigger: str
) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoint under ``output``.

    ``trigger`` is an interval such as ``"10 seconds"``, or :data:`AVAILABLE_NOW` to drain the source and stop.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
    return (
        writer.trigger(availableNow=True)
        if trigger == AVAILABLE_NOW
        else writer.trigger(processingTime=trigger)
    )


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, output: str, trigger: str
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. It must be idempotent, since a restart may replay the last batch."""
    return (
        create_checkpointed_writer(stream, output, trigger)
        .foreachBatch(handler)
        .start()
    )


def start_deduplicated_foreach_batch(
    stream: DataFrame,
    key_col: str,
    time_col: str,
    handler: BatchHandler,
    output: str,
    trigger: str,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but pass only the first row for each ``key_col`` value to ``handler``.

    Duplicates are dropped no matter how late they arrive. They must have the same ``time_col`` value, since
    each batch checks only the keys logged for the minutes its own rows fall in.
    """
    seen_keys = BatchLog(
        stream.sparkSession,
        f"{output}/seen",
        time_col,
        compact=lambda df: df.select(key_col, time_col),
    )

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        handler(seen_keys.append_unseen(batch_df, [key_col], batch_id), batch_id)

    return start_foreach_batch(stream, process_new_rows, output, trigger)


def start_update_mode_query(
    agg_df: DataFrame, handler: BatchHandler, output: str, trigger: str
) -> StreamingQuery:
    """Pass the updated rows of a low-cardinality streaming aggregation to ``handler``.

    Rows are aggregated map-side, so a few state partitions are enough. With the thousands typical on a
    cluster, every batch would be dominated by committing empty partitions.
    """
    with _override_spark_conf(
        agg_df.sparkSession, _SHUFFLE_PARTITIONS_SETTING, _SMALL_STATE_PARTITIONS
    ):
        return (
            create_checkpointed_writer(agg_df, output, trigger)
            .outputMode("update")
            .foreachBatch(handler)
            .start()
        )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, name: str, value: int | str
) -> Iterator[None]:
    with _SPARK_CONF_LOCK:
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)
