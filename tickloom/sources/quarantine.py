"""Quarantine invalid records with their rejection reason so that they can be fixed and replayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.sources.keyed_table import KeyedTable

_QUARANTINE_KEY = ["source", "document_id", "position", "ts"]


class BadRecordError(ValueError):
    """Raised in strict mode for a record that would otherwise be quarantined."""


def to_quarantine_records(
    validated: DataFrame,
    source: str,
    document_id: Column | str,
    time: str,
    content: Column | str,
    position: Column | str | None = None,
) -> DataFrame:
    """Convert the rows of ``validated`` that have an ``error`` to the shared quarantine schema.

    ``position`` locates the record within its document; it is null if the whole document is invalid.
    """
    rejected = validated.filter(col("error").isNotNull())
    position = lit(None) if position is None else position
    return (
        rejected.select(lit(source), document_id, position, time, "error", content)
        .toDF(*_QUARANTINE_KEY, "reason", "content")
        .withColumns(
            {
                "document_id": col("document_id").cast("string"),
                "position": col("position").cast("string"),
                "content": col("content").cast("binary"),
            }
        )
    )


def quarantine_path(output: str) -> str:
    """Return the path of a job's quarantine table."""
    return f"{output}/quarantine"


def replace_quarantine(
    rejected: DataFrame, output: str, input_times: DataFrame, strict: bool = False
) -> None:
    """Overwrite the quarantine partitions for the dates in ``input_times`` with ``rejected``.

    This removes previously quarantined records that now pass validation.
    With ``strict``, any rejected record raises :class:`BadRecordError` instead, and nothing is written.
    """
    if strict:
        raise_if_rejected(rejected)
    _quarantine_table(rejected.sparkSession, output).overwrite(
        rejected, covering=input_times.toDF("ts")
    )


def raise_if_rejected(rejected: DataFrame) -> None:
    """Raise :class:`BadRecordError` if ``rejected`` is not empty."""
    if bad_record := rejected.drop("content").first():
        position_suffix = (
            "" if bad_record.position is None else f" at {bad_record.position}"
        )
        raise BadRecordError(
            f"{bad_record.source} document {bad_record.document_id}{position_suffix}: {bad_record.reason}"
        )


def append_quarantine(rejected: DataFrame, output: str) -> None:
    """Merge a batch of rejected records into the quarantine table, dropping duplicates."""
    _quarantine_table(rejected.sparkSession, output).merge(rejected, DataFrame.distinct)


def _quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, quarantine_path(output), _QUARANTINE_KEY, time="ts")
