"""Shared operator utilities: input normalization, materialized intermediate tables and running totals."""

from __future__ import annotations

import pickle
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    make_valid_utf8,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)

from tickloom.sources.files import OwnedFolder
from tickloom.sources.scratch import get_shared_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


class MaterializedTable:
    """An intermediate table written to shared storage so that it survives executor loss.

    ``rows`` reads the table back, and ``table[name]`` returns one of the ``metrics``: aggregates observed
    during the write.
    """

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        spark = rows.sparkSession
        self._folder = OwnedFolder(spark, get_shared_dir(spark), "corpus")
        self._folder.remove_on_exit()
        observation = Observation()
        metric_cols = (
            metric.alias(name)
            for name, metric in {"rows": count("*"), **metrics}.items()
        )
        with _eager_shuffle_cleanup(spark):
            rows.observe(observation, *metric_cols).write.mode("append").parquet(
                self._folder.path, compression="zstd"
            )
        self._measures = observation.get
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def __getitem__(self, metric_name: str) -> Any:
        return self._measures[metric_name]

    def drop(self) -> None:
        """Delete the table's files. Call this only when nothing will read the table again."""
        self._folder.remove()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files when it finishes instead of waiting for garbage collection."""
    with _cleanup_lock:
        manages_conf = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if manages_conf:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if manages_conf:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents with each other.

    Rows with a null ``doc_id`` are dropped. For duplicate ids, the row whose text sorts last is kept.
    The duplicate check reads only the ids, so full rows aren't shuffled when the ids are already unique.
    """
    valid_df = docs.filter(col("doc_id").isNotNull())
    if not valid_df.groupBy("doc_id").count().filter("count > 1").count():
        return valid_df
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        desc_nulls_last("row.text"), to_json("row")
    )
    ranked_df = valid_df.select(struct("*").alias("row")).withColumn(
        "place", row_number().over(dedup_window)
    )
    return ranked_df.filter("place = 1").select("row.*")


def get_document_bytes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and binary ``text`` after :func:`deduplicate_by_id`, treating null text as empty."""
    text = coalesce("text", lit("")).cast("binary").alias("text")
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), text
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def share(spark: SparkSession, obj: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its class. Each worker deserializes it once for all tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(obj))


class _PickledByValue:
    def __init__(self, obj: Any) -> None:
        self._pickled = cloudpickle.dumps(obj)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def with_running_total(
    rows: DataFrame,
    order_by: list[Column | str],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over all preceding rows. ``order_by`` must be a total order.

    Rows are range-partitioned and summed within each partition. Only the partition totals go to a single task.
    """
    partitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *order_by
    )
    materialized_df = MaterializedTable(
        partitioned_df.withColumn("_range", spark_partition_id())
    ).rows
    preceding_partitions = (
        Window.partitionBy(lit(0))
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = materialized_df.groupBy("_range").agg(F.sum(value_col).alias("total"))
    offsets_df = totals_df.select(
        "_range", zeroifnull(F.sum("total").over(preceding_partitions)).alias("_base")
    )
    running_total = col("_base") + zeroifnull(F.sum(value_col).over(preceding_rows))
    return materialized_df.join(broadcast(offsets_df), "_range").select(
        *rows.columns, running_total.alias(output_col)
    )
