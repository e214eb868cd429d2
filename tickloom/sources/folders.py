"""Plain Parquet outputs, partitioned by UTC date or micro-batch for idempotent writes."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    collect_set,
    concat,
    concat_ws,
    count,
    current_timestamp,
    explode,
    lit,
)
from pyspark.sql.types import StructType

from tickloom.functions.clock import utc_day
from tickloom.sources.files import Location

log = logging.getLogger(__name__)


def collect_distinct_dates(rows: DataFrame, *time_cols: Column | str) -> list[date]:
    """Collect the sorted distinct UTC dates in ``time_cols``. The result is bounded by date range, not row count."""
    days = rows.select(explode(array(*map(utc_day, time_cols)))).distinct()
    return sorted(day for (day,) in days.collect())


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read the given Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return (
            spark.range(1)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )
    return spark.read.schema(schema).options(**options).parquet(*paths)


def read_date_partitions(
    spark: SparkSession, path: str, schema: StructType, days: Iterable[date]
) -> DataFrame:
    """Read the given date partitions without listing the files in other partitions."""
    partitions = set(Location(spark, path).names()) & {f"day={day}" for day in days}
    return read_folders(
        spark, [f"{path}/{name}" for name in sorted(partitions)], schema, basePath=path
    )


def repartition_by_day(
    rows: DataFrame, time: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a ``day`` column and rebalance by ``within`` and ``day`` to avoid writing small files."""
    return rows.withColumn("day", utc_day(time)).hint("rebalance", *within, "day")


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def replace_date_partitions(
    rows: DataFrame,
    path: str,
    time: str,
    covering: DataFrame | None = None,
    within: Sequence[str] = (),
    order: Sequence[str] = (),
    tally: Observation | None = None,
) -> DataFrame:
    """Partition ``rows`` by the UTC date of ``time``, overwrite only those partitions, and return the table.

    ``covering`` holds the source data's timestamps. Its dates are also overwritten, so a date that no longer
    produces rows is cleared. ``within`` lists integer partition columns that precede the date.
    ``tally`` observes the dates written (``days``) and their row count (``rows``).
    """
    spark = rows.sparkSession
    partition_cols = [*within, "day"]
    partitioned = repartition_by_day(rows, time, within)
    if tally is not None:
        # Observe after the last shuffle so that task retries are not double-counted.
        days = collect_set("day").cast("array<string>")
        partitioned = partitioned.observe(
            tally, days.alias("days"), count("day").alias("rows")
        )
    partitioned = partitioned.sortWithinPartitions(*partition_cols, *order)
    stale_partitions = (
        set()
        if covering is None
        else _affected_partitions(Location(spark, path), len(partition_cols), covering)
    )
    write_observation = Observation()
    if stale_partitions:
        partition_path = concat_ws(
            "/", *(concat(lit(f"{name}="), name) for name in partition_cols)
        )
        partitioned = partitioned.observe(
            write_observation, collect_set(partition_path).alias("folders")
        )
    replace_partitions(partitioned, path, *partition_cols)
    for name in stale_partitions and stale_partitions.difference(
        write_observation.get["folders"]
    ):
        read_folders(spark, [], partitioned.drop(*partition_cols).schema).write.mode(
            "overwrite"
        ).parquet(f"{path}/{name}")
    return read_folders(spark, [path], partitioned.schema).select(*rows.columns)


def replace_days_and_count(
    rows: DataFrame, path: str, time: str, covering: DataFrame | None = None
) -> int:
    """Run :func:`replace_date_partitions` and return the table's row count without rereading the written dates."""
    spark = rows.sparkSession
    observation = Observation()
    table = replace_date_partitions(rows, path, time, covering, tally=observation)
    written_partitions = {f"day={day}" for day in observation.get["days"]}
    other_paths = [
        f"{path}/{name}"
        for name in Location(spark, path).names()
        if name not in written_partitions
    ]
    return observation.get["rows"] + (
        read_folders(spark, other_paths, table.schema).count() if other_paths else 0
    )


def filter_new_rows(
    existing: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys are not in the much larger ``existing`` table."""
    return rows.join(
        _matching_keys(existing, rows, keys), list(keys), "left_anti"
    ).select(*rows.columns)


def filter_existing_rows(
    existing: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys are in the much larger ``existing`` table."""
    return rows.join(
        _matching_keys(existing, rows, keys), list(keys), "left_semi"
    ).select(*rows.columns)


def append_new_rows(
    rows: DataFrame,
    path: str,
    time: str,
    keys: Sequence[str],
    order: Sequence[str] = (),
) -> None:
    """Append the rows whose keys are not already in the target date partitions.

    Existing data is never rewritten, and retrying a partial load appends only the missing rows.
    """
    spark = rows.sparkSession
    if Location(spark, path).names():
        rows = filter_new_rows(
            read_date_partitions(
                spark, path, rows.schema, collect_distinct_dates(rows, time)
            ),
            rows,
            keys,
        )
    repartition_by_day(rows, time).sortWithinPartitions("day", *order).write.mode(
        "append"
    ).partitionBy("day").parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own directory unless an earlier attempt did, and return the stored rows.

    The directory is published atomically and is immutable, so another stream can safely read from ``path``.
    """
    target = Location(rows.sparkSession, f"{path}/batch_id={batch_id}")
    if not target.exists():
        staging_dir = target.draft()
        rows.write.parquet(staging_dir.path)
        staging_dir.publish_as(target)
    return read_folders(rows.sparkSession, [target.path], rows.schema)


def write_samples(
    samples: DataFrame,
    path: str,
    time: str = "sample_ts",
    covering: DataFrame | None = None,
) -> DataFrame:
    """Write samples (one per series and timestamp) and return the table.

    Files are partitioned by date and sorted so that chart queries can skip most of the data.
    They use the ``metric_samples`` columns, so any reader of scraped samples can read them.
    """
    metric_samples = samples.withColumnRenamed(time, "ts").withColumn(
        "seq", lit(0).cast("long")
    )
    table = replace_date_partitions(
        metric_samples, path, "ts", covering, order=["metric", "ts"]
    )
    return table.withColumnRenamed("ts", time).drop("seq")


def append_report(spark: SparkSession, path: str, metrics: Mapping[str, float]) -> None:
    """Log a run's metrics and append them as a row to the job's report table."""
    log.info("%s: %s", path, dict(metrics))
    columns = [lit(value).alias(name) for name, value in metrics.items()]
    row = spark.range(1, numPartitions=1).select(
        current_timestamp().alias("reported_at"), *columns
    )
    row.write.mode("append").parquet(path)


def _affected_partitions(
    table: Location, depth: int, input_times: DataFrame
) -> set[str]:
    """Return the existing partition paths, ``depth`` levels deep, for the dates in ``input_times``."""
    partitions = table.names()
    for _ in range(1, depth):
        partitions = [
            f"{parent}/{child}"
            for parent in partitions
            for child in (table / parent).names()
        ]
    days = (
        {
            f"day={day}"
            for day in collect_distinct_dates(input_times, *input_times.columns)
        }
        if partitions
        else set()
    )
    return {
        partition for partition in partitions if partition.rpartition("/")[2] in days
    }


def _matching_keys(
    existing: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Semi and anti joins can only broadcast the right side. Putting a small batch there avoids shuffling the table.
    return existing.select(*keys).join(rows, list(keys), "left_semi")
