"""Batch and streaming readers for the input tables, which always apply the declared schemas."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros, zeroifnull
from pyspark.sql.types import StructType

from tickloom.sources.files import Location
from tickloom.sources.folders import collect_distinct_dates, read_date_partitions
from tickloom.sources.schemas import TABLE_SCHEMAS

_DOCUMENT_COLUMNS = {"body", "payload", "html"}
_SMALL_INPUT_BYTES_PER_CORE = 16 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the existing and new files of the table ``name`` in ``data_dir``."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or all Parquet files under a directory recursively."""
    return _repartition_small_documents(
        spark.read.schema(schema).parquet(path, recursiveFileLookup=True), path
    )


def read_dates(
    spark: SparkSession, path: str, schema: str, timestamps_df: DataFrame
) -> DataFrame:
    """Read only the date partitions that ``timestamps_df`` falls in, or the whole table if it has no date partitions."""
    location = Location(spark, path)
    if location.is_file() or not any(
        name.startswith("day=") for name in location.names()
    ):
        return read_parquet(spark, path, schema)
    return read_date_partitions(
        spark,
        path,
        StructType.fromDDL(schema),
        collect_distinct_dates(timestamps_df, *timestamps_df.columns),
    ).drop("day")


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the files arriving under a directory."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or a glob, so match a single file with a glob.
    parent_dir, separator, name = path.rpartition("/")
    pattern = (
        f"{parent_dir}{separator}{{{name}}}"
        if Location(spark, path).is_file()
        else path
    )
    return _repartition_small_documents(reader.parquet(pattern), path)


def get_time_range(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the min and max of ``time_col`` as literals for predicate pushdown. Both are null if ``df`` is empty."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    return timestamp_micros(lit(min_micros).cast("long")), timestamp_micros(
        lit(max_micros).cast("long")
    )


def split_by_range(
    df: DataFrame, split_col: Column, num_splits: int = 2
) -> list[DataFrame]:
    """Split a backlog into equal-width ranges of the integer ``split_col`` that cover each row exactly once."""
    min_value, max_value = df.agg(
        zeroifnull(F.min(split_col)), zeroifnull(F.max(split_col))
    ).first()
    bounds = [
        min_value + (max_value + 1 - min_value) * i // num_splits
        for i in range(num_splits + 1)
    ]
    return [
        df.filter(split_col.between(start, end - 1))
        for start, end in pairwise(bounds)
        if start < end
    ]


def _repartition_small_documents(df: DataFrame, path: str) -> DataFrame:
    """Repartition small document inputs across all cores, as they are quick to scan but slow to parse on only a few."""
    spark = df.sparkSession
    if _DOCUMENT_COLUMNS.isdisjoint(df.columns):
        return df
    cores = spark.sparkContext.defaultParallelism
    if df.isStreaming:
        location = Location(spark, path)
        is_small = (
            location.is_file() and location.size() < cores * _SMALL_INPUT_BYTES_PER_CORE
        )
    else:
        is_small = (
            df._jdf.queryExecution().analyzed().stats().sizeInBytes()
            < cores * _SMALL_INPUT_BYTES_PER_CORE
        )
    return df.repartition(cores, df.columns[0]) if is_small else df
