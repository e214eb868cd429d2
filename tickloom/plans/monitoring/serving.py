"""End-to-end monitoring pipeline: collect all jobs' samples into a metric store and serve every view from it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickloom.functions.clock import HOUR, MINUTE
from tickloom.operators.series import SERIES
from tickloom.plans.monitoring.dashboards import PANELS, query_panels, current_values
from tickloom.plans.monitoring.store import SAMPLED_TABLES, collect_samples, downsample
from tickloom.sources.schemas import TABLE_SCHEMAS
from tickloom.sources.scratch import create_scratch_dir
from tickloom.sources.tables import read_parquet, read_tables


def run_monitoring(
    samples: DataFrame,
    log: DataFrame,
    ticks: DataFrame,
    metrics: DataFrame,
    output: str,
) -> DataFrame:
    """Write the four jobs' ``samples`` and ``summaries``, overwriting affected date partitions, and return all views.

    The ``view`` column is a panel name, ``current``, ``five_minutes`` or ``hour``. Columns that don't apply
    to a view are null.
    """
    collect_samples(samples, log, ticks, metrics, output)
    store = read_parquet(
        samples.sparkSession, f"{output}/samples", TABLE_SCHEMAS["metric_samples"]
    )
    summaries = downsample(
        store, output, steps_s=(5 * MINUTE, HOUR)
    ).withColumnsRenamed({"period_start": "ts", "last_value": "sample_value"})
    views = [
        query_panels(store, PANELS).withColumnRenamed("panel", "view"),
        current_values(store).withColumn("view", lit("current")),
        summaries.withColumn(
            "view", when(col("step_seconds") == HOUR, "hour").otherwise("five_minutes")
        ),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), views
    ).select(
        "view",
        *SERIES,
        "ts",
        "sample_value",
        "stale",
        "samples",
        "min_value",
        "max_value",
        "sum_value",
    )


def monitoring_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metric store and return its panels, current values and downsampled summaries."""
    return run_monitoring(
        *read_tables(spark, data_dir, *SAMPLED_TABLES),
        create_scratch_dir(spark, "monitoring"),
    )
