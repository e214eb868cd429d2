"""Export current metric values in the Prometheus text exposition format, for existing dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_replace,
    replace,
    unix_millis,
    when,
)

from tickloom.operators.series import SERIES, latest_values
from tickloom.sources.tables import read_table

# Fields: metric name, labels, value and timestamp in epoch milliseconds.
_LINE_FORMAT = '%s{job="%s",instance="%s"%s} %s %d'
_INVALID_NAME_PATTERN = r"^[0-9]|[^a-zA-Z0-9_:]|\A\z"


def exposition_lines(samples: DataFrame) -> DataFrame:
    """Format the latest sample of each series as an exposition ``line``.

    Invalid characters in metric names become ``_``. Renamed series get an ``original_name`` label to avoid collisions.
    """
    name = regexp_replace("metric", _INVALID_NAME_PATTERN, "_")
    original_name_label = when(
        name != col("metric"),
        format_string(',original_name="%s"', _escape_label("metric")),
    ).otherwise("")
    raw_value = col("sample_value").cast("string")
    value = (
        when(raw_value == "Infinity", "+Inf")
        .when(raw_value == "-Infinity", "-Inf")
        .otherwise(raw_value)
    )
    line = format_string(
        _LINE_FORMAT,
        name,
        _escape_label("job"),
        _escape_label("instance"),
        original_name_label,
        value,
        unix_millis("ts"),
    )
    return latest_values(samples).select(*SERIES, line.alias("line"))


def export_current_values(samples: DataFrame, output: str) -> DataFrame:
    """Write each series' current value in exposition format to the directory ``output``, which must not exist."""
    exposition_lines(samples).select("line").orderBy("line").write.text(output)
    return samples.sparkSession.read.text(output)


def _escape_label(column: str) -> Column:
    return replace(regexp_replace(column, r'(["\\])', r"\\$1"), lit("\n"), lit(r"\n"))


def metric_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposition line for each stored series."""
    return exposition_lines(read_table(spark, data_dir, "metric_samples"))
