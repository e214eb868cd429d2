"""Compute quantiles for groups too large to fit in a single task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    percentile_approx,
    when,
)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[Column | str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 2_000,
) -> DataFrame:
    """Return each group's count ``n`` and ``p<percentile>`` columns, with a rank error of at most ``n / accuracy``."""
    sketch = percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates = (
        sketch[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    )
    return df.groupBy(*keys).agg(count(value_col).alias("n"), *estimates)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute each group's exact median as ``output_col``, averaging the two middle values for even counts.

    Spark's ``median`` keeps all of a group's distinct values in one task's memory. This function first
    uses a quantile sketch to find lower and upper bounds on the median. Clamping values to those bounds
    preserves the median, and after a map-side count only the distinct values within the bounds need sorting:
    at most about six per ``accuracy`` rows.
    """
    values = df.filter(col(value_col).isNotNull()).select(*keys, value_col)
    margin = 2 / accuracy
    approx_bounds = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    # Skip clamping for small groups, where the margin is less than one row and could miss the upper middle value.
    bounds = when(count("*") > 2 * accuracy, approx_bounds).alias("bracket")
    clamped = least(greatest(value_col, col("bracket")[0]), col("bracket")[1])
    counts = (
        values.join(
            values.groupBy(*keys).agg(bounds).filter(col("bracket").isNotNull()),
            list(keys),
            "left",
        )
        .groupBy(*keys, clamped.alias(value_col))
        .count()
    )
    window = Window.partitionBy(*keys)
    cumulative_counts = counts.withColumns(
        {
            "through": F.sum("count").over(window.orderBy(value_col)),
            "total": F.sum("count").over(window),
        }
    )
    preceding_count = col("through") - col("count")
    median_rows = cumulative_counts.filter(
        col("total").between(2 * preceding_count, 2 * col("through"))
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias(output_col))
