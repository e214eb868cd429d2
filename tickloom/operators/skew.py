"""Join per-key aggregates back to skewed data, where one key may account for a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def join_skewed_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``keys`` so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark would normally run the join in the same stage as the aggregation, but AQE only splits a skewed join
    when both sides come directly from a shuffle. Passing the aggregate through a generator hides its output
    partitioning, which forces another shuffle.
    """
    return df.join(aggregated.select(inline(array(struct("*")))), list(keys), how)
