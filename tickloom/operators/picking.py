"""Deduplicate by key using aggregation, which, unlike a ranking window, can combine map-side."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the entire last row per key, ordered by ``order_by``, plus ``extra_aggs`` computed over the group.

    An aggregate with the same name as an input column replaces that column. Spark sorts by ``keys`` for this
    aggregation, which is fastest when the highest-cardinality key comes first.
    """
    return _select_row_per_key(max_by, df, keys, order_by, extra_aggs)


def earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``; see :func:`latest_by_key`."""
    return _select_row_per_key(min_by, df, keys, order_by, extra_aggs)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    selected_row = agg_func(struct(*value_cols), struct(*order_by)).alias("_picked")
    grouped = df.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return grouped.select(*keys, "_picked.*", *extra_aggs)
