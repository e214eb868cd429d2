"""Helpers for handling NaN and infinity in floating-point columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is finite, or null if it is null.

    The comparison also rejects NaN, which Spark orders above infinity.
    """
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return when(is_finite(value), value)
