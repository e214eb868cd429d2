"""Column expressions for prices and their changes relative to an earlier reference price."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

HOURS_PER_DAY = 24


def is_valid_price(price: Column) -> Column:
    """Return whether a price is finite and positive. Uses two comparisons to allow Parquet predicate pushdown."""
    return (price > 0) & (price < math.inf)


def basket_total(*prices: Column) -> Column:
    """Sum the unit prices of the assets. Null prices count as 0, so the total is never null."""
    return reduce(
        operator.add, (coalesce(price, lit(0).cast("float")) for price in prices)
    )


def price_diff(price: Column, ref_price: Column) -> Column:
    """Return the signed price difference, preserving the numeric type of the inputs."""
    return price - ref_price


def price_performance(price: Column, ref_price: Column) -> Column:
    """Compute the simple return as a fraction; null if the reference price is zero."""
    return try_divide(price, ref_price) - 1


def price_growth(
    price: Column, ref_price: Column, periods: int = HOURS_PER_DAY
) -> Column:
    """Compute the compound growth rate per period; null if the reference price is zero, NaN if the signs differ."""
    ratio = try_divide(price, ref_price)
    return when(ratio < 0, math.nan).otherwise(F.pow(ratio, 1 / periods) - 1)


def price_changes(price: Column, ref_price: Column) -> dict[str, Column]:
    """Return the three 24-hour change metrics, keyed by column name."""
    return {
        "diff": price_diff(price, ref_price),
        "performance": price_performance(price, ref_price),
        "growth": price_growth(price, ref_price),
    }
