"""Column expressions for Bitcoin transaction fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    shiftright,
    transform,
    try_add,
    when,
)

SATOSHIS_PER_COIN = 100_000_000


def fill_missing_witness(vin: Column) -> Column:
    """Replace a null witness with an empty array in each transaction input."""
    empty_witness = array().cast("array<string>")
    return transform(
        vin,
        lambda tx_in: tx_in.withField(
            "witness", coalesce(tx_in["witness"], empty_witness)
        ),
    )


def total_satoshis(amounts: Column | str) -> Column:
    """Return the exact sum of an array of amounts: 0 if it is empty, null on 64-bit overflow."""
    return aggregate(amounts, lit(0).cast("long"), try_add)


def virtual_size(weight: Column) -> Column:
    """Return the size in virtual bytes, ``ceil(weight / 4)``, or null if the weight is not positive."""
    return when(weight > 0, shiftright(weight - 1, 2) + 1)


def fee_rate(fee: Column, weight: Column) -> Column:
    """Return the fee rate in satoshis per virtual byte."""
    return fee / virtual_size(weight)
