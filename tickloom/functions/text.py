"""Parse names and numbers from the text of block explorer pages."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    translate,
    when,
)

from tickloom.functions.numbers import finite_or_null

# Hex address prefix, and the length of an amount's unit suffix.
ADDRESS_PREFIX = "0x"
UNIT_LENGTH = len(" ETH")

_PADDING = r"(?U)\A\s++|(?<!\s)\s++\z"
_INTEGER = r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z"
_DECIMAL = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return regexp_replace(text, _PADDING, "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    # `translate` is much slower than `lower`, so use it only for the rare non-ASCII strings.
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def recipient_name(text: Column) -> Column:
    """Return the display name (possibly empty), or null if the page shows a truncated address."""
    name = strip(text)
    return when(~name.startswith(ADDRESS_PREFIX), name)


def sender_name(text: Column, address: Column) -> Column:
    """Like :func:`recipient_name`, but also return null if the name is empty or equals the address."""
    return when(
        ~strip(text).isin(lit(""), coalesce(address, lit(""))), recipient_name(text)
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if the text is invalid or out of range."""
    return regexp_extract(text, _INTEGER, 1).try_cast("long")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN`` and ``1d``."""
    return finite_or_null(regexp_extract(text, _DECIMAL, 1).try_cast("double"))


def parse_amount(text: Column) -> Column:
    """Parse an amount such as ``0.38 ETH``. The unit suffix is dropped without validation, so ``5 wei`` yields 5."""
    return parse_number(left(text, length(text) - UNIT_LENGTH))


def parse_money(text: Column) -> Column:
    """Parse a monetary value such as ``$1,066.06``, ignoring the leading currency symbol."""
    return parse_number(replace(substr(text, lit(2)), lit(",")))
