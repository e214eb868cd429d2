"""Tests for column functions using hand-picked inputs."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

from pyspark.sql.functions import array, col, parse_json, timestamp_seconds

from tests.support import assert_rows, at, frame, tuples
from tickloom.functions import bitcoin, clock, prices, text, variants


def assert_expression_results(spark, schema, build_expressions, cases):
    """Check the expressions against each case, a tuple of input values followed by expected results."""
    num_inputs = schema.count(",") + 1
    inputs = frame(spark, schema, [case[:num_inputs] for case in cases])
    assert_rows(
        tuples(inputs.select("*", *build_expressions(*map(col, inputs.columns)))), cases
    )


def test_price_changes(spark):
    cases = [
        (110.0, 100.0, 10.0, 0.1, 1.1 ** (1 / 24) - 1),
        (0.0, 100.0, -100.0, -1.0, -1.0),
        (5.0, 0.0, 5.0, None, None),
        (-2.0, 1.0, -3.0, -3.0, math.nan),
        (math.inf, -1.0, math.inf, -math.inf, math.nan),
        (math.nan, 1.0, math.nan, math.nan, math.nan),
        (7.0, None, None, None, None),
    ]
    assert_expression_results(
        spark,
        "a double, b double",
        lambda a, b: prices.price_changes(a, b).values(),
        cases,
    )


def test_basket_total_treats_null_price_as_zero(spark):
    cases = [(1.5, 2.0, 3.5), (None, -2.0, -2.0), (None, None, 0.0)]
    assert_expression_results(
        spark, "a double, b double", lambda a, b: [prices.basket_total(a, b)], cases
    )


def test_only_finite_positive_prices_are_valid(spark):
    cases = [
        (1e-300, True),
        (0.0, False),
        (-1.0, False),
        (math.inf, False),
        (math.nan, False),
        (None, None),
    ]
    assert_expression_results(
        spark, "a double", lambda a: [prices.is_valid_price(a)], cases
    )


def test_periods_use_utc_including_pre_epoch_timestamps(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    last_hour = datetime(1969, 12, 31, 23, tzinfo=UTC)
    cases = [
        (at(), date(2025, 3, 1), at(), at()),
        (at(1e-6), date(2025, 3, 1), at(), at(60)),
        (at(-1e-6), date(2025, 2, 28), at(hours=-1), at()),
        (
            last_hour.replace(minute=59, second=59, microsecond=5),
            date(1969, 12, 31),
            last_hour,
            epoch,
        ),
    ]

    def build_period_columns(ts):
        next_minute = timestamp_seconds(clock.next_grid_index(ts, 60) * 60)
        return [clock.utc_day(ts), clock.period_start(ts, clock.HOUR), next_minute]

    assert_expression_results(spark, "ts timestamp", build_period_columns, cases)


def test_lookback_starts_one_day_before_timestamp_truncated_to_seconds(spark):
    cases = [(at(5.7, days=1), at(5), at(5, hours=1))]
    assert_expression_results(
        spark,
        "ts timestamp",
        lambda ts: [clock.lookback_bounds(ts)[bound] for bound in ("lo", "hi")],
        cases,
    )


def test_sender_and_recipient_names_follow_different_rules(spark):
    cases = [
        ("\t Shop\xa0\n", "0x1", "Shop", "Shop"),
        (" 0x12...34", "0x1", None, None),
        ("0X12", "0x1", "0X12", "0X12"),
        (" ", "0x1", None, ""),
        ("vault", "vault", None, "vault"),
        (None, None, None, None),
    ]
    assert_expression_results(
        spark,
        "a string, b string",
        lambda a, b: [text.sender_name(a, b), text.recipient_name(a)],
        cases,
    )


def test_parses_numeric_strings(spark):
    cases = [
        ("\xa0 12\n", 12, 12.0),
        ("-.5e1", None, -5.0),
        ("9223372036854775808", None, 2.0**63),
        *(
            (invalid, None, None)
            for invalid in ("", "1,250", "NaN", "1e999", "1d", "0x10", "1 2", "٣", None)
        ),
    ]
    assert_expression_results(
        spark,
        "a string",
        lambda a: [text.parse_integer(a), text.parse_number(a)],
        cases,
    )


def test_amount_and_money_parsers_strip_units_and_currency_symbols(spark):
    cases = [
        ("0.38 ETH", "$1,066.06", 0.38, 1066.06),
        ("5 wei", "€7", 5.0, 7.0),
        ("1,250 ETH", "$", None, None),
        ("<0.000001 ETH", "", None, None),
        ("1", None, None, None),
    ]
    assert_expression_results(
        spark,
        "a string, b string",
        lambda a, b: [text.parse_amount(a), text.parse_money(b)],
        cases,
    )


def test_only_ascii_letters_are_lowercased(spark):
    cases = [("0xABcI", "0xabci"), ("ÉİK", "Éİk"), (None, None)]
    assert_expression_results(spark, "a string", lambda a: [text.lower_ascii(a)], cases)


def test_virtual_size_rounds_up(spark):
    cases = [(400, 100), (401, 101), (1, 1), (0, None), (-4, None), (2**63 - 1, 2**61)]
    assert_expression_results(
        spark, "a long", lambda a: [bitcoin.virtual_size(a)], cases
    )


def test_total_satoshis_is_null_on_overflow(spark):
    cases = [(2**53, 1, 2**53 + 1), (2**62, 2**62, None)]
    assert_expression_results(
        spark,
        "a long, b long",
        lambda a, b: [bitcoin.total_satoshis(array(a, b))],
        cases,
    )


def test_json_values_are_read_without_type_coercion(spark):
    cases = [
        ("5", "number", 5.0, 5),
        ("-5.0", "number", -5.0, None),
        ("1e2", "number", 100.0, None),
        ("1e999", "number", math.inf, None),
        ("9223372036854775808", "number", 2.0**63, None),
        ('"5"', "string", None, None),
        ('"Infinity"', "string", None, None),
        ("true", "boolean", None, None),
        ("null", "null", None, None),
        ("[5]", "array", None, None),
        ("{}", "object", None, None),
        (None, None, None, None),
    ]
    readers = [variants.json_kind, variants.as_number, variants.as_integer]
    assert_expression_results(
        spark, "a string", lambda a: [read(parse_json(a)) for read in readers], cases
    )
