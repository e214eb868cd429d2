"""Test JSON parsing and Bitcoin transaction validation."""

from __future__ import annotations

import copy
import json
import operator
import random
from functools import reduce

from tests import payloads
from tests.support import at, frame, strict_json, tuples
from tickloom.operators import bitcoin
from tickloom.operators.documents import parse_documents

ABSENT = object()
OPTIONAL_FIELDS = {"scriptpubkey_address", "block_height", "block_time", "block_hash"}


def test_accepts_same_json_objects_as_python_parser(spark):
    # Fuzz the parser with synthetic, deliberately corrupted JSON.
    rng = random.Random(1)
    valid_json = '{"a": [1, 2.5e3, {"b": null}], "c\\n": "x\\u00e9,]", "dd": true} '
    texts = [
        *payloads.MALFORMED_JSON,
        "{}],1",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "\ufeff{}",
        "{}\0",
        "{}//",
        "{}\n",
    ]
    for _ in range(3_000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:pos]
            + rng.choice(["", *'{}[],:"\\ \t\x01.-+e0x'])
            + valid_json[pos + rng.randrange(3) :]
        )
    contents = [
        b'{"a":"\xc3"}',
        b'{"a":"\xed\xa0\x80"}',
        *(text and text.encode() for text in texts),
    ]
    parsed_df = parse_documents(
        frame(spark, "id long, payload binary", enumerate(contents)), "payload"
    )
    is_parseable = {
        content: error is None
        for content, error in tuples(parsed_df.select("payload", "error"))
    }
    assert is_parseable == {
        content: isinstance(strict_json(content), dict) for content in is_parseable
    }
    assert 100 < sum(is_parseable.values()) < len(is_parseable) / 2


def test_valid_json_exceeding_parser_limits_reports_limit_error(spark):
    long_number = '{"a": ' + "1" * 1_200 + "}"
    deeply_nested = '{"a":' * 1_100 + "1" + "}" * 1_100
    texts = ['{"a": 1', json.dumps({"k" * 60_000: 1}), long_number, deeply_nested]
    parsed_df = parse_documents(
        frame(spark, "id long, payload string", enumerate(texts)), "payload"
    )
    is_limit_error = [
        "limits of the parser" in error
        for _, error in tuples(parsed_df.select("id", "error"))
    ]
    assert is_limit_error == [False, True, True, True]


def test_validates_presence_and_type_of_every_transaction_field(spark):
    status = {"confirmed": True, "block_height": 1, "block_time": 2, "block_hash": "h"}
    valid_tx = payloads.transaction(
        status=status, vin=[payloads.make_tx_input(), payloads.make_tx_input()]
    )
    cases = []
    for path, original in walk_json(valid_tx):
        for value in (ABSENT, None, 7, 7.0, 2**63, "7", False, [], {}):
            same_type = type(value) is type(original) and value not in (2**63, {})
            is_optional = path[-1] in {*OPTIONAL_FIELDS, "witness"} or isinstance(
                path[-1], int
            )
            is_valid = (
                same_type
                or (value is ABSENT and is_optional)
                or (value is None and path[-1] in OPTIONAL_FIELDS)
            )
            cases.append(
                (
                    json.dumps(replace_at_path(valid_tx, path, value)),
                    "valid" if is_valid else "schema",
                )
            )
    responses_df = frame(
        spark,
        "btc_tx_responses",
        [(i, "t", at(), 200, body) for i, (body, _) in enumerate(cases)],
    )
    verdicts = tuples(
        bitcoin.check_details(responses_df).select("response_id", "verdict")
    )
    assert [(cases[i][0], verdict) for i, verdict in verdicts] == cases


def test_first_failing_check_determines_verdict_and_error(spark):
    valid = json.dumps(payloads.transaction(Fee="unknown keys are ignored"))
    wrong_type = json.dumps(
        payloads.transaction(vin=[payloads.make_tx_input(value="1")])
    )
    responses = [
        (None, None),
        (404, valid),
        (200, None),
        (200, valid[:-1]),
        (200, "[]"),
        (200, wrong_type),
        (200, valid),
    ]
    responses_df = frame(
        spark,
        "btc_tx_responses",
        [(i, "t", at(), *response) for i, response in enumerate(responses)],
    )
    assert tuples(
        bitcoin.check_details(responses_df).select("response_id", "verdict", "error")
    ) == [
        (0, "http", "no response"),
        (1, "http", "HTTP status 404"),
        (2, "json", "no body"),
        (3, "json", "not a complete JSON object"),
        (4, "json", "not a complete JSON object"),
        (5, "schema", "$.vin[*].prevout.value must be an integer"),
        (6, "valid", None),
    ]


def test_parsing_preserves_transaction_fields(spark):
    input_without_witness = replace_at_path(
        payloads.make_tx_input("p", 3, address=None), ["witness"], ABSENT
    )
    document = payloads.transaction(
        vin=[payloads.make_tx_input(), input_without_witness],
        vout=[payloads.output(2**62, "é")],
    )
    responses_df = frame(
        spark,
        "btc_tx_responses",
        [(1, "asked", at(), 200, json.dumps(document, indent=2))],
    )
    (row,) = bitcoin.parse_valid_details(responses_df).toArrow().to_pylist()
    assert row["vin"] == [
        payloads.make_tx_input(),
        input_without_witness | {"witness": []},
    ]
    assert row["vout"] == document["vout"]
    assert (row["txid"], row["stated_txid"], row["confirmed"], row["block_height"]) == (
        "asked",
        "t",
        False,
        None,
    )


def walk_json(value, path=()):
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for key, child in children:
        yield (*path, key), child
        yield from walk_json(child, (*path, key))


def replace_at_path(document, path, value):
    document = copy.deepcopy(document)
    parent = reduce(operator.getitem, path[:-1], document)
    if value is ABSENT:
        del parent[path[-1]]
    else:
        parent[path[-1]] = value
    return document
