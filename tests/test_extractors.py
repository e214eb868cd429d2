"""Tests for the Bitcoin, Ethereum and feed extractors: output tables, quarantined records and strict mode."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from tests import payloads
from tests.support import (
    assert_same_table,
    at,
    frame,
    read_input_table,
    records,
    stated,
    strict_json,
    collect_task_metrics,
    tuples,
)
from tickloom.catalog import named_queries
from tickloom.operators import feed
from tickloom.operators.markup import html_elements
from tickloom.plans.bitcoin import extract as bitcoin
from tickloom.plans.bitcoin.ledger import build_ledger
from tickloom.plans.chains.extract_all import extract_sources
from tickloom.plans.ethereum import extract as ethereum
from tickloom.plans.feed import typed_tables
from tickloom.plans.feed.profile import profile_paths
from tickloom.plans.feed.typed_tables import (
    feed_typed_tables,
    load_typed_tables,
    table_name,
)
from tickloom.sources.keyed_table import read_output
from tickloom.sources.quarantine import BadRecordError
from tickloom.sources.tables import read_tables

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def test_only_invalid_responses_have_a_rejection_reason(spark, data_dir):
    verdicts = bitcoin.btc_validate_details(spark, data_dir)
    expected = stated("btc_verdicts", data_dir)
    assert_same_table(verdicts.drop("reason"), expected)
    reason_counts = Counter(tuples(verdicts, "verdict", "reason"))
    assert all(
        (verdict == "valid") != bool(reason) for verdict, reason in reason_counts
    )
    summary = tuples(
        bitcoin.validate_records(spark, data_dir), "verdict", "reason", "responses"
    )
    assert summary == [(*key, count) for key, count in reason_counts.items()]


def test_ledger_can_be_built_from_stored_details(spark, odd_dir, output):
    bitcoin.validate_details(*read_tables(spark, odd_dir, "btc_tx_responses"), output)
    assert_same_table(
        build_ledger(read_output(spark, f"{output}/details")),
        stated("btc_ledger_entries", odd_dir),
    )


def test_resolves_list_entries_in_order_and_quarantines_invalid_entries(spark, output):
    entries = [
        payloads.make_tx_summary("t", fee=1),
        None,
        payloads.make_tx_summary("unknown"),
        payloads.make_tx_summary("t"),
    ]
    lists = frame(
        spark,
        "btc_list_responses",
        [(1, at(), 200, json.dumps(entries)), (2, at(), 200, "{}")],
    )
    bodies = [json.dumps(payloads.transaction(fee=fee)) for fee in (5, 7, "invalid")]
    responses = frame(
        spark,
        "btc_tx_responses",
        [(i, "t", at(i), 200, body) for i, body in enumerate(bodies)],
    )
    bitcoin.extract_transactions(lists, responses, output)
    stored = read_output(spark, f"{output}/transactions").select(
        "pos", "transaction.fee", "transaction.vin"
    )
    assert tuples(stored) == [
        (0, 7, [payloads.make_tx_input()]),
        (3, 7, [payloads.make_tx_input()]),
    ]
    assert tuples(
        read_output(spark, f"{output}/quarantine"), "document_id", "position", "reason"
    ) == [
        ("1", "1", "$ must be an object"),
        ("1", "2", "no valid detail"),
        ("2", None, "not a complete JSON array"),
    ]


def test_parses_explorer_rows_and_quarantines_invalid_rows(spark, output):
    valid_row = payloads.explorer_row(sender=("0x111", " Shop &amp; Co "))
    rows = [
        valid_row,
        f"<!-- {valid_row} -->",
        "<tr><th>again</th></tr>",
        payloads.explorer_row(block="(pending)"),
    ]
    html = payloads.explorer_page([*rows, valid_row.replace("Copy Address", "Copy")])
    pages = frame(
        spark, "eth_pages", [(1, "url", at(), 200, html), (2, "url", at(), None, None)]
    )
    record = (
        "0xabc",
        "Transfer",
        19,
        0.5,
        1125.38,
        0.00042,
        "5 secs ago",
        "0x111",
        "Shop & Co",
        "0x222",
        None,
    )
    assert tuples(ethereum.extract_transactions(pages, output)) == [
        (1, 1, *record, at())
    ]
    assert tuples(
        read_output(spark, f"{output}/quarantine"), "document_id", "position", "reason"
    ) == [
        ("1", "2", "fewer than 12 cells"),
        ("1", "3", "blockno is missing or unreadable"),
        ("1", "4", "from_id is missing or unreadable"),
        ("2", None, "the page has no table rows"),
    ]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (bitcoin.extract_transactions, ["btc_list_responses", "btc_tx_responses"]),
        (bitcoin.validate_details, ["btc_tx_responses"]),
        (ethereum.extract_transactions, ["eth_pages"]),
    ],
)
def test_strict_mode_fails_before_writing_but_accepts_valid_input(
    spark, odd_dir, output, job, tables
):
    with pytest.raises(BadRecordError):
        job(*read_tables(spark, odd_dir, *tables), output, strict=True)
    assert not Path(output).exists()
    valid_rows = {
        "btc_list_responses": (
            1,
            at(),
            200,
            json.dumps([payloads.make_tx_summary("t")]),
        ),
        "btc_tx_responses": (1, "t", at(), 200, json.dumps(payloads.transaction())),
        "eth_pages": (
            1,
            "url",
            at(),
            200,
            payloads.explorer_page([payloads.explorer_row()]),
        ),
    }
    assert (
        job(
            *(frame(spark, table, [valid_rows[table]]) for table in tables),
            output,
            strict=True,
        ).count()
        == 1
    )


@pytest.mark.parametrize("status, fee", [(200, "10"), (500, 10)])
def test_strict_mode_rejects_invalid_detail_after_valid_detail(
    spark, output, status, fee
):
    lists = frame(
        spark,
        "btc_list_responses",
        [(1, at(), 200, json.dumps([payloads.make_tx_summary("t")]))],
    )
    attempts = enumerate(
        [(200, payloads.transaction()), (status, payloads.transaction(fee=fee))]
    )
    response_rows = [
        (i, "t", at(i), code, json.dumps(body)) for i, (code, body) in attempts
    ]
    responses = frame(spark, "btc_tx_responses", response_rows)
    with pytest.raises(BadRecordError, match="bitcoin_detail document 1"):
        bitcoin.extract_transactions(lists, responses, output, strict=True)


def test_rerun_deletes_newly_rejected_record(spark, output):
    def extract(*pages):
        rows = [
            (day, "url", at(days=day), 200, payloads.explorer_page([row]))
            for day, row in enumerate(pages)
        ]
        return tuples(
            ethereum.extract_transactions(frame(spark, "eth_pages", rows), output),
            "page_id",
        )

    assert extract(payloads.explorer_row(), payloads.explorer_row()) == [(0,), (1,)]
    assert extract(payloads.explorer_row(block="(pending)")) == [(1,)]


def test_oversized_character_reference_does_not_break_parsing(spark):
    # Synthetic, deliberately malformed HTML.
    references = f"&#{'9' * 5_000};&#{'0' * 5_000}65;"
    links = html_elements(
        frame(
            spark, "pages", [(1, "url", f'<a title="{references}">{references}</a>')]
        ),
        "a",
    )
    assert tuples(links, "text", "attrs") == [("\ufffdA", [("title", "\ufffdA")])]


def test_sections_preserve_arbitrary_precision_numbers(spark):
    members = {
        "a": "1e999",
        "b": "1234567890" * 5,
        "c": f'[-0.{"3" * 45},{{"d":2.5E-400}},"1e9 \\" ,7e7",12,true]',
    }
    payload = "{" + ", ".join(f'"{key}": {text}' for key, text in members.items()) + "}"
    validated = feed.validate_frames(
        frame(spark, "feed_frames", [(1, 0, at(), payload)])
    )
    assert tuples(feed.sections(validated), "section", "content", "kind") == [
        (*member, kind)
        for member, kind in zip(members.items(), ("number", "number", "array"))
    ]


def test_full_extraction_after_partial_run_adds_missing_records(spark, odd_dir, output):
    inputs = read_tables(
        spark,
        odd_dir,
        "btc_list_responses",
        "btc_tx_responses",
        "eth_pages",
        "feed_frames",
    )
    extract_sources(
        *(table.filter(f"{table.columns[0]} < 20") for table in inputs), output
    )
    assert_same_table(
        extract_sources(*inputs, output), stated("extract_all_sources", odd_dir)
    )


def extract_rows(spark, output, lists=(), responses=(), pages=(), frames=()):
    tables = {
        "btc_list_responses": lists,
        "btc_tx_responses": responses,
        "eth_pages": pages,
        "feed_frames": frames,
    }
    return tuples(
        extract_sources(
            *(frame(spark, name, rows) for name, rows in tables.items()), output
        )
    )


def test_report_does_not_rescan_frames_or_new_records(spark, tmp_path, output):
    count = 2_000
    frame(
        spark, "feed_frames", [(i, 0, at(i), '{"a": 1}') for i in range(count)]
    ).write.parquet(f"{tmp_path}/frames")
    empty_inputs = [
        frame(spark, name, [])
        for name in ("btc_list_responses", "btc_tx_responses", "eth_pages")
    ]
    frames = spark.read.parquet(f"{tmp_path}/frames")
    records_read = collect_task_metrics(
        spark,
        lambda: extract_sources(*empty_inputs, frames, output).collect(),
        "inputRecords",
    )
    assert count <= sum(records_read) < 1.1 * count


def test_rerun_report_counts_retained_partitions_and_excludes_cleared_ones(
    spark, output
):
    first_batch = [(day, 0, at(days=day), '{"a": 1, "b": 2}') for day in range(3)]
    assert ("feed", 3, 0, 6, 0) in extract_rows(spark, output, frames=first_batch)
    second_batch = [(0, 0, at(), '{"a": 1}'), (1, 0, at(days=1), None)]
    assert ("feed", 2, 1, 3, 0) in extract_rows(spark, output, frames=second_batch)
    assert tuples(read_output(spark, f"{output}/feed"), "frame_id") == [
        (0,),
        (2,),
        (2,),
    ]


def test_report_counts_handle_empty_documents_duplicate_ids_and_nulls(spark, output):
    lists = [(1, at(), 200, "[]"), (1, at(), 200, "[]"), (2, at(), None, None)]
    pages = [
        (1, "url", at(), 200, payloads.explorer_page([])),
        (1, "url", at(), 200, None),
    ]
    frames = [
        (1, 0, at(), '{"a": 1}'),
        (1, 0, at(), '{"b": 1}'),
        (None, 0, None, '{"c": 1}'),
        (2, 0, at(), "{}"),
    ]
    assert extract_rows(spark, output, lists=lists, pages=pages, frames=frames * 2) == [
        ("bitcoin", 3, 1, 0, 0),
        ("ethereum", 2, 1, 0, 0),
        ("feed", 3, 0, 3, 0),
    ]


@pytest.mark.parametrize("query", ["feed_sections", "stream_feed_sections"])
def test_sections_round_trip_to_frame_members(spark, data_dir, query):
    expected = []
    for frame_id, connection_id, received_at, payload in set(
        tuples(read_input_table(data_dir, "feed_frames"))
    ):
        document = strict_json(payload)
        for key, value in document.items() if isinstance(document, dict) else ():
            size = len(value) if isinstance(value, dict | list) else None
            expected.append(
                (
                    frame_id,
                    key,
                    connection_id,
                    received_at,
                    JSON_TYPE_NAMES.get(type(value), "null"),
                    size,
                    value,
                )
            )
    sections = tuples(named_queries()[query](spark, data_dir))
    assert [(*row, json.loads(content)) for *row, content in sections] == sorted(
        expected
    )


def test_profile_fully_traverses_deeply_nested_and_wide_frames(spark):
    deep_json = '{"a": ["]]\\"]}", ' + "[" * 200 + "]" * 200 + "]}"
    wide_json = json.dumps({"b": [{"c": [i]} for i in range(50_000)]})
    profile = profile_paths(
        frame(spark, "feed_frames", [(1, 0, at(), deep_json), (2, 0, at(), wide_json)])
    )
    occurrences = {
        (path, kind): count
        for path, kind, count in tuples(profile, "path", "kind", "occurrences")
    }
    assert occurrences["/a" + "/*" * 200, "array"] == 1
    assert occurrences["/b/*/c/*", "number"] == 50_000


def test_typed_table_schema_evolution_preserves_existing_rows(spark, output):
    def load(frame_id, day, payload):
        return load_typed_tables(
            frame(spark, "feed_frames", [(frame_id, 0, at(days=day), payload)] * 2),
            output,
        )

    load(1, 0, '{"blocks": [{"size": 1}, {"size": 2}], "Blocks": true}')
    for _ in range(2):
        load(2, 1, '{"blocks": [{"size": 2.5, "pool": {"name": "x"}, "fees": [1]}]}')
    blocks = read_output(spark, f"{output}/tables/blocks")
    assert tuples(blocks, "frame_id", "pos", "size", "pool_name", "fees") == [
        (1, 0, 1.0, None, None),
        (1, 1, 2.0, None, None),
        (2, 0, 2.5, "x", [1]),
    ]
    assert tuples(
        read_output(spark, f"{output}/tables/{table_name('Blocks')}"), "value"
    ) == [(True,)]


def test_arrays_are_typed_and_objects_keyed_by_ids_become_maps(spark, output):
    def load(frame_id, payload):
        return load_typed_tables(
            frame(spark, "feed_frames", [(frame_id, 0, at(), json.dumps(payload))]),
            output,
        )

    fees = {f"id{i}": {"fee": i} for i in range(3_000)}
    load(1, {"pool": {"txs": fees, "x" * 80: [{"a": 1, "B": [0.5]}]}})
    catalog = load(2, {"pool": {"txs": {"late": {"fee": 0.5}}}})
    assert tuples(
        catalog.dropna(), "table_name", "path", "column_name", "data_type"
    ) == [
        ("pool", "/txs", "txs", "map<string,struct<fee:double>>"),
        ("pool", "/" + "x" * 80, "x" * 60, "array<struct<b:array<double>,a:bigint>>"),
    ]
    assert catalog.count() < 20
    first, second = (
        read_output(spark, f"{output}/tables/pool").orderBy("frame_id").collect()
    )
    assert (first.asDict(recursive=True)["txs"], first["x" * 60], second.txs) == (
        fees,
        [([0.5], 1)],
        {"late": (0.5,)},
    )


def test_sections_beyond_the_limit_share_a_table(spark, output, monkeypatch):
    monkeypatch.setattr(typed_tables, "MOST_MEMBERS", 1)
    frames = [(i, 0, at(), json.dumps({"usual": 0, f"id{i}": i})) for i in range(3)]
    load_typed_tables(frame(spark, "feed_frames", frames), output)
    assert read_output(spark, f"{output}/tables/usual").count() == 3
    shared_table = read_output(spark, f"{output}/tables/{typed_tables.SHARED_TABLE}")
    assert tuples(shared_table, "section", "value") == [(f"id{i}", i) for i in range(3)]


def test_catalog_lists_inferred_feed_column_types(spark, sample_dir):
    types = {
        (row["section"], row["path"]): row["data_type"]
        for row in records(feed_typed_tables(spark, sample_dir))
    }
    assert types["mempool-blocks", "/n"] == "bigint"
    assert types["mempool-blocks", "/median_fee"] == "double"
    assert types["pong", ""] == "boolean"
