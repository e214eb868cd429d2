"""Test that every query accepts empty input tables."""

from __future__ import annotations

from functools import partial

from tests.support import tuples
from tickloom.catalog import named_queries
from tickloom.session import run_concurrently


def test_only_count_reports_return_rows_for_empty_input(spark, empty_dir):
    def run_query(name):
        return name, tuples(named_queries()[name](spark, empty_dir))

    results = run_concurrently(
        spark, (partial(run_query, name) for name in named_queries())
    )
    assert {name: rows for name, rows in results if rows} == {
        "extract_all_sources": [
            (source, 0, 0, 0, 0) for source in ("bitcoin", "ethereum", "feed")
        ],
        "stream_batch_totals": [(0, 0, 0.0, None, None)],
    }
