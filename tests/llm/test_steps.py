"""Tests for the rules and helpers shared by all corpus operators."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.llm.corpus import create_docs_df
from tickloom.llm.arrays import rebatch_by_size
from tickloom.llm.steps import MaterializedTable, deduplicate_by_id, with_running_total
from tickloom.sources.scratch import get_shared_dir


def test_deduplicate_by_id_keeps_max_text(spark):
    docs = create_docs_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert deduplicate_by_id(docs).columns == docs.columns
    assert sorted(deduplicate_by_id(docs).select("doc_id", "text").collect()) == [
        (1, "b"),
        (2, None),
    ]


def test_materialized_table_uses_shared_dir_and_preserves_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    table = MaterializedTable(spark.range(5), total=F.sum("id"))
    files = [Path(urlparse(uri).path) for uri in table.rows.inputFiles()]
    assert (table["rows"], table["total"], spark.conf.get(conf_key)) == (
        5,
        10,
        original_value,
    )
    assert files and all(
        file.is_relative_to(urlparse(get_shared_dir(spark)).path) for file in files
    )
    table.drop()
    assert not any(file.exists() for file in files)


def test_running_total_accumulates_across_range_partitions(spark):
    totals = with_running_total(spark.range(1_000), [desc("id")], "id", "before")
    descending = range(999, -1, -1)
    assert sorted(totals.collect(), reverse=True) == list(
        zip(descending, accumulate(descending, initial=0))
    )


@pytest.mark.parametrize("limit", [1, 50, 10_000])
def test_rebatch_preserves_row_order_and_only_single_rows_exceed_limit(limit):
    texts = ["x" * (i * 37 % 90) for i in range(40)]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in rebatch_by_size([batch[:0], batch[:7], batch[7:]], "text", limit)
    ]
    assert sum(chunks, []) == texts
    assert all(len(chunk) == 1 or len("".join(chunk)) <= limit for chunk in chunks)
