"""Tests for idempotent, atomic writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import at, frame, tuples
from tickloom.session import run_concurrently
from tickloom.sources import folders, scratch
from tickloom.sources.files import Location
from tickloom.sources.keyed_table import KeyedTable, read_output
from tickloom.sources.tables import split_by_range

DAY_1, DAY_2, DAY_3 = at(), at(days=1), at(days=2)


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, "key string, ts timestamp, n long", values)


def add_up(counts):
    return counts.groupBy("key", "ts").agg(F.sum("n").alias("n"))


def test_merge_rewrites_only_affected_date_partitions(spark, rows, output):
    table = KeyedTable(spark, output, ["key", "ts"], time="ts")
    table.merge(rows(("a", DAY_1, 1), ("a", DAY_2, 1)), add_up)
    day_1_files = {path for path in table.read().inputFiles() if "2025-03-01" in path}
    table.merge(rows(("a", DAY_2, 2), ("b", DAY_3, 5)), add_up)
    assert tuples(table.read()) == [("a", DAY_1, 1), ("a", DAY_2, 3), ("b", DAY_3, 5)]
    assert day_1_files and day_1_files < set(table.read().inputFiles())


def test_merge_is_idempotent_for_replayed_batch(spark, rows, output):
    for batch_id in (0, 1, 1):
        KeyedTable(spark, output, ["key", "ts"]).merge(
            rows(("a", DAY_1, 1)), add_up, batch_id
        )
    assert tuples(read_output(spark, output)) == [("a", DAY_1, 2)]


def test_upsert_removes_updated_row_from_old_partition(spark, rows, output):
    table = KeyedTable(spark, output, ["key"], time="ts")
    table.upsert(rows(("a", DAY_1, 1), ("b", DAY_2, 1)))
    table.upsert(rows(("a", DAY_3, 2)))
    table.upsert(rows())
    assert tuples(table.read()) == [("a", DAY_3, 2), ("b", DAY_2, 1)]


def test_failed_merge_leaves_table_unchanged(spark, rows, output):
    table = KeyedTable(spark, output, ["key", "ts"], time="ts")
    table.merge(rows(("a", DAY_1, 2**62)), add_up)
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        table.merge(rows(("a", DAY_1, 2**62), ("b", DAY_2, 1)), add_up)
    assert tuples(table.read()) == [("a", DAY_1, 2**62)]


def test_writer_cleans_up_only_its_own_old_load_directories(spark, rows, output):
    KeyedTable(spark, output).overwrite(rows(("earlier run", DAY_1, 0)))
    (previous_run_dir,) = Path(output).glob("load-*")
    table = KeyedTable(spark, output)
    for n in range(12):
        table.overwrite(rows(("a", DAY_1, n)))
    assert previous_run_dir.exists()
    assert len(list(Path(output).glob("load-*"))) == 11
    assert tuples(table.read()) == [("a", DAY_1, 11)]


def test_conflicting_commit_is_rejected(spark, output):
    commit = Location(spark, output) / "1.json"
    commit.create_text("first")
    with pytest.raises(FileExistsError):
        commit.create_text("second")
    assert commit.read_text() == "first"


def test_replace_date_partitions_preserves_other_partitions(rows, output):
    folders.replace_date_partitions(
        rows(("a", DAY_1, 1), ("a", DAY_2, 1)), output, "ts"
    )
    assert tuples(
        folders.replace_date_partitions(rows(("b", DAY_2, 2)), output, "ts")
    ) == [("a", DAY_1, 1), ("b", DAY_2, 2)]


def test_append_new_rows_skips_existing_rows(spark, rows, output):
    folders.append_new_rows(rows(("a", DAY_1, 1)), output, "ts", ["key"])
    folders.append_new_rows(
        rows(("a", DAY_1, 1), ("late", DAY_1, 2), ("b", DAY_2, 3)),
        output,
        "ts",
        ["key"],
    )
    assert tuples(read_output(spark, output), "key", "n") == [
        ("a", 1),
        ("b", 3),
        ("late", 2),
    ]


def test_published_batch_is_immutable(rows, output):
    folders.write_batch(rows(("first attempt", DAY_1, 1)), output, 0)
    assert tuples(
        folders.write_batch(rows(("replay", DAY_1, 1)), output, 0), "key"
    ) == [("first attempt",)]


@pytest.mark.parametrize("numbers", [[], [7], [-(2**63), -1, 0, 1, 2**63 - 1]])
def test_split_by_range_includes_each_row_exactly_once(rows, numbers):
    splits = split_by_range(rows(*(("a", DAY_1, n) for n in numbers)), col("n"), 3)
    assert splits
    assert [n for split in splits for (n,) in tuples(split, "n")] == numbers


def test_materialize_writes_to_configured_checkpoint_dir(
    spark, rows, monkeypatch, output
):
    monkeypatch.setattr(spark.conf, "get", {scratch.CHECKPOINT_SETTING: output}.get)
    files = scratch.materialize(rows(("a", DAY_1, 1))).inputFiles()
    assert files and all(output in path for path in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(spark, "rows")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(6)]) == list(
        range(6)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
