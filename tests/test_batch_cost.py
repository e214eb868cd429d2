"""Test that small micro-batches read and rewrite little data, regardless of how much history is stored."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, timestamp_seconds

from tests.support import at, append_parquet_file, frame, collect_task_metrics, tuples
from tickloom.sources import folders
from tickloom.sources.files import Location, count_numbered_files
from tickloom.sources.keyed_table import KeyedTable, read_output
from tickloom.sources.schemas import TABLE_SCHEMAS
from tickloom.sources.tables import read_dates, stream_parquet
from tickloom.streaming import feed, quotes
from tickloom.streaming.batch_log import BatchLog, collect_periods

HOURS = 7 * 24


def get_rewritten_hours(
    spark, start_stream, input_table, batches, base_dir, output_table
):
    """Run a stream over two batches and return the hour partitions of ``output_table`` written by the second."""
    files = []
    for rows in batches:
        stream = stream_parquet(
            spark,
            append_parquet_file(base_dir / "input", input_table, rows),
            TABLE_SCHEMAS[input_table],
        )
        start_stream(stream, str(base_dir)).awaitTermination()
        files.append(set(read_output(spark, f"{base_dir}/{output_table}").inputFiles()))
    return sorted(re.search("hour=(.*?)/", path)[1] for path in files[1] - files[0])


def run_changes_stream(spark, base_dir, rows):
    """Append quotes to the input and run the price change stream until they are processed."""
    stream = stream_parquet(
        spark,
        append_parquet_file(base_dir / "input", "price_quotes", rows),
        TABLE_SCHEMAS["price_quotes"],
    )
    quotes.start_changes(stream, str(base_dir)).awaitTermination()


def test_lookup_prunes_unrelated_batches_and_periods(spark, output):
    def make_df(minutes):
        return frame(
            spark,
            "seq long, ts timestamp",
            [(minute, at(minutes=minute)) for minute in minutes],
        )

    log = BatchLog(spark, output, "ts")
    for day in range(10):
        day_df = make_df(range(day * 1_440, (day + 1) * 1_440))
        log.append(day_df, collect_periods(day_df, "ts"), day)
    batch_df = make_df([14_400, 14_399, 14_400 - 30 * 60, 3])
    scanned_df = log.earlier(batch_df, collect_periods(batch_df, "ts"), 10)
    scanned_dirs = sorted(path.split("/")[-3] for path in scanned_df.inputFiles())
    assert (scanned_dirs, scanned_df.count()) == (
        ["0-7", "batch_id=8", "batch_id=9"],
        15,
    )
    assert tuples(log.append_unseen(batch_df, ["seq"], 10), "seq") == [(14_400,)]
    assert log.read().count() == spark.read.parquet(output).count() == 14_401


def test_batch_log_records_periods_only_for_appended_rows(spark, output):
    def append(batch_id, *minutes):
        log = BatchLog(spark, output, "ts")
        batch_df = frame(
            spark,
            "seq long, ts timestamp",
            [(minute, at(minutes=minute)) for minute in minutes],
        )
        appended_df = log.append_unseen(batch_df, ["seq"], batch_id)
        assert log.periods(batch_id) == collect_periods(appended_df, "ts")
        return tuples(appended_df, "seq")

    assert append(0, 1, 1, 2_000) == [(1,), (2_000,)]
    assert append(1, 1, 60) == append(1, 1, 60) == [(60,)]
    assert append(2, 60) == append(3) == []


def test_quotes_are_not_rescanned_to_collect_periods(spark, tmp_path):
    rows = [(minute, at(minutes=minute), "a", "usd", 1.0) for minute in range(5_000)]
    records_read = collect_task_metrics(
        spark, lambda: run_changes_stream(spark, tmp_path, rows), "inputRecords"
    )
    # Up to six scans: one to store the quotes, two for sampling, one as history, and one each as probes
    # for the seed lookup and the sweep.
    assert len(rows) <= sum(records_read) <= 6 * len(rows)


def test_changes_handle_period_boundaries_nulls_duplicates_and_empty_batches(
    spark, tmp_path
):
    first_day = [
        (1, at(), "a", "usd", 1.0),
        (2, at(3_899), "b", "usd", 0.0),
        (0, at(), "a", "usd", None),
    ]
    next_day = [
        (3, at(days=1), "a", "usd", 2.0),
        (4, at(299.999999, days=1), "b", "usd", 3.0),
    ]
    null_asset_rows = [(5, at(), None, "usd", 2.0), (6, at(days=1), None, "usd", 3.0)]
    for rows in ([], next_day * 2 + null_asset_rows, next_day, first_day):
        run_changes_stream(spark, tmp_path, rows)
    changes_df = quotes.read_changes(spark, str(tmp_path))
    assert tuples(changes_df, "seq", "ref_seq", "performance") == [
        (3, 1, 1.0),
        (4, 2, None),
        (6, 5, 0.5),
    ]


def test_null_timestamp_fails_stream_instead_of_dropping_quote(spark, tmp_path):
    with pytest.raises(StreamingQueryException):
        run_changes_stream(
            spark, tmp_path, [(1, at(), "a", "usd", 1.0), (2, None, "a", "usd", 1.0)]
        )
    assert not (tmp_path / "history" / "batch_id=0").exists()


def test_late_quotes_rewrite_only_affected_candle_partitions(spark, tmp_path):
    week_rows = [(hour, at(hours=hour), "a", "usd", 1.0) for hour in range(0, HOURS, 6)]
    incremental_rows = [
        (1_000, at(hours=HOURS), "a", "usd", 2.0),
        (1_001, at(1, hours=HOURS - 30), "a", "usd", 3.0),
        week_rows[0],
    ]
    hours = get_rewritten_hours(
        spark,
        quotes.start_candles,
        "price_quotes",
        [week_rows, incremental_rows],
        tmp_path,
        "candles",
    )
    assert hours == ["2025-03-06T18", "2025-03-08T00"]


def test_new_frames_rewrite_only_adjacent_sessions(spark, tmp_path):
    week_rows = [(hour, 0, at(-10, hours=hour), "{}") for hour in range(0, HOURS, 6)]
    incremental_rows = [
        (1_000, 0, at(hours=HOURS), "{}"),
        (1_001, 0, at(hours=HOURS - 30), "{}"),
    ]
    hours = get_rewritten_hours(
        spark,
        feed.start_sessions,
        "feed_frames",
        [week_rows, incremental_rows],
        tmp_path,
        "sessions",
    )
    assert hours == ["2025-03-06T18", "2025-03-08T00"]
    assert tuples(read_output(spark, f"{tmp_path}/sessions"), "frames") == [(1,)] * len(
        week_rows
    ) + [(2,)]


def test_read_dates_scans_only_requested_partitions(spark, output):
    week_df = frame(
        spark,
        "price_quotes",
        [(day, at(days=day), "a", "usd", 1.0) for day in range(7)],
    )
    folders.replace_date_partitions(week_df, output, "ts")
    history_df = read_dates(
        spark,
        output,
        TABLE_SCHEMAS["price_quotes"],
        frame(spark, "ts timestamp", [(at(days=3, hours=5),)]),
    )
    assert (tuples(history_df, "seq"), len(history_df.inputFiles())) == ([(3,)], 1)


def test_file_count_depends_on_data_size_not_task_count(spark, tmp_path):
    df = spark.range(7_000, numPartitions=8).withColumn(
        "ts", timestamp_seconds(col("id") % 7 * 86_400)
    )
    folders.replace_date_partitions(df, f"{tmp_path}/replaced", "ts")
    folders.append_new_rows(df, f"{tmp_path}/appended", "ts", ["id"])
    KeyedTable(spark, f"{tmp_path}/keyed", time="ts").overwrite(df)
    assert [
        len(list(table_dir.rglob("*.parquet"))) for table_dir in tmp_path.iterdir()
    ] == [7, 7, 7]


@pytest.mark.parametrize("files", [0, 1, 2, 7, 8, 1_000])
def test_finds_latest_commit_in_logarithmic_lookups(spark, tmp_path, files):
    for number in range(1, files + 1):
        Path(tmp_path, str(number)).touch()
    lookups = []
    assert (
        count_numbered_files(
            lambda number: lookups.append(number)
            or Location(spark, f"{tmp_path}/{number}")
        )
        == files
    )
    assert len(lookups) <= 2 * files.bit_length() + 1
