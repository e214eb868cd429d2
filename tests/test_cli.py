"""Test the command-line interface."""

from __future__ import annotations

import inspect

import pytest

from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    append_parquet_file,
    stated,
    tuples,
)
from tickloom.catalog import named_queries
from tickloom.cli import JOBS, main


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(named_queries())


@pytest.mark.parametrize("job", JOBS)
def test_job_help_lists_all_options(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    help_text = capsys.readouterr().out.replace("-", "_")
    assert all(
        f"__{name}" in help_text
        for name in inspect.signature(JOBS[job].run).parameters.keys() - {"spark"}
    )
    assert ("__data" in help_text) == bool(JOBS[job].inputs)


def test_missing_input_error_names_the_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["load-quotes", "--output", "unused"])
    assert "--quotes" in capsys.readouterr().err


def test_query_result_can_be_saved(spark, odd_dir, output):
    main(["query", "quote_gaps", "--data", odd_dir, "--save", output])
    assert_same_table(spark.read.parquet(output), stated("quote_gaps", odd_dir))


def test_options_are_passed_as_job_parameters(spark, tmp_path, output):
    rows = [
        (i, at(i), "job", "target", metric, 1.0) for i, metric in enumerate("aabca")
    ]
    samples_dir = append_parquet_file(tmp_path / "samples", "metric_samples", rows)
    options = ["--metrics", "a", "b", "--span-s", "2", "--end", "2025-03-01T00:00:03"]
    main(["chart", "--samples", samples_dir, *options, "--save", output])
    assert tuples(spark.read.parquet(output), "metric", "ts") == [
        ("a", at(1)),
        ("b", at(2)),
    ]


def test_collects_only_requested_days(spark, odd_dir, output):
    main(
        [
            "collect-samples",
            "--data",
            odd_dir,
            "--output",
            output,
            "--days",
            "2025-03-02",
        ]
    )
    expected = [
        row
        for row in tuples(stated("collect_metric_store", odd_dir))
        if at(days=1) <= row[3] < at(days=2)
    ]
    assert_rows(
        tuples(spark.read.parquet(f"{output}/samples").drop("day", "seq")), expected
    )


def test_backlog_can_be_processed_in_small_batches(spark, tmp_path, output):
    for offset in range(2):
        topic_dir = append_parquet_file(
            tmp_path / "topic", "tick_messages", [(offset, 0, at(), b"resent")]
        )
    main(["dedup-ticks", "--ticks", topic_dir, "--output", output, "--batch-size", "1"])
    main(["show-distinct-ticks", "--output", output, "--save", f"{output}/saved"])
    assert spark.read.parquet(f"{output}/late_copies").count() == 1
    assert tuples(spark.read.parquet(f"{output}/saved")) == [(0, 0, at(), 2, b"resent")]


def test_stream_runs_to_completion_and_show_prints_its_output(
    spark, odd_dir, output, capsys
):
    main(["consumer", "--data", odd_dir, "--output", output])
    main(["show", f"{output}/gauges"])
    assert "eth_growth" in capsys.readouterr().out
