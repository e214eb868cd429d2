"""Tests for monitoring features without a reference SQL query: text export and charts over the sample store."""

from __future__ import annotations

import math
import re
from datetime import UTC, datetime, timedelta

from tests.support import assert_rows, at, frame, group_rows_by, stated, tuples
from tickloom.plans.monitoring.dashboards import chart_store
from tickloom.plans.monitoring.exposition import (
    export_current_values,
    exposition_lines,
    metric_exposition,
)
from tickloom.plans.monitoring.store import downsample, regular_samples
from tickloom.sources.folders import write_samples
from tickloom.streaming.producer import stream_counters

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
METRIC_LINE_PATTERN = re.compile(r'(\w+){job="(.*)",instance="(.*)"} (.+) (.+)')


def test_exposition_lines_round_trip_to_latest_samples(spark, data_dir):
    parsed = []
    for (line,) in tuples(metric_exposition(spark, data_dir), "line"):
        metric, job, instance, value, millis = METRIC_LINE_PATTERN.fullmatch(
            line
        ).groups()
        parsed.append((job, instance, metric, int(millis), float(value)))
    latest = tuples(stated("latest_values", data_dir))
    assert_rows(
        parsed,
        [
            (*series, (ts - EPOCH) // timedelta(milliseconds=1), value)
            for *series, ts, value in latest
        ],
    )


def test_export_escapes_names_and_labels_and_formats_infinities(spark, output):
    samples = [
        (0, EPOCH, 'a"b', "c\\d\n", "1st.métric", math.inf),
        (1, EPOCH, "j", "i", "up", -math.inf),
    ]
    assert tuples(
        export_current_values(frame(spark, "metric_samples", samples), output)
    ) == [
        (
            r'_st_m_tric{job="a\"b",instance="c\\d\n",original_name="1st.métric"} +Inf 0',
        ),
        ('up{job="j",instance="i"} -Inf 0',),
    ]


def test_series_remain_distinct_when_escaped_names_collide(spark):
    samples = [
        (seq, EPOCH, "j", "i", name, 1.0)
        for seq, name in enumerate(["4xx_total", "5xx_total", "_xx_total"])
    ]
    assert (
        len(
            set(
                tuples(
                    exposition_lines(frame(spark, "metric_samples", samples)), "line"
                )
            )
        )
        == 3
    )


def test_rerun_clears_partition_with_no_remaining_finite_samples(spark, output):
    samples = [(day, at(days=day), "j", "i", "up", 1.0) for day in range(2)]
    downsample(frame(spark, "metric_samples", samples), output)
    updated_samples = frame(
        spark, "metric_samples", [*samples, (2, at(), "j", "i", "up", math.nan)]
    )
    periods = tuples(
        downsample(updated_samples, output), "step_seconds", "period_start"
    )
    assert periods == [(300, at(days=1)), (3600, at(days=1))]


def test_producer_counters_accumulate_across_runs(spark, data_dir):
    producer_by_instance = dict(
        tuples(stated("distinct_log", data_dir), "instance", "producer")
    )
    runs = group_rows_by(
        tuples(stated("stream_producer_counters", data_dir)),
        lambda run: producer_by_instance[run[0]],
    )
    expected = [
        (producer, *map(sum, list(zip(*producer_runs))[1:]))
        for producer, producer_runs in runs.items()
    ]
    assert_rows(tuples(stream_counters(spark, data_dir)), expected)


def test_chart_store_prunes_partitions_outside_time_range(spark, output):
    samples = frame(
        spark,
        "metric_samples",
        [(day, at(-60, days=day), "j", "i", "up", float(day)) for day in range(5)],
    )
    write_samples(regular_samples(samples), output)
    chart = chart_store(spark, output, ["up"], end=at(60, days=2), span_s=120)
    assert tuples(chart, "ts", "sample_value") == [
        (at(seconds, days=2), 2.0) for seconds in (-60, 0, 60)
    ]
    assert {re.search("day=(.*?)/", path)[1] for path in chart.inputFiles()} == {
        "2025-03-02",
        "2025-03-03",
    }
