"""Tests for secret scanning. All passwords, keys and tokens here are fake."""

from __future__ import annotations

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df
from tickloom.llm.guess_cost import (
    SEGMENT_COST,
    character_cost,
    find_min_cost_segmentation,
    patterns_by_start,
)
from tickloom.llm.secret_scan import find_secrets, scan_text


@pytest.mark.parametrize(
    "value, parts",
    [
        ("P@ssw0rd1987", [("word", "P@ssw0rd"), ("date", "1987")]),
        (
            "qwertyuiop24.12.1999",
            [("keyboard_walk", "qwertyuiop"), ("date", "24.12.1999")],
        ),
        (
            "dragondragondragonabcdefg",
            [("repeat", "dragondragondragon"), ("sequence", "abcdefg")],
        ),
        ("k8#Vz!Summer", [("brute_force", "k8#Vz!"), ("word", "Summer")]),
        ("", []),
    ],
)
def test_segments_value_into_patterns(value, parts):
    _, segments = find_min_cost_segmentation(value)
    assert [
        (segment.pattern, value[segment.start : segment.end]) for segment in segments
    ] == parts


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from("pass word 2001 0101 asdf abc x Q 7 é".split()), max_size=8
    ).map("".join)
)
def test_segmentation_has_minimum_cost(value):
    patterns = list(patterns_by_start(value))

    @cache
    def min_cost(start):
        if start == len(value):
            return 0
        spans = [
            (end, (end - start) * character_cost(value))
            for end in range(start + 1, len(value) + 1)
        ]
        spans += [(segment.end, segment.cost) for segment in patterns[start]]
        return min(SEGMENT_COST + cost + min_cost(end) for end, cost in spans)

    cost, segments = find_min_cost_segmentation(value)
    assert (
        cost
        == pytest.approx(min_cost(0))
        == sum(SEGMENT_COST + segment.cost for segment in segments)
    )
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@pytest.mark.parametrize(
    "text, found",
    [
        (
            '🙂 PassWord = "letmein1"',
            [("assign", 'PassWord = "letmein1'), ("weak", "letmein1")],
        ),
        ("pwd: k8#Vz!q2Lm$9.", [("strong", "k8#Vz!q2Lm$9")]),
        ("my password is Summer2024, sadly", [("weak", "Summer2024")]),
        ("db://app:qwerty123@db.example/x", [("weak", "qwerty123")]),
        (
            "xAKIA" + "MADEUP00" * 2 + " AKIA" + "0" * 15,
            [("access", "AKIA" + "MADEUP00" * 2)],
        ),
        ("0a" * 12 + " " + "b" * 23, [("hex", "0a" * 12)]),
        ("token=token: abcdefgh", []),
        ("secret=xxxxxxxx", [("assign", "secret=xxxxxxxx")]),
        ("password: ${DB_PASSWORD} token=<yours> secret = read(path)", []),
        (
            "The password is required. \u017fecret=abcdefgh to\u212aen=abcdefgh token=abc",
            [],
        ),
    ],
)
def test_scan_returns_expected_findings(text, found):
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in scan_text(text)
    ] == found


def test_handles_edge_case_texts_and_long_value(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "token=" + "zq" * 20_000]
    findings = (
        create_docs_df(spark, ((None, text) for text in texts))
        .select(find_secrets())
        .collect()
    )
    assert [row[0] for row in findings] == [scan_text(text or "") for text in texts]
    assert [finding.kind for finding in findings[-1][0]] == ["assign", "weak"]
