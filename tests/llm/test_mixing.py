from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpus import create_docs_df
from tickloom.llm.mixing import cyclic_weights, mix_sources

SCHEMA = "doc_id long, text string, source string"
MAX_DOC_WORDS = 12


def rows():
    rng = random.Random(3)
    sources = ["B"] * 10 + ["a"] * 700 + ["z"] * 200 + ["é"] * 150 + [None] * 200
    nonempty_rows = [
        (doc_id, "w x\t" * rng.randint(1, MAX_DOC_WORDS), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*nonempty_rows, (-1, None, "a"), (-2, " \n", None), (-3, "", "🙂")]


@pytest.fixture(scope="module")
def mix(spark):
    docs = create_docs_df(spark, [*rows(), *rows()[:20], (None, "no id", "a")], SCHEMA)
    mixed = mix_sources(docs, cyclic_weights(docs, (5, 2, 1)))
    return sorted(mixed.stream.collect(), key=lambda sample: sample.position), sorted(
        mixed.usage.collect()
    )


def test_redistributes_excess_budget_of_exhausted_sources_by_weight(mix):
    _, usage = mix
    assert [(row.doc_id, row.size) for row in usage] == sorted(
        (i, (text or "").count("\t")) for i, text, _ in rows()
    )
    sizes = {row.source: row.source_size for row in usage}
    assert sizes == {
        source: sum(row.size for row in usage if row.source == source)
        for source in sizes
    }
    unit_share = (sum(sizes.values()) - 3 * sizes["B"] - 3 * sizes["é"]) / 4
    targets = {
        "B": 3 * sizes["B"],
        "a": 2 * unit_share,
        "z": unit_share,
        "é": 3 * sizes["é"],
        "🙂": 0,
        None: unit_share,
    }
    assert {row.source: row.target for row in usage} == pytest.approx(targets)


def test_every_stream_prefix_tracks_target_proportions(mix):
    stream, usage = mix
    usage_by_id = {row.doc_id: row for row in usage}
    targets = {row.source: row.target for row in usage}
    budget = sum(row.size for row in usage)
    consumed = Counter()
    assert [sample.position for sample in stream] == [
        0,
        *accumulate(sample.size for sample in stream[:-1]),
    ]
    for sample in stream:
        consumed[usage_by_id[sample.doc_id].source] += sample.size
        progress = consumed.total() / budget
        assert all(
            abs(consumed[source] - progress * target) <= 2 * MAX_DOC_WORDS
            for source, target in targets.items()
        )
    assert budget - MAX_DOC_WORDS < consumed.total() <= budget


def test_no_document_repeats_before_its_source_is_exhausted(mix):
    stream, usage = mix
    sample_counts = Counter(sample.doc_id for sample in stream)
    assert all(
        row.repeats == sample_counts[row.doc_id] <= 3
        and row.taken == row.repeats * row.size
        for row in usage
    )
    for source in ("B", "a", "z", "é", None):
        repeats = [row.repeats for row in usage if row.source == source and row.size]
        assert max(repeats) - min(repeats) <= 1


def test_mix_is_independent_of_row_order_and_partitioning(spark, configure, mix):
    configure("spark.sql.shuffle.partitions", 3)
    docs = create_docs_df(spark, rows()[::-1], SCHEMA).repartition(5)
    assert (
        sorted(mix_sources(docs, cyclic_weights(docs, (5, 2, 1))).usage.collect())
        == mix[1]
    )


def test_sources_without_valid_weight_are_not_sampled(spark):
    docs = create_docs_df(
        spark,
        [(1, "long " * 50_000, "a"), (2, "x y", "b"), (3, "x", "c"), (4, "x", "d")],
        SCHEMA,
    )
    weights = spark.createDataFrame(
        [("a", float("nan")), ("b", 1.0), ("c", None)], "source string, weight double"
    )
    usage = mix_sources(docs, weights).usage.select("doc_id", "taken")
    assert sorted(usage.collect()) == [(1, 0), (2, 6), (3, 0), (4, 0)]
