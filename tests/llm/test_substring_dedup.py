from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import removed_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    apply_random_edits,
    assign_doc_ids,
    prose,
    with_duplicate_and_null_ids,
)
from tickloom.llm.exchange import unpack_column
from tickloom.llm.substring_dedup import remove_duplicate_substrings
from tickloom.llm.suffix_sort import (
    as_byte_strings,
    common_prefix_lengths,
    front_code_runs,
    merge_spans,
    merge_runs,
)


def corpus():
    rng = random.Random(4)
    original = prose(0, 150)
    passage = prose(1, 40)
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *[original] * 3,
            *(apply_random_edits(original, seed, edits=seed % 9) for seed in range(25)),
            *(
                prose(i, 20) + passage[i % 30 : 60 + 2 * i] + prose(-i, i % 3)
                for i in range(10, 60)
            ),
            *(prose(70, 40)[:length] for length in (99, 99, 100, 100, 101)),
            *("".join(rng.choices("\x00é", [30, 1], k=400)) for _ in range(20)),
        ]
    )


@pytest.mark.parametrize("window, crowd", [(100, 4096), (100, 3), (13, 50)])
def test_removed_spans_match_brute_force(spark, window, crowd):
    texts = corpus()
    rows = remove_duplicate_substrings(
        create_docs_df(spark, with_duplicate_and_null_ids(texts)), window, crowd
    ).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: (row.spans, row.kept) for row in rows} == removed_spans(
        texts, window
    )
    assert all(row.n_bytes == len((texts[row.doc_id] or "").encode()) for row in rows)


@pytest.mark.parametrize("runs", [1, 2, 3, 7, 64])
def test_merging_front_coded_runs_returns_sorted_keys_and_lcp_array(runs):
    rng = np.random.default_rng(runs)
    keys = rng.choice(np.array([0, 1, 255], np.uint8), (500, 16), p=[0.8, 0.1, 0.1])
    keys = keys[np.argsort(as_byte_strings(keys))]
    encoded_runs = pa.table(
        front_code_runs(
            rng.integers(runs, size=500), keys, np.arange(1500).reshape(-1, 3)
        )
    )
    merged, order, lcps = merge_runs(encoded_runs, width=16)
    assert merged.tolist() == sorted(keys.tolist())
    assert np.array_equal(lcps, common_prefix_lengths(merged))
    assert np.array_equal(
        keys[unpack_column(encoded_runs, "spans")[::3][order] // 3], merged
    )
    assert len(unpack_column(encoded_runs, "tails", np.uint8)) < keys.size


def test_spans_merge_only_within_same_document():
    spans = np.array([[2, 0, 3], [1, 5, 9], [1, 0, 5], [1, 1, 2], [1, 10, 11]])
    assert merge_spans(spans).tolist() == [[1, 0, 9], [1, 10, 11], [2, 0, 3]]
