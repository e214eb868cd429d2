from __future__ import annotations

from collections import Counter
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import components, shingles, similar_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    apply_random_edits,
    assign_doc_ids,
    prose,
    with_duplicate_and_null_ids,
)
from tickloom.llm.arrays import rebatch_by_size
from tickloom.llm.fingerprints import HOT_KEY_THRESHOLD, count_fingerprints
from tickloom.llm.jaccard_join import JaccardJoin
from tickloom.llm.signatures import prefix_signatures, shingle_sets
from tickloom.llm.steps import get_document_bytes


def corpus():
    edit_chain = [prose(9, 100)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, edits=1))
    words = prose(8, 23).split()
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *edit_chain,
            *(
                apply_random_edits(
                    prose(seed % 4, 30 * 3 ** (seed % 4)), seed, edits=seed % 11
                )
                for seed in range(120)
            ),
            *(" ".join(words[:length]) for length in (1, 3, 4, 5, 19, 20, 23)),
            "ÉTÉ one two",
            "été ONE\x0btwo ",
            "été one two",
        ]
    )


@pytest.mark.parametrize(
    "words, threshold, limits", [(4, "0.85", (16, 512)), (5, "0.8", (2, 5))]
)
def test_links_and_components_match_brute_force(spark, words, threshold, limits):
    texts = corpus()
    sets = {doc_id: shingles(text, words) for doc_id, text in texts.items()}
    pairs = similar_pairs(sets, Fraction(threshold))
    labels = components(list(texts), pairs)
    class_ids = {
        a: min(b for b in sets if b == a or (sets[a] and sets[b] == sets[a]))
        for a in sets
    }

    join = JaccardJoin(
        create_docs_df(spark, with_duplicate_and_null_ids(texts)),
        words,
        float(threshold),
        limits,
    )
    assert sorted(join.components().collect()) == [
        (a, len(sets[a]), labels[a], class_ids[a]) for a in sorted(sets)
    ]
    expected_links = sorted(
        (a, b) for a, b in pairs if class_ids[a] == a and class_ids[b] == b
    )
    assert (
        sorted(join.links().select("left_id", "right_id").collect()) == expected_links
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(value) for value in ("0.5", "0.8", "0.85", "1")]
)
def test_sets_at_threshold_share_signature_after_size_filter(threshold):
    rng = np.random.default_rng(5)
    for _ in range(400):
        overlap = int(rng.integers(1, 2 ** rng.integers(1, 10)))
        n_exclusive = int(overlap / threshold) - overlap
        tokens = rng.integers(-(2**62), 2**62, overlap + n_exclusive)
        # Worst case: tokens exclusive to one set sort first.
        counts = np.sort(rng.integers(2, rng.integers(3, 12), overlap + n_exclusive))
        in_left = rng.random(n_exclusive) < rng.choice([0, 0.5, 1])
        masks = [
            np.append(exclusive_mask, [True] * overlap)
            for exclusive_mask in (in_left, ~in_left)
        ]
        eligible = []
        for mask, other_mask in (masks, masks[::-1]):
            signatures, max_sizes = prefix_signatures(
                tokens[mask], counts[mask], int(mask.sum()), threshold, (2, 3)
            )
            eligible.append(set(signatures[max_sizes >= other_mask.sum()].tolist()))
        assert eligible[0] & eligible[1]


def test_shingles_are_independent_of_batch_boundaries():
    texts = [text or "" for text in corpus().values()]
    batch = pa.record_batch({"text": pa.array(texts, pa.binary())})
    chunks = rebatch_by_size([batch[:50], batch[50:]], "text", 9_000)
    hashes, offsets = zip(*(shingle_sets(chunk["text"], 4) for chunk in chunks))
    assert np.concatenate(list(map(np.diff, offsets))).tolist() == [
        len(shingles(text, 4)) for text in texts
    ]
    assert np.array_equal(np.concatenate(hashes), shingle_sets(batch["text"], 4)[0])


def test_large_set_of_frequent_tokens_has_fewer_signatures_than_tokens():
    tokens = np.random.default_rng(6).integers(2**62, size=50_000)
    signatures, _ = prefix_signatures(
        tokens, np.full(50_000, HOT_KEY_THRESHOLD), 50_000, Fraction("0.85"), (16, 512)
    )
    assert len(signatures) < len(tokens)


def test_large_near_duplicate_cluster_verifies_few_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    docs = create_docs_df(
        spark,
        (
            (seed, apply_random_edits(prose(1, 300), seed, edits=2))
            for seed in range(1_000)
        ),
    )
    assert JaccardJoin(docs).components().select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(pair_counts) < 3_000


def test_fingerprint_counts_are_exact_up_to_hot_key_threshold(spark):
    texts = {
        doc_id: f"everywhere few{doc_id % 1000} own{doc_id}"
        for doc_id in range(HOT_KEY_THRESHOLD + 904)
    }
    result = count_fingerprints(
        get_document_bytes(create_docs_df(spark, texts.items())),
        partial(shingle_sets, words=1),
    )
    assert Counter(
        tuple(sorted(row.counts)) for row in result.repeated.rows.collect()
    ) == {(5, HOT_KEY_THRESHOLD): len(texts)}
