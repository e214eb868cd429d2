from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assign_doc_ids,
    prose,
    with_duplicate_and_null_ids,
)
from tickloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from tickloom.llm.text_encoder import TextEncoder, WordEncoder
from tickloom.llm.token_store import write_token_store
from tickloom.llm.wavelet import WaveletMatrix

FRAGMENTS = [
    *"aAJsßİǅΣéü.,'!<| \t\n\x1c\x85 ́̌1²漢",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordEncoder(tokenizer.to_str(), end_id=2)


@pytest.mark.parametrize(
    "length, bits",
    [(0, 3), (1, 1), (511, 4), (512, 8), (1025, 9), (70_000, 16), (3_000, 18)],
)
def test_wavelet_matrix_queries_match_plain_array(length, bits):
    ids = np.random.default_rng(length).zipf(1.2, length) * 7919 % 2**bits
    matrix = WaveletMatrix.build(ids, bits)
    positions = np.arange(length + 1)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions[:-1]), ids)
    for token in {-1, 0, 2**bits - 1, 2**bits, *ids[:3].tolist()}:
        token_positions = np.flatnonzero(ids == token)
        assert np.array_equal(
            matrix.rank(token, positions), np.searchsorted(token_positions, positions)
        )
        assert np.array_equal(
            matrix.select(token, np.arange(len(token_positions))), token_positions
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x2FF)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(tokenizer.to_str(), end_id=2)
    ids, _ = TextEncoder(tokenizer.to_str(), end_id=70_000).encode(
        pa.array(["two  words"])
    )
    assert ids.tolist() == [*tokenizer.encode("two  words").ids, 70_000]


def test_token_store_round_trips_and_supports_queries(spark, tokenizer, output):
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *(prose(seed, 90) for seed in range(60))])
    docs = create_docs_df(spark, with_duplicate_and_null_ids(texts))
    store = write_token_store(
        docs,
        output,
        tokenizer_file(WORD_TOKENIZER),
        end_id=2,
        by_word=True,
        shard_bytes=2_000,
    )
    expected_docs, stream = [], []
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected_docs.append(
            (doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        stream += [
            (len(stream) + offset, token, doc_id, offset)
            for offset, token in enumerate(ids)
        ]

    assert sorted(store.documents().collect()) == expected_docs
    assert (
        len(list(Path(output, "shards").glob("*.parquet")))
        == spark.read.parquet(f"{output}/manifest").count()
        > 8
    )
    selected_tokens = store.tokens_at([-1, 0, 77, len(stream) - 1, len(stream)])
    assert sorted(selected_tokens.collect()) == [stream[0], stream[77], stream[-1]]
    end_tokens = [token for token in stream if token[1] == 2]
    assert sorted(store.occurrences(2).collect()) == end_tokens
    assert sorted(store.counts([2, 65_535]).collect()) == [
        (2, len(end_tokens)),
        (65_535, 0),
    ]
