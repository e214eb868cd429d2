from __future__ import annotations

import json
import random
import string
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, prose
from tickloom.llm.bpe import BpeCodec, ByteBpe
from tickloom.llm.characters import character_classes
from tickloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file

FRAGMENTS = [
    *"aStsdm'  \n\t \x85\x1c0=.é漢🙂",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
    "<|",
    "|>",
    " the",
    "aaaa",
    "0000",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def model(tokenizer):
    return ByteBpe(json.loads(tokenizer.to_str()), character_classes())


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
    )
)
def test_batch_encoding_matches_reference(tokenizer, model, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(tokenizer, texts)
    assert model.decode(ids).to_pylist() == texts


def test_encoding_matches_reference_across_unicode_scripts(tokenizer, model):
    texts = [
        f"a{chr(code)}'s 1{chr(code)} "
        for code in range(0, 0x32000, 7)
        if not 0xD800 <= code < 0xE000
    ]
    assert model.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_long_word_needs_few_merge_rounds(tokenizer, model):
    texts = ["".join(random.Random(0).choices(string.ascii_lowercase, k=50_000))]
    with mock.patch.object(model, "_ranks", wraps=model._ranks) as ranks_spy:
        assert model.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            tokenizer, texts
        )
    assert ranks_spy.call_count < 300


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 255) | st.integers(50_250, 50_260) | st.integers(0, 50_000))
)
def test_decoding_arbitrary_ids_matches_reference(tokenizer, model, ids):
    decoded = model.decode(pa.array([None, ids, [None]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        "",
        tokenizer.decode(ids, skip_special_tokens=False),
        "",
    ]


def test_edge_case_texts_round_trip(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 3_000).replace(" ", "")]
    codec = BpeCodec(spark, tokenizer_file(BYTE_TOKENIZER))
    docs = create_docs_df(spark, ((None, text) for text in texts))
    filled_texts = [text or "" for text in texts]
    expected = list(zip(reference_token_ids(tokenizer, filled_texts), filled_texts))
    assert (
        docs.withColumn("ids", codec.encode("text"))
        .select("ids", codec.decode("ids"))
        .collect()
        == expected
    )
    assert codec.round_trip(docs).select("token_ids", "decoded").collect() == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(spark, tokenizer_file(WORD_TOKENIZER))
