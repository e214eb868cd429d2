"""Validate reports on the sample tables against SQL, brute force, the tokenizers library or held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support import (
    assert_same_table,
    group_rows_by,
    read_input_table,
    records,
    tuples,
)
from tickloom.llm import queries
from tickloom.llm.__main__ import main
from tickloom.sources.tables import table_path
from tickloom.statements import build_duckdb_sql

TABLES = ("documents", "labels", "embeddings")


def run_all_queries(spark, data_dir):
    """Run the report queries concurrently, since a single small query leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in queries.REPORTS
        }


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    futures = run_all_queries(spark, sample_dir)
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        doc_id: text or ""
        for doc_id, text in tuples(
            read_input_table(sample_dir, "documents"), "doc_id", "text"
        )
    }


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch([*texts.values()], add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize("query", [queries.exact_copies, queries.nearest_vectors])
def test_query_matches_duckdb(result, sample_dir, query):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(table, read_input_table(sample_dir, table))
        assert_same_table(
            result(query),
            connection.sql(build_duckdb_sql(query.__name__)).to_arrow_table(),
        )


def test_stored_tokens(result, texts):
    expected, start = [], 0
    for doc_id, ids in reference_token_ids(queries.WORD_TOKENIZER, texts).items():
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert tuples(result(queries.stored_tokens)) == expected


def test_bpe_round_trip(result, texts):
    assert tuples(result(queries.bpe_round_trip)) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in reference_token_ids(queries.BYTE_TOKENIZER, texts).items()
    ]


def test_substring_dedup_matches_brute_force(result, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert tuples(result(queries.repeated_passages)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            sha256(remaining),
        )
        for doc_id, (spans, remaining) in brute_force.removed_spans(texts, 100).items()
    ]


def test_near_duplicates_match_brute_force(result, texts):
    sets = {
        doc_id: frozenset(map(hash, brute_force.shingles(text, 4)))
        for doc_id, text in texts.items()
    }
    component_ids = brute_force.components(
        list(sets), brute_force.similar_pairs(sets, Fraction("0.85"))
    )
    expected = [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in sets.items()
    ]
    assert (
        tuples(result(queries.near_copies), "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_held_out_languages(result, sample_dir):
    languages = dict(
        tuples(read_input_table(sample_dir, "documents"), "doc_id", "lang")
    )
    rows = tuples(result(queries.document_languages))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in languages
    ]
    assert (
        np.mean(
            [
                predicted == languages[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        > 0.98
    )


def test_held_out_toxicity(result, sample_dir, texts):
    labels = dict(tuples(read_input_table(sample_dir, "labels"), "doc_id", "toxic"))
    rows = tuples(result(queries.document_toxicity))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in texts
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )
    held_out_by_label = group_rows_by(
        (row for row in rows if row[1] and row[0] in labels), lambda row: labels[row[0]]
    )
    assert np.mean([row[3] for row in held_out_by_label[1]]) > 0.8
    assert np.mean([row[3] for row in held_out_by_label[0]]) < 0.02


def test_secret_spans_include_all_regex_matches(result, texts):
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    for row, text in zip(
        records(result(queries.document_secrets)), texts.values(), strict=True
    ):
        spans = []
        for kind, (pattern, group, min_len) in rules.items():
            rule_spans = [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_len
            ]
            assert row[f"n_{kind}"] == len(rule_spans)
            spans += rule_spans
        formatted_spans = [
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row["base_sha256"] == sha256(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row["spans"].split(","))


def test_each_source_is_within_one_document_of_target_size(result, texts):
    rows = records(result(queries.source_mix))
    sizes = [(doc_id, len(text.encode().split())) for doc_id, text in texts.items()]
    assert [(row["doc_id"], row["size"]) for row in rows] == sizes
    for group in group_rows_by(rows, lambda row: row["source"]).values():
        assert abs(sum(row["taken"] for row in group) - group[0]["target"]) <= max(
            row["size"] for row in group
        )


def test_cli_saves_report(spark, result, sample_dir, output):
    main(["document_secrets", "--data", sample_dir, "--save", output])
    assert_same_table(spark.read.parquet(output), result(queries.document_secrets))


def test_empty_input_produces_empty_output_with_same_column_types(
    spark, result, sample_dir, tmp_path
):
    for table in TABLES:
        pq.write_table(
            read_input_table(sample_dir, table)[:0], table_path(tmp_path, table)
        )
    for query, future in run_all_queries(spark, str(tmp_path)).items():
        assert (future.result().num_rows, future.result().schema.types) == (
            0,
            result(query).schema.types,
        )
