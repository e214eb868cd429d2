"""Pipeline tests on a synthetic corpus with known toxic and duplicate documents. A nonsense word marks toxic text."""

from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, apply_random_edits, prose
from tickloom.llm.queries import BYTE_TOKENIZER, read_corpus_table, tokenizer_file
from tickloom.sources.tables import table_path

CLEAN = {doc_id: prose(doc_id, 120) for doc_id in range(150)}
TOXIC = {
    doc_id: f"{prose(doc_id, 60)} blorg {prose(doc_id + 5_000, 60)}"
    for doc_id in range(200, 240)
}
EXACT_COPIES = {300: CLEAN[0], 301: CLEAN[0]}
NEAR_COPIES = {
    400 + seed: apply_random_edits(CLEAN[1], seed, edits=1) + f" end{seed}"
    for seed in range(3)
}
EDGE_CASES = dict(enumerate(EDGE_CASE_TEXTS, 500))
TEXTS = CLEAN | TOXIC | EXACT_COPIES | NEAR_COPIES | EDGE_CASES


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (text, doc_id, ["a", "b", None][doc_id % 3]) for doc_id, text in TEXTS.items()
    ]
    docs = create_docs_df(
        spark,
        [*rows, *rows[10:20], ("no id", None, "a")],
        "text string, doc_id long, source string",
    )
    docs.coalesce(2).write.parquet(table_path(path, "documents"))
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC if doc_id % 2]
    create_docs_df(spark, labels, "doc_id long, toxic int").coalesce(1).write.parquet(
        table_path(path, "labels")
    )
    return path


def test_each_stage_transforms_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(
                (
                    docs.columns,
                    Counter(doc_id for (doc_id,) in docs.select("doc_id").collect()),
                )
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, folder).collect()
    columns, (raw, non_toxic, exact_deduped, near_deduped, mixed) = zip(*stage_inputs)
    assert all(names == columns[0] for names in columns)
    assert non_toxic == raw - Counter(TOXIC.keys())
    assert exact_deduped == Counter(non_toxic.keys() - {None, 0, 300, 500})
    assert near_deduped == exact_deduped - Counter([*NEAR_COPIES, 504])
    assert mixed.keys() < near_deduped.keys() and 1 < max(mixed.values()) <= 3

    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    assert Counter(row.doc_id for row in encoded) == mixed
    for row in encoded:
        ids = tokenizer.encode(TEXTS[row.doc_id]).ids
        assert (row.token_ids, row.n_tokens, row.round_trip) == (ids, len(ids), True)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_produces_empty_output(spark, folder, stage):
    assert (
        stage(spark, read_corpus_table(spark, folder).limit(0), folder).collect() == []
    )
