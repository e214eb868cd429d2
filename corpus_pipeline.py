"""Build a tokenised training mix from raw documents: filter toxic texts, deduplicate, mix sources, and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns, regardless of column names.
Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tickloom.llm.bpe import BpeCodec
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.jaccard_join import JaccardJoin
from tickloom.llm.mixing import cyclic_weights, mix_sources
from tickloom.llm.queries import (
    BYTE_TOKENIZER,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    tokenizer_file,
)
from tickloom.llm.steps import MaterializedTable, deduplicate_by_id
from tickloom.llm.toxicity import score_toxicity, train_toxicity_model
from tickloom.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a model trained on the labelled documents in ``sf_dir``. Null texts are kept."""
    model = train_toxicity_model(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(score_toxicity(spark, model)["score"] < TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text counts as empty, and rows with a null id are dropped."""
    return (
        deduplicate_by_id(docs)
        .join(find_exact_duplicates(docs).filter("kept"), "doc_id", "semi")
        .to(docs.schema)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts without words are never clustered and are kept. Rows are deduplicated by id, and null ids are dropped.
    """
    representatives = (
        JaccardJoin(docs, words=5, threshold=0.8)
        .components()
        .filter("doc_id = component_id")
    )
    return (
        deduplicate_by_id(docs).join(representatives, "doc_id", "semi").to(docs.schema)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times by source weight. Documents with no words or a null id are dropped."""
    sampled = mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    ).stream
    return (
        deduplicate_by_id(docs).join(sampled.select("doc_id"), "doc_id").to(docs.schema)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    A null text yields no ids. Input columns with these three names are overwritten, and ``decoded`` is dropped.
    """
    encoded = BpeCodec(spark, tokenizer_file(BYTE_TOKENIZER)).round_trip(docs)
    checks = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trip": col("decoded") == col("text"),
    }
    return encoded.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate Parquet output to the shared directory."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    previous = None
    for _, stage in upstream_stages:
        materialized = MaterializedTable(stage(spark, docs, sf_dir))
        if previous:
            previous.drop()
        docs, previous = materialized.rows, materialized
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the encoded mix")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)
