"""Reports that run each operator on a data directory and summarise its output in a few columns per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tickloom.llm.bpe import BpeCodec
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.jaccard_join import JaccardJoin
from tickloom.llm.language import identify_language, train_language_model
from tickloom.llm.mixing import cyclic_weights, mix_sources
from tickloom.llm.secret_scan import PATTERN_KINDS, find_secrets
from tickloom.llm.substring_dedup import remove_duplicate_substrings
from tickloom.llm.token_store import write_token_store
from tickloom.llm.toxicity import score_toxicity, train_toxicity_model
from tickloom.llm.vector_search import VectorIndex, quantize
from tickloom.sources.scratch import create_scratch_dir
from tickloom.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``embeddings`` table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the group's canonical document."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and return each document's offset, token count and checksum, as read back from its files."""
    docs = read_corpus_table(spark, data_dir)
    store_dir = create_scratch_dir(spark, "tokens")
    store = write_token_store(
        docs, store_dir, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    codec = BpeCodec(spark, tokenizer_file(BYTE_TOKENIZER))
    return codec.round_trip(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return each document's removed byte count and a digest of the rest."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir), words=4, threshold=0.85
    ).components()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    model = train_language_model(docs.filter(~is_held_out))
    predictions = docs.select("doc_id", identify_language(spark, model).alias("guess"))
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's secrets: counts and a digest of pattern matches, and the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding["kind"], finding["start"], finding["end"]
                ),
            ),
            ",",
        )

    scanned = read_corpus_table(spark, data_dir).select(
        "doc_id", find_secrets("text").alias("findings")
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_findings(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
        array_min("findings.guess_cost").alias("least_guess_cost"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A third of the labels are held out from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select("doc_id", score_toxicity(spark, model)["score"].alias("score"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours of every hundredth embedding, ranked by inner product after quantisation."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return VectorIndex(vectors).search(vectors.filter(col("vec_id") % 100 == 0), k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    ).usage


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


REPORTS = (
    exact_copies,
    repeated_passages,
    near_copies,
    document_languages,
    document_toxicity,
    document_secrets,
    nearest_vectors,
    source_mix,
    bpe_round_trip,
    stored_tokens,
)
