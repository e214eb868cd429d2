from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql.functions import shiftleft

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assign_doc_ids,
    prose,
    with_duplicate_and_null_ids,
)
from tickloom.llm.exact_dedup import (
    build_hash_directory,
    find_exact_duplicates,
    split_buckets,
)

TEXTS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(seed % 70, 12) for seed in range(100)),
        *["the hot text"] * 60,
    ]
)


@pytest.mark.parametrize(
    "options",
    [{}, {"page_bytes": 500, "key_bits": 3}],
    ids=["default", "colliding keys"],
)
def test_groups_byte_identical_texts(spark, options):
    def expected_row(doc_id, text):
        group = [
            other_id
            for other_id, other_text in TEXTS.items()
            if (other_text or "") == text
        ]
        return (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = find_exact_duplicates(
        create_docs_df(spark, with_duplicate_and_null_ids(TEXTS)), **options
    )
    assert sorted(result.collect()) == sorted(
        expected_row(doc_id, text or "") for doc_id, text in TEXTS.items()
    )
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


def test_splits_only_oversized_buckets_and_chains_pages_for_hot_key(spark):
    loads = [(0b000, 4), (0b001, 7), (0b010, 3), (0b110, 20), (0b110, 15)]
    keyed = spark.createDataFrame(loads, "key long, load long").withColumn(
        "key", shiftleft("key", 60)
    )
    buckets = split_buckets(keyed, page_bytes=10, depth_limit=5)
    assert sorted(buckets.collect()) == [
        (1, 0b1, 3, 4),
        (2, 0b01, 2, 1),
        (3, 0b000, 0, 1),
        (3, 0b001, 1, 1),
    ]
    assert [
        slot.first_page for slot in sorted(build_hash_directory(buckets, 3).collect())
    ] == [0, 1, 2, 2, 3, 3, 3, 3]
