"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "size",
    "count",
    "score",
    "kept",
    "page",
    "row",
    "place",
    "start",
    "weight",
    "bucket",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "\x00\x00 nul\x00",
    "naïve café İstanbul ΟΔΟΣ 漢字 🙂🙂 é x y\x85z\x1c",
    "<|endoftext|> it's <|startoftext|>we'll  <|endoftext|>",
    "a" * 5_000,
    "ab " * 20_000,
]


def prose(seed: int, words: int) -> str:
    """Generate text from random syllables. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po ve da xu ze".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    """Return the text with randomly chosen words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"w{rng.randrange(3)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign sparse random ids to the texts, including negative ids and ids that exceed 32 bits."""
    texts = list(texts)
    return dict(
        zip(
            random.Random(len(texts)).sample(range(-(2**40), 2**40, 2**20), len(texts)),
            texts,
        )
    )


def with_duplicate_and_null_ids(texts: dict[int, str | None]) -> list[tuple]:
    """Return rows that deduplicate to ``texts``, adding duplicate rows, null texts for existing ids, and null ids."""
    rows = list(texts.items())
    return [
        *rows,
        *rows[::5],
        *((doc_id, None) for doc_id, _ in rows[::7]),
        (None, rows[-1][1]),
        (None, None),
    ]
