"""Run multiple element searches over stored pages in a single pass over their HTML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import markup
from tickloom.operators.markup import Selector
from tickloom.sources.tables import read_table

STANDARD_SEARCHES = {
    "links": Selector("a"),
    "paragraphs": Selector("p"),
    "ads": Selector("div", "class", "ad"),
}


def html_find_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links, paragraphs and ads from each page."""
    matches = markup.find_elements(
        read_table(spark, data_dir, "pages").select("page_id", "html"),
        STANDARD_SEARCHES,
    )
    return matches.select(
        "page_id", "search", "pos", col("attrs")["href"].alias("href"), "text"
    )


def html_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``href`` and text of every link on each page."""
    links = markup.html_elements(read_table(spark, data_dir, "pages"), "a")
    return links.select("page_id", "pos", col("attrs")["href"].alias("href"), "text")
