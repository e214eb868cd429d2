"""Parse and validate stored JSON. Invalid documents get an ``error`` and never fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    struct,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.functions.variants import VARIANT_MAP_TYPE, schema_error

HTTP_OK = 200

# Sort order for retries of the same request. The latest attempt takes precedence.
RESPONSE_ORDER = ["fetched_at", "response_id"]

# Spark's parser rejects numbers over 1,000 digits, keys over 50,000 characters, much longer strings,
# and nesting of about 1,000 levels. Any text that exceeds one of these limits matches this pattern.
_NEAR_PARSER_LIMIT_PATTERN = (
    r"(?s)\A(?:.{50000}|(?:[^\[{]*+[\[{]){990}+)|(?<![-+.0-9eE])[-+.0-9eE]{1000}"
)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a pushdown barrier, so downstream filters do not recompute them.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    It does not inline generator output, so the columns are produced by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(values))
    )


def parse_documents(
    rows: DataFrame, column: str, doc_type: str = VARIANT_MAP_TYPE
) -> DataFrame:
    """Parse ``column`` into ``doc``, or set ``error`` if it is not exactly one UTF-8 JSON object or array.

    ``doc_type`` is the type of ``doc``: structs, maps and arrays with variant leaves. Any part of the
    document that does not match its type becomes null without affecting the rest.

    Spark's parsers stop after the first value and would accept ``{} junk``. To detect trailing content, the
    text is parsed inside an array with its own hash appended as a sentinel, which must be the second element.
    """
    text = col(column).cast("string")
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), try_validate_utf8(text), lit(","), sentinel.cast("string"), lit("]")
    )
    parsed = rows.withColumn("_parts", try_parse_json(wrapped))
    doc = when(
        try_variant_get("_parts", "$[1]", "long") == sentinel,
        try_variant_get("_parts", "$[0]", doc_type),
    )
    json_type = "array" if doc_type.startswith("array") else "object"
    limit_hint = when(
        text.rlike(_NEAR_PARSER_LIMIT_PATTERN), ", or beyond the limits of the parser"
    ).otherwise("")
    parse_error = concat(lit(f"not a complete JSON {json_type}"), limit_hint)
    error = when(isnull(column), f"no {column}").when(isnull("doc"), parse_error)
    return with_pushdown_barrier(parsed, doc=doc).select(
        *rows.columns, "doc", error.alias("error")
    )


def is_http_ok() -> Column:
    """Return whether a stored request succeeded. A timeout yields false rather than null."""
    return col("http_status").eqNullSafe(HTTP_OK)


def parse_responses(
    responses: DataFrame, doc_type: str = VARIANT_MAP_TYPE
) -> DataFrame:
    """Parse each HTTP response ``body`` with :func:`parse_documents`. Failed requests have a null ``doc``."""
    is_ok = is_http_ok()
    http_error = coalesce(
        concat(lit("HTTP status "), col("http_status").cast("string")),
        lit("no response"),
    )
    return parse_documents(responses, "body", doc_type).withColumns(
        {
            "doc": when(is_ok, col("doc")),
            "error": when(is_ok, col("error")).otherwise(http_error),
        }
    )


def validate_records(documents: DataFrame, schema: StructType) -> DataFrame:
    """Validate each ``doc``, given in the variant form of ``schema``, and cast it to a typed ``record``.

    On a schema violation, ``error`` describes it and all fields of the record are null. Only the
    fields used downstream are cast.
    """
    validated = with_pushdown_barrier(
        documents, error=coalesce("error", schema_error(col("doc"), schema))
    )
    doc, is_valid = col("doc"), isnull("error")
    fields = (
        when(is_valid, doc[f.name].try_cast(f.dataType.simpleString())).alias(f.name)
        for f in schema
    )
    return validated.withColumn("record", struct(*fields))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows without an ``error``."""
    return validated.filter(isnull("error")).drop("error")
