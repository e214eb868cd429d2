"""Parse and flatten the JSON frames of a schemaless live feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_values,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from tickloom.functions.variants import as_array, as_object, json_kind
from tickloom.operators.documents import (
    accepted,
    with_pushdown_barrier,
    parse_documents,
)
from tickloom.sources.quarantine import to_quarantine_records

# A path is a JSON pointer in which `*` matches any array element. Key escapes are applied in this order.
ANY_ELEMENT = "*"
KEY_ESCAPES = (("~", "~0"), ("/", "~1"), (ANY_ELEMENT, "~2"))

_NODES_TYPE = "array<struct<path:string,value:variant>>"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NON_BRACKET_PATTERN = rf'{_STRING_PATTERN}|[^"\[\]{{}}]++'
# A variant stores a number without precision loss if it has at most 38 digits and no exponent.
_INEXACT_NUMBER_PATTERN = r"-?[0-9](?:[0-9.]*+[eE][-+]?[0-9]++|[0-9.]{38,}+)"
_NEXT_INEXACT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|(?!{_INEXACT_NUMBER_PATTERN})[^"])*+)({_INEXACT_NUMBER_PATTERN})'


def validate_frames(frames: DataFrame) -> DataFrame:
    """Parse each frame into the map column ``doc``, or set ``error`` if it is not a JSON object."""
    return parse_documents(frames, "payload")


def rejected_frames(validated: DataFrame) -> DataFrame:
    """Return the invalid frames as quarantine records."""
    return to_quarantine_records(
        validated, "feed", "frame_id", "received_at", "payload"
    )


def sections(validated: DataFrame, wanted: Sequence[str] | None = None) -> DataFrame:
    """Explode valid frames into one row per top-level member, filtered to the ``wanted`` keys if given.

    ``content`` preserves numeric precision. If parsing would round any numbers, they are quoted and prefixed
    with the payload's hash as a marker, and the frame is parsed again. The output strips the marker and quotes.
    """
    payload = col("payload")
    marker = concat(lit('"'), xxhash64(payload).cast("string"), lit(":"))
    quoted = regexp_replace(
        payload,
        lit(_NEXT_INEXACT_NUMBER_PATTERN),
        concat(lit("$1"), "mark", lit('$2"')),
    )
    marked = with_pushdown_barrier(
        accepted(validated),
        mark=when(payload.rlike(rf"[:,\[]\s*+{_INEXACT_NUMBER_PATTERN}"), marker),
    )
    exact_values = when(
        isnotnull("mark"), map_values(as_object(try_parse_json(quoted)))
    )
    unquote_pattern = concat("mark", lit('([^"]*)"'))
    exact_json = transform(
        exact_values, lambda x: regexp_replace(to_json(x), unquote_pattern, lit("$1"))
    )
    members = with_pushdown_barrier(marked, exact=exact_json).select(
        "*", posexplode("doc").alias("place", "section", "value")
    )
    if wanted is not None:
        members = members.filter(col("section").isin(*wanted))
    value = col("value")
    return members.select(
        "frame_id",
        "section",
        "connection_id",
        "received_at",
        json_kind(value).alias("kind"),
        array_size(coalesce(map_values(as_object(value)), as_array(value))).alias(
            "members"
        ),
        coalesce(get("exact", "place"), to_json(value)).alias("content"),
    )


def explode_nested_values(
    df: DataFrame, column: str, root_path: Column | str = ""
) -> DataFrame:
    """Explode a variant ``column`` into one ``(path, value)`` row per nested value, at any depth.

    The root value has ``root_path``. Traversal is breadth-first, expanding one level per ``aggregate`` step.
    """

    def expand_level(acc: Column, _: Column) -> Column:
        next_level = flatten(transform(acc["level"], _child_nodes))
        next_acc = struct(
            concat(acc["done"], acc["level"]).alias("done"), next_level.alias("level")
        )
        return when(size(acc["level"]) > 0, next_acc).otherwise(acc)

    root = array(struct(lit(root_path), col(column))).cast(_NODES_TYPE)
    depths = sequence(lit(0), _nesting_depth(col(column)))
    initial_acc = struct(array().cast(_NODES_TYPE).alias("done"), root.alias("level"))
    return df.select(
        "*", inline(aggregate(depths, initial_acc, expand_level)["done"])
    ).drop(column)


def encode_path_segment(key: Column) -> Column:
    """Encode ``key`` as an escaped path segment with a leading slash."""
    for character, escape in KEY_ESCAPES:
        key = replace(key, lit(character), lit(escape))
    return concat(lit("/"), key)


def split_path(path: str) -> list[str]:
    """Split a path into unescaped keys. The path must not contain array segments."""
    keys = path.split("/")[1:]
    for character, escape in reversed(KEY_ESCAPES):
        keys = [key.replace(escape, character) for key in keys]
    return keys


def _nesting_depth(value: Column) -> Column:
    """Return the maximum nesting depth of objects and arrays in a value, or 0 for a scalar."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["now"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return struct(
            depth.alias("now"), greatest(depth, acc["deepest"]).alias("deepest")
        )

    brackets = split(regexp_replace(to_json(value), _NON_BRACKET_PATTERN, ""), "")
    return aggregate(
        brackets, struct(lit(0).alias("now"), lit(0).alias("deepest")), update_depth
    )["deepest"]


def _child_nodes(node: Column) -> Column:
    def build_child(segment: Column, value: Column) -> Column:
        return struct(concat(node["path"], segment).alias("path"), value.alias("value"))

    members = transform(
        map_entries(as_object(node["value"])),
        lambda m: build_child(encode_path_segment(m["key"]), m["value"]),
    )
    elements = transform(
        as_array(node["value"]),
        lambda element: build_child(lit(f"/{ANY_ELEMENT}"), element),
    )
    return coalesce(members, elements, array().cast(_NODES_TYPE))
