"""Load each feed section into a typed table whose schema evolves with the data received.

A section's value is one record or, if it is an array, one record per element. Nested objects are flattened
into columns, and arrays get typed elements. An object with more than ``MOST_MEMBERS`` distinct keys is assumed to be
keyed by ID and becomes one map column. Sections beyond the same limit share one table. The output directory contains:

- ``records``: every record as JSON, from which any table can be rebuilt;
- ``columns``: the catalog of each table's paths, their observed JSON types and the columns they map to;
- ``tables/<name>``: the typed tables, partitioned by date.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    desc,
    element_at,
    explode,
    get,
    isnotnull,
    lit,
    parse_json,
    posexplode,
    size,
    split,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tickloom.functions.variants import (
    as_array,
    as_integer,
    as_object,
    json_kind,
    member,
)
from tickloom.operators import feed
from tickloom.session import run_concurrently
from tickloom.sources.folders import (
    append_new_rows,
    collect_distinct_dates,
    read_date_partitions,
    read_folders,
    replace_date_partitions,
)
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.scratch import materialize, create_scratch_dir
from tickloom.sources.tables import read_table

MOST_MEMBERS = 200
SHARED_TABLE = "other.sections"

# Wildcard path segment for map keys. It cannot collide with an escaped key.
_ANY_KEY = "~3"
_RECORD_KEY = ["frame_id", "section", "pos"]
_ENVELOPE_COLUMNS = ["frame_id", "section", "pos", "connection_id", "received_at"]
_CATALOGUE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["table_name", "section", "path", "column_name", "data_type"], pa.string()
        ),
        "kinds": pa.list_(pa.string()),
    }
)
_MAX_NAME_LENGTH = 60


def load_typed_tables(frames: DataFrame, output: str) -> DataFrame:
    """Load a batch of frames into the section tables and return the catalog.

    Only the batch's date partitions are written, unless it adds a column or widens a type. In that case the table
    is rebuilt so that all its files share one schema. The catalog is committed last, so retrying an interrupted
    batch detects the same schema changes and repeats the work.
    """
    spark = frames.sparkSession
    catalog = KeyedTable(frames.sparkSession, f"{output}/columns")
    catalog_df = (
        catalog.read()
        if catalog.exists()
        else spark.createDataFrame(_CATALOGUE_SCHEMA.empty_table())
    )
    old_rows = catalog_df.collect()
    records = materialize(split_records(frames))
    append_new_rows(
        records, f"{output}/records", "received_at", _RECORD_KEY, order=["section"]
    )

    sections = {
        table_name(section): section
        for section in _select_table_sections(records, old_rows)
    }
    table_map = create_map(
        *(lit(text) for name, section in sections.items() for text in (section, name))
    )
    table = coalesce(
        table_map.cast("map<string,string>")[col("section")], lit(SHARED_TABLE)
    ).alias("table_name")
    path_types = _observed_json_types(records, table).union(
        catalog_df.select("table_name", "path", explode("kinds"))
    )
    schemas = defaultdict(_InferredSchema)
    for name, path, kind in _collapse_map_paths(
        materialize(path_types.distinct())
    ).collect():
        schemas[name].add(path, kind)
    batch_dates = collect_distinct_dates(records, "received_at")

    def write_table(name: str) -> None:
        columns = schemas[name].columns()
        old_cols = {
            (row.column_name, row.data_type)
            for row in old_rows
            if row.table_name == name and row.column_name
        }
        if old_cols == {
            (column, schemas[name].type_at(path).simpleString())
            for path, column in columns.items()
        }:
            raw_records = read_date_partitions(
                spark, f"{output}/records", records.schema, batch_dates
            )
        else:
            raw_records = read_folders(spark, [f"{output}/records"], records.schema)
        table_records = raw_records.filter(
            col("section") == sections[name] if name in sections else table == name
        )
        value_cols = (
            schemas[name].value_at(path).alias(column)
            for path, column in columns.items()
        )
        typed_df = table_records.withColumn("record", parse_json("record")).select(
            *_ENVELOPE_COLUMNS, *value_cols
        )
        replace_date_partitions(typed_df, f"{output}/tables/{name}", "received_at")

    run_concurrently(
        spark,
        (
            partial(write_table, name)
            for (name,) in records.select(table).distinct().collect()
        ),
    )
    entries = [
        {"table_name": name, "section": sections.get(name), **entry}
        for name, schema in schemas.items()
        for entry in schema.entries()
    ]
    catalog.overwrite(
        spark.createDataFrame(pa.Table.from_pylist(entries, _CATALOGUE_SCHEMA))
    )
    return catalog.read()


def split_records(frames: DataFrame) -> DataFrame:
    """Deduplicate frames and explode them into one row per record, with its section and JSON text."""
    value = parse_json("content")
    elements = posexplode(coalesce(as_array(value), array(value))).alias(
        "pos", "element"
    )
    sections = feed.sections(feed.validate_frames(frames.distinct()))
    return sections.select("*", elements).select(
        *_ENVELOPE_COLUMNS, to_json("element").alias("record")
    )


def table_name(section: str) -> str:
    """Return a section's table directory name: its key if safe on every file system, otherwise a slug and hash."""
    slug = _slugify(section, keep="-")
    return (
        section
        if slug and slug == section
        else f"{slug or 'section'}_{_digest(section)}"
    )


def _select_table_sections(records: DataFrame, catalog_rows: Sequence[Row]) -> set[str]:
    """Return the sections that already have a table plus the most frequent new ones, up to ``MOST_MEMBERS`` in all."""
    existing = {row.section for row in catalog_rows if row.section is not None}
    new = (
        records.filter(~col("section").isin(existing))
        .groupBy("section")
        .count()
        .orderBy(desc("count"), "section")
    )
    return existing | {
        row.section for row in new.limit(MOST_MEMBERS - len(existing)).collect()
    }


def _observed_json_types(records: DataFrame, table: Column) -> DataFrame:
    value = col("value")
    kind = when(as_integer(value).isNotNull(), "integer").otherwise(json_kind(value))
    values = feed.explode_nested_values(
        records.select(table, parse_json("record").alias("record")), "record"
    )
    return values.select("table_name", "path", kind.alias("kind"))


def _collapse_map_paths(path_types: DataFrame) -> DataFrame:
    """Replace the keys of wide objects with a wildcard, outermost first, so IDs are never collected to the driver."""
    segments = split("path", "/")
    while True:
        child_paths = (
            path_types.filter("path != ''")
            .select("table_name", segments.alias("steps"))
            .distinct()
        )
        parent = F.slice("steps", 1, size("steps") - 1).alias("parent")
        key_counts = child_paths.groupBy("table_name", parent).agg(
            count("*").alias("keys"),
            bool_or(element_at("steps", -1) == _ANY_KEY).alias("is_map"),
        )
        map_paths = materialize(
            key_counts.filter(
                col("keys") > when(col("is_map"), 1).otherwise(MOST_MEMBERS)
            )
        )
        depths = map_paths.select(size("parent")).distinct().collect()
        for (depth,) in sorted(depths):
            with_parent = path_types.withColumn("parent", F.slice(segments, 1, depth))
            joined = with_parent.join(map_paths, ["table_name", "parent"], "left")
            is_map_key = isnotnull("keys") & ~get(segments, depth).isin(
                _ANY_KEY, feed.ANY_ELEMENT
            )
            if not joined.filter(is_map_key).isEmpty():
                collapsed = concat_ws(
                    "/",
                    "parent",
                    lit(_ANY_KEY),
                    F.slice(segments, depth + 2, size(segments)),
                )
                path = when(is_map_key, collapsed).otherwise(col("path")).alias("path")
                path_types = materialize(
                    joined.select("table_name", path, "kind").distinct()
                )
                break
        else:
            return path_types


class _InferredSchema:
    """Track the JSON types observed at each path of one table's records and infer their Spark types."""

    def __init__(self) -> None:
        self._kinds: dict[str, set[str]] = defaultdict(set)
        self._members: dict[str, set[str]] = defaultdict(set)

    def add(self, path: str, kind: str) -> None:
        """Record a JSON type observed at ``path``."""
        self._kinds[path].add(kind)
        parent, _, segment = path.rpartition("/")
        if path and segment not in (_ANY_KEY, feed.ANY_ELEMENT):
            self._members[parent].add(path)

    def columns(self) -> dict[str, str]:
        """Return the column name for each path that maps to a column."""
        paths = list(self._column_paths(""))
        return dict(
            zip(paths, _make_unique_names(paths, reserved=[*_ENVELOPE_COLUMNS, "day"]))
        )

    def entries(self) -> Iterator[dict]:
        """Yield the table's catalog entries, one per path."""
        columns = self.columns()
        for path, kinds in self._kinds.items():
            data_type = self.type_at(path).simpleString() if path in columns else None
            yield {
                "path": path,
                "kinds": sorted(kinds),
                "column_name": columns.get(path),
                "data_type": data_type,
            }

    def value_at(self, path: str) -> Column:
        """Extract a typed value from ``record``. Flattened objects yield null; their fields have separate columns."""
        value = member(col("record"), *feed.split_path(path))
        typed_value = value.try_cast(self.type_at(path, by_key=True)).cast(
            self.type_at(path)
        )
        return (
            typed_value
            if self._is_map(path)
            else when(as_object(value).isNull(), typed_value)
        )

    def type_at(self, path: str, by_key: bool = False) -> DataType:
        """Infer a path's narrowest type, or JSON text if types conflict. ``by_key`` keeps raw keys as field names."""
        kinds = self._kinds.get(path, set()) - {"null"}
        if kinds == {"array"}:
            return ArrayType(self.type_at(f"{path}/{feed.ANY_ELEMENT}", by_key))
        if kinds == {"object"} and self._is_map(path):
            return MapType(StringType(), self.type_at(f"{path}/{_ANY_KEY}", by_key))
        if kinds == {"object"} and (children := sorted(self._members[path])):
            keys = [feed.split_path(child)[-1] for child in children]
            names = keys if by_key else _make_unique_names(keys)
            return StructType(
                list(
                    map(
                        StructField,
                        names,
                        (self.type_at(child, by_key) for child in children),
                    )
                )
            )
        if kinds and kinds <= {"integer", "number"}:
            return DoubleType() if "number" in kinds else LongType()
        return BooleanType() if kinds == {"boolean"} else StringType()

    def _is_map(self, path: str) -> bool:
        return f"{path}/{_ANY_KEY}" in self._kinds

    def _column_paths(self, path: str) -> Iterator[str]:
        if self._is_map(path) or self._kinds[path] - {"null", "object"}:
            yield path
        for child in sorted(self._members[path]):
            yield from self._column_paths(child)


def _make_unique_names(
    raw_names: Sequence[str], reserved: Sequence[str] = ()
) -> list[str]:
    names = [_slugify(raw) or "value" for raw in raw_names]
    name_counts = Counter([*names, *reserved])
    return [
        name if name_counts[name] == 1 else f"{name}_{_digest(raw)}"
        for name, raw in zip(names, raw_names)
    ]


def _slugify(text: str, keep: str = "") -> str:
    return re.sub(f"[^a-z0-9{keep}]+", "_", text.lower()).strip("_")[:_MAX_NAME_LENGTH]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def feed_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed tables from all stored frames and return their columns and inferred types."""
    catalog = load_typed_tables(
        read_table(spark, data_dir, "feed_frames"),
        create_scratch_dir(spark, "feed-tables"),
    )
    return catalog.filter(col("column_name").isNotNull()).select(
        "section",
        "path",
        "table_name",
        "column_name",
        "data_type",
        array_join("kinds", ",").alias("kinds_seen"),
    )
