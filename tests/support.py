"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
import random
import uuid
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.schemas import TABLE_SCHEMAS
from tickloom.sources.tables import table_path
from tickloom.statements import build_duckdb_sql

START = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on the first day of the test data."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is an input table name or a flat DDL schema string."""
    fields = [column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def append_parquet_file(
    directory: Path | str, schema: str, rows: Iterable[Sequence]
) -> str:
    """Atomically add a Parquet file to a directory, simulating a collector."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    temp_path = Path(directory) / "_draft"
    pq.write_table(arrow_table(schema, rows), temp_path)
    temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))
    return str(directory)


def tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC."""
    table = _to_arrow(result)
    projected = table.select(list(columns)) if columns else table
    return sorted(zip(*map(_to_python_values, projected.columns)), key=_sort_key)


def records(result: DataFrame | pa.Table) -> list[dict]:
    table = _to_arrow(result)
    return [dict(zip(table.column_names, row)) for row in tuples(table)]


def group_rows_by(rows: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def strict_json(content: str | bytes | None) -> object:
    """Parse a single complete UTF-8 JSON document, returning ``None`` if it is invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON")

    try:
        return json.loads(
            content.decode() if isinstance(content, bytes) else content or "",
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def read_input_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, name))


def split_randomly(table: pa.Table, num_splits: int) -> list[pa.Table]:
    """Split rows randomly with a fixed seed, so that most arrive late and duplicates span batches."""
    indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
    return [table.take(indices[i::num_splits]) for i in range(num_splits)]


@cache
def stated(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(build_duckdb_sql(name)).to_arrow_table()


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> list[int]:
    """Run ``action`` and return the per-stage totals of a task ``metric`` for the jobs it triggered."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        getattr(scala_sc.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
        if _has_completed_tasks(spark, stage_id)
    ]


def assert_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual = _to_arrow(result)
    assert [(f.name, _type_family(f.type)) for f in actual.schema] == [
        (f.name, _type_family(f.type)) for f in expected.schema
    ]
    assert_rows(tuples(actual), tuples(expected))


def _has_completed_tasks(spark: SparkSession, stage_id: int) -> bool:
    info = spark.sparkContext.statusTracker().getStageInfo(stage_id)
    return bool(info and info.numCompletedTasks)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_python_values(column: pa.ChunkedArray) -> list:
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    return [
        ts and ts.replace(tzinfo=UTC)
        for ts in column.cast(pa.timestamp("us")).to_pylist()
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-14) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    )


def _type_family(arrow_type: pa.DataType) -> str:
    return str(arrow_type).partition("[")[0].partition("<")[0].removeprefix("large_")
