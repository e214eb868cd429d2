"""Atomic upserts into Parquet tables."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string, pmod
from pyspark.sql.types import StructType

from tickloom.functions.clock import HOUR, period_index, utc_day
from tickloom.sources.files import Location, OwnedFolder, count_numbered_files
from tickloom.sources.folders import read_folders
from tickloom.sources.scratch import cached

_COMMITS = "_commits"
_UNDATED_PARTITION = ""
_RETAINED_COMMITS = 10


@dataclass(frozen=True)
class _Commit:
    """A table snapshot that maps each partition name to the load directory holding its current rows."""

    number: int = 0
    batch_id: int = -1
    schema: dict | None = None
    loads: dict[str, str] = field(default_factory=dict)


class KeyedTable:
    """A table that supports upserts, with a single writer and any number of readers.

    Each write puts the affected partitions in a new directory, then records that directory in a small
    commit file. Until then readers see the previous snapshot. Other partitions are never rewritten.

    Rows are partitioned by the UTC date of ``time``, or by hour if ``hourly`` is set, which suits streaming.
    Without ``time`` the table is rewritten in full, which suits one row per pair or gauge. If ``time`` is not
    in ``keys``, an update can move a row between partitions, so stored keys are scanned to find its old one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        time: str | None = None,
        hourly: bool = False,
    ) -> None:
        self.path = path
        self.keys = list(keys)
        self.time = time
        self._unit = "hour" if hourly else "day"
        self._spark = spark
        self._commits = Location(spark, f"{path}/{_COMMITS}")
        self._own_loads: dict[str, OwnedFolder] = {}
        self._recent: deque[_Commit] = deque(maxlen=_RETAINED_COMMITS)

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def read(
        self, at: DataFrame | None = None, since: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the latest commit.

        ``at`` and ``since`` prune partitions using their ``time`` column: ``at`` selects the partitions
        its rows fall in, and ``since`` selects those from its earliest row's partition onward.
        """
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        partitions = set(commit.loads) if at is None else self._periods(at)
        if since is not None:
            earliest = min(self._periods(since), default=None)
            partitions = {
                partition
                for partition in partitions
                if earliest and partition >= earliest
            }
        return self._read(commit, partitions)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        affected: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge ``rows`` into the table, using ``combine`` to reduce any mix of new and existing rows.

        If ``combine`` is not idempotent (a sum, for example), pass the stream's ``batch_id`` so that
        already committed batches are skipped. ``affected`` returns the existing rows that the new rows
        change, for cases where these aren't simply the rows with matching keys.
        """
        self._revise(
            combine(rows),
            lambda existing, new: combine(existing.unionByName(new)),
            batch_id,
            affected,
        )

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert ``rows``, replacing existing rows with matching keys. Keys must be unique within ``rows``."""
        self._revise(
            rows,
            lambda existing, new: new.unionByName(
                existing.join(new, self.keys, "left_anti")
            ),
            batch_id,
        )

    def overwrite(self, rows: DataFrame, covering: DataFrame | None = None) -> None:
        """Overwrite the table or, if ``covering`` is given, the partitions for its ``time`` column."""
        base = self._latest()
        overwrite_all = covering is None or not base.loads
        self._commit(
            base, rows, base.loads if overwrite_all else self._periods(covering), None
        )

    def _revise(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None,
        affected: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        base = self._latest()
        if batch_id is not None and batch_id <= base.batch_id:
            return
        if not base.loads:
            self._commit(base, rows, (), batch_id)
            return
        with cached(rows) if self.time else nullcontext():
            affected_partitions = self._touched(rows, affected)
            self._commit(
                base,
                merge_fn(self._read(base, affected_partitions), rows),
                affected_partitions,
                batch_id,
            )

    def _touched(
        self, rows: DataFrame, affected: Callable[[DataFrame], DataFrame] | None
    ) -> set[str]:
        if self.time is None:
            return {_UNDATED_PARTITION}
        if self.time in self.keys:
            return self._periods(rows)
        affected_rows = (
            affected(rows)
            if affected
            else self.read().join(rows, self.keys, "left_semi")
        )
        return self._periods(
            rows.select(self.time).union(affected_rows.select(self.time))
        )

    def _period(self) -> Column:
        """Return a row's partition value as a string that sorts chronologically."""
        day = utc_day(self.time).cast("string")
        hour = format_string("%sT%02d", day, pmod(period_index(self.time, HOUR), 24))
        return day if self._unit == "day" else hour

    def _periods(self, rows: DataFrame) -> set[str]:
        return {
            f"{self._unit}={value}"
            for (value,) in rows.select(self._period()).distinct().collect()
        }

    def _commit_file(self, number: int) -> Location:
        return self._commits / f"{number:012d}.json"

    def _latest(self) -> _Commit:
        number = count_numbered_files(self._commit_file)
        return (
            _Commit(**json.loads(self._commit_file(number).read_text()))
            if number
            else _Commit()
        )

    def _read(self, commit: _Commit, partitions: Collection[str]) -> DataFrame:
        paths = [
            f"{self.path}/{load}/{partition}"
            for partition, load in commit.loads.items()
            if partition in partitions
        ]
        return read_folders(self._spark, paths, StructType.fromJson(commit.schema))

    def _commit(
        self,
        base: _Commit,
        rows: DataFrame,
        replaced: Collection[str],
        batch_id: int | None,
    ) -> None:
        load_dir = OwnedFolder(self._spark, self.path, "load")
        self._own_loads[load_dir.name] = load_dir
        if self.time is None:
            rows.write.mode("append").parquet(load_dir.path)
        else:
            rebalanced = rows.withColumn(self._unit, self._period()).hint(
                "rebalance", self._unit
            )
            rebalanced.write.mode("append").partitionBy(self._unit).parquet(
                load_dir.path
            )
        retained_loads = {
            partition: name
            for partition, name in base.loads.items()
            if partition not in replaced
        }
        new_loads = dict.fromkeys(
            [_UNDATED_PARTITION] if self.time is None else load_dir.names(),
            load_dir.name,
        )
        last_batch_id = base.batch_id if batch_id is None else batch_id
        commit = _Commit(
            base.number + 1,
            last_batch_id,
            rows.schema.jsonValue(),
            retained_loads | new_loads,
        )
        self._commit_file(commit.number).create_text(json.dumps(asdict(commit)))
        self._recent.append(commit)
        self._drop_superseded_loads()

    def _drop_superseded_loads(self) -> None:
        """Delete this instance's load directories that no recent commit references.

        This limits storage growth in long-running streams. Directories from other runs are not deleted.
        """
        referenced_loads = {
            name for commit in self._recent for name in commit.loads.values()
        }
        for name in self._own_loads.keys() - referenced_loads:
            self._own_loads.pop(name).remove()


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output, whether it is a keyed table or plain Parquet."""
    table = KeyedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
