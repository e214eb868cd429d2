"""An append-only log of micro-batches, with lookup cost roughly proportional to the size of the result.

Each batch is one directory, sorted by time, with a manifest of the five-minute *periods* it contains. Every
eight batches are compacted into one directory, and every eight of those into another, for three levels. The
directories can therefore be derived from the batch count, without listing the log. A lookup reads only the
directories that contain the requested periods, and its time filter is pushed down to Parquet to skip other rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import UTC, date, datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    raise_error,
    timestamp_seconds,
    transform,
)
from pyspark.sql.types import StructType

from tickloom.functions.clock import MINUTE, period_index
from tickloom.sources.files import Location, count_numbered_files
from tickloom.sources.folders import repartition_by_day, filter_new_rows, read_folders

PERIOD_S = 5 * MINUTE

_FAN_IN = 8
_SPAN_LENGTHS = (1, _FAN_IN, _FAN_IN**2, _FAN_IN**3)
_MANIFEST_FILE = "_contents.json"
_MAX_FILTER_RANGES = 16


def collect_periods(df: DataFrame, *time_cols: Column | str) -> set[int]:
    """Collect the distinct periods of ``time_cols``. The result size is bounded by the time range, not the row count."""
    periods_df = df.select(
        explode(array(*(period_index(time, PERIOD_S) for time in time_cols)))
    ).distinct()
    return {period for (period,) in periods_df.collect()}


def shift_periods(
    periods: Collection[int], min_offset_s: int, max_offset_s: int
) -> set[int]:
    """Return the periods a timestamp in ``periods`` can fall in after a shift of ``min_offset_s`` to ``max_offset_s``."""
    offsets = range(min_offset_s // PERIOD_S, -(-max_offset_s // PERIOD_S) + 1)
    return {period + offset for period in periods for offset in offsets}


def get_period_bounds(
    spark: SparkSession, periods: Collection[int], time: str
) -> DataFrame:
    """Return the first period's start and the last period's end in column ``time``, or no rows if ``periods`` is empty."""
    bounds = lit([min(periods), max(periods) + 1] if periods else []).cast(
        "array<long>"
    )
    timestamps = transform(bounds, lambda bound: timestamp_seconds(bound * PERIOD_S))
    return spark.range(1, numPartitions=1).select(explode(timestamps).alias(time))


class BatchLog:
    """A log of a stream's micro-batches, indexed by the ``time`` column. Every batch must be appended, starting at 0.

    ``path`` can also be read as a plain table of all batches. ``compact`` reduces rows to what lookups need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._time = time
        self._compact = compact
        self._notes: dict[range, dict] = {}

    def earlier(
        self, template_df: DataFrame, periods: Collection[int], batch_id: int
    ) -> DataFrame:
        """Read the rows logged in ``periods`` before ``batch_id``, with ``template_df``'s schema. May include extra rows."""
        spans = list(_spans_before(batch_id))
        self._notes = {span: self._note(span) for span in spans}
        return read_folders(
            template_df.sparkSession, self._folders(spans, periods), template_df.schema
        ).filter(self._within(periods))

    def periods(self, batch_id: int) -> set[int]:
        """Return a logged batch's periods from its manifest, without reading its rows."""
        return set(self._note(range(batch_id, batch_id + 1))["periods"])

    def append(
        self, df: DataFrame, periods: Collection[int] | None, batch_id: int
    ) -> DataFrame:
        """Append a batch whose rows fall in ``periods`` and return the stored rows. Replays are idempotent.

        If ``periods`` is ``None``, they are collected during the write.
        """
        batch_span = range(batch_id, batch_id + 1)
        self._write(batch_span, df, periods)
        for child_length, length in pairwise(_SPAN_LENGTHS):
            if batch_span.stop % length == 0:
                span = range(batch_span.stop - length, batch_span.stop)
                child_spans = [
                    range(start, start + child_length) for start in span[::child_length]
                ]
                span_periods = {
                    period
                    for child_span in child_spans
                    for period in self._note(child_span)["periods"]
                }
                self._write(span, self._read(child_spans), span_periods)
        return read_folders(df.sparkSession, self._folders([batch_span]), df.schema)

    def append_unseen(
        self, batch_df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Append and return the distinct rows not in any earlier batch. Rows with equal ``keys`` must be exact duplicates."""
        new_df = batch_df.distinct()
        if batch_id:
            periods = collect_periods(batch_df, self._time)
            new_df = filter_new_rows(
                self.earlier(batch_df.select(*keys, self._time), periods, batch_id),
                new_df,
                keys,
            )
        return self.append(new_df, None, batch_id)

    def read(self) -> DataFrame:
        """Read all logged batches, applying ``compact`` if it was provided."""
        num_batches = count_numbered_files(
            lambda number: self._location(range(number - 1, number))
        )
        if not num_batches:
            raise FileNotFoundError(f"Nothing has been written to {self._path}")
        return self._read(list(_spans_before(num_batches)))

    def _read(self, spans: Sequence[range]) -> DataFrame:
        df = read_folders(
            self._spark,
            self._folders(spans),
            StructType.fromJson(self._note(spans[0])["schema"]),
        )
        return self._compact(df) if self._compact else df

    def _write(
        self, span: range, df: DataFrame, periods: Collection[int] | None
    ) -> None:
        target = self._location(span)
        if not target.exists():
            staging_dir = target.draft()
            partitioned_df = repartition_by_day(df, self._time)
            observation = Observation()
            if periods is None:
                # Fail on null timestamps: a row without a period would never be read back.
                period = coalesce(
                    period_index(self._time, PERIOD_S),
                    raise_error(f"A row has no {self._time}"),
                )
                partitioned_df = partitioned_df.observe(
                    observation, collect_set(period).alias("periods")
                )
            partitioned_df.sortWithinPartitions("day", self._time).write.partitionBy(
                "day"
            ).parquet(staging_dir.path)
            span_periods = observation.get["periods"] if periods is None else periods
            manifest = {
                "schema": df.schema.jsonValue(),
                "periods": sorted(span_periods),
                "days": staging_dir.names(),
            }
            (staging_dir / _MANIFEST_FILE).create_text(json.dumps(manifest))
            staging_dir.publish_as(target)

    def _location(self, span: range) -> Location:
        name = (
            f"batch_id={span.start}"
            if len(span) == 1
            else f"_compacted/{span.start}-{span[-1]}"
        )
        return Location(self._spark, f"{self._path}/{name}")

    def _note(self, span: range) -> dict:
        return self._notes.get(span) or json.loads(
            (self._location(span) / _MANIFEST_FILE).read_text()
        )

    def _folders(
        self, spans: Sequence[range], periods: Collection[int] | None = None
    ) -> list[str]:
        partition_paths = []
        for span in spans:
            manifest = self._note(span)
            days = {
                f"day={_period_to_date(period)}"
                for period in manifest["periods"]
                if periods is None or period in periods
            }
            partition_paths += [
                f"{self._location(span).path}/{day}"
                for day in manifest["days"]
                if day in days
            ]
        return partition_paths

    def _within(self, periods: Collection[int]) -> Column:
        """Build a predicate that covers ``periods`` with a bounded number of time ranges, excluding the widest gaps."""
        if not periods:
            return lit(False)
        gaps = [
            (before + 1, after)
            for before, after in pairwise(sorted(periods))
            if after > before + 1
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
            : _MAX_FILTER_RANGES - 1
        ]
        bounds = sorted(
            [
                min(periods),
                max(periods) + 1,
                *(bound for gap in widest_gaps for bound in gap),
            ]
        )
        timestamps = [timestamp_seconds(lit(bound * PERIOD_S)) for bound in bounds]
        time_col = col(self._time)
        return reduce(
            or_,
            (
                (time_col >= start) & (time_col < end)
                for start, end in zip(timestamps[::2], timestamps[1::2])
            ),
        )


def _spans_before(batch_id: int) -> Iterator[range]:
    """Yield the fewest stored batch ranges that cover all batches before ``batch_id``."""
    start = 0
    for length in reversed(_SPAN_LENGTHS):
        while start + length <= batch_id:
            yield range(start, start + length)
            start += length


def _period_to_date(period: int) -> date:
    return datetime.fromtimestamp(period * PERIOD_S, UTC).date()
