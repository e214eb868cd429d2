"""Running sums, extremes and neighbours along series of any length.

``Window.partitionBy(key)`` sorts a whole series in one task, and one asset or producer can hold a
third of a table. Here each series is cut into slices along its order. Slices are summarised with a
map-side aggregate, a window over the summaries gives what each slice inherits from the others, and
that value joins the slice as a seed row. No task then sorts more than a slice of any series, and
the number of tasks grows with the rows, so that their sorts stay in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tickloom.operators.slices import plan_slices

# Values of a tie-break that come before, and after, every one that :func:`among_ties` gives.
BEFORE_TIES, AFTER_TIES = -(2**63), 2**63 - 1


def tie_breaker(rows: DataFrame) -> Column:
    """An arbitrary but fixed order for tied rows, by which they can be split among tasks."""
    return shiftright(xxhash64(*rows.columns), 1)


def last_present(value: Column) -> Column:
    """The fold that keeps the most recent value that is not null."""
    return last(value, ignorenulls=True)


@dataclass(frozen=True)
class RunningAggregate:
    """``fold`` applied to ``value`` over a series from its start up to each row.

    ``fold`` is ``F.sum``, ``F.min``, ``F.max`` or :func:`last_present`. ``backward`` starts from the
    end of the series instead. Rows tied in order all count, unless ``exclusive`` leaves out the row
    itself, which needs an order without ties. Over no values the result is null.
    """

    fold: Callable[[Column], Column]
    value: Column
    exclusive: bool = False
    backward: bool = False


def previous(value: Column) -> RunningAggregate:
    """The nearest earlier value that is not null."""
    return RunningAggregate(last_present, value, exclusive=True)


def following(value: Column) -> RunningAggregate:
    """The nearest later value that is not null."""
    return RunningAggregate(last_present, value, exclusive=True, backward=True)


def running_count(condition: Column | bool = True) -> RunningAggregate:
    """How many rows up to and including this one meet ``condition``."""
    return RunningAggregate(F.sum, when(lit(condition), 1).otherwise(0).cast("long"))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    slice_no: Column | None = None,
    tie_break: str | None = None,
    sample_by: Sequence[str] = (),
) -> DataFrame:
    """Add running ``columns`` to each series of ``keys``.

    ``slice_no`` must never fall along ``order``. By default the slices are measured, and ``order`` must begin
    with a timestamp. ``tie_break`` orders tied rows further, so that a slice can end between them. With
    :func:`last_present`, at most one of the tied rows may have a value. For ``sample_by``, see
    :func:`slices_and_tasks`.
    """
    full_order = [*order, tie_break] if tie_break else order
    if slice_no is None:
        placed, tasks = plan_slices(rows, keys, full_order, sample_by=sample_by)
    else:
        placed = rows.withColumn("_slice", slice_no)
        tasks = None
    values = {name: running.value for name, running in columns.items()}
    sliced = placed.withColumns({**values, "_is_row": lit(True)})
    seeded = sliced.unionByName(
        _compute_slice_prefixes(sliced, keys, order, columns), allowMissingColumns=True
    )
    if tasks:
        # Dealt out in turn, since a hash would give some tasks several times their share of the slices.
        seeded = seeded.repartitionById(tasks, "_slice")

    def in_slice(running: RunningAggregate) -> WindowSpec:
        # A sort settles most comparisons on its first column alone, so the most varied one leads.
        window = Window.partitionBy("_slice", *keys).orderBy(
            "_is_row", *_sort_columns(full_order, running)
        )
        return _preceding_rows_frame(window) if running.exclusive else window

    results = {
        name: running.fold(col(name)).over(in_slice(running))
        for name, running in columns.items()
    }
    return seeded.withColumns(results).filter("_is_row").drop("_slice", "_is_row")


def _compute_slice_prefixes(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """One row per slice that holds the folds of all slices before it."""
    # Without a struct in its buffer, the aggregate can hash its input instead of sorting it.
    place = col(order[0]) if len(order) == 1 else struct(*order)

    def summary(name: str, running: RunningAggregate) -> Column:
        if running.fold is not last_present:
            return running.fold(col(name))
        pick = min_by if running.backward else max_by
        return pick(name, when(col(name).isNotNull(), place))

    def inherited(name: str, running: RunningAggregate) -> Column:
        slices = Window.partitionBy(*keys).orderBy(*_sort_columns(["_slice"], running))
        return running.fold(col(name)).over(_preceding_rows_frame(slices))

    return (
        sliced.groupBy("_slice", *keys)
        .agg(*(summary(name, running).alias(name) for name, running in columns.items()))
        .withColumns(
            {name: inherited(name, running) for name, running in columns.items()}
        )
        .withColumn("_is_row", lit(False))
    )


def _sort_columns(order: Sequence[str], running: RunningAggregate) -> list[Column]:
    return [desc(name) if running.backward else asc(name) for name in order]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
