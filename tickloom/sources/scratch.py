"""Intermediate results that outlive a lost executor, kept under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickloom.sources.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is removed when the application exits."""
    return _create_temp_dir(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to avoid recomputing an expensive result that a plan reuses."""
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession, "rows"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block, for jobs that write several outputs from them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationCheckpoint:
    """The state of an iterative job, checkpointed at each iteration to truncate its lineage."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._folder: OwnedFolder | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Checkpoint ``rows`` as the new state and return the aggregate ``metrics`` observed during the write."""
        observation = Observation()
        observed_df = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        previous_dir, self._folder = self._folder, _create_temp_dir(
            rows.sparkSession, "step"
        )
        self.rows = _write_and_read(observed_df, self._folder.path)
        if previous_dir:
            previous_dir.remove()
        return observation.get


def _create_temp_dir(spark: SparkSession, label: str) -> OwnedFolder:
    temp_dir = OwnedFolder(spark, get_shared_dir(spark), label)
    temp_dir.remove_on_exit()
    return temp_dir


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
