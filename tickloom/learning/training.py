"""Shared helpers for time-based splits, fitting and persistence. Models are always saved and reloaded before use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import DAY, add_seconds
from tickloom.sources.files import Location
from tickloom.sources.tables import get_time_range

HOLDOUT_S = 2 * DAY

# Partial sums are merged in nondeterministic order, which adds floating-point noise to fitted
# coefficients. Predictions are rounded to this many decimals to keep the output reproducible.
PREDICTION_DECIMALS = 8


def split_by_time(
    examples: DataFrame, time_col: str, holdout_s: int = HOLDOUT_S
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets, holding out examples less than ``holdout_s`` before the latest timestamp."""
    cutoff = add_seconds(get_time_range(examples, time_col)[1], -holdout_s)
    return examples.filter(col(time_col) <= cutoff), examples.filter(
        col(time_col) > cutoff
    )


def fit(
    estimator: Estimator, feature_cols: Sequence[str], examples: DataFrame
) -> PipelineModel:
    """Fit a pipeline that assembles ``feature_cols`` into a vector and passes it to ``estimator``."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            estimator,
        ]
    ).fit(examples)


def build_fallback_model(sql_expr: str, output_col: str) -> PipelineModel:
    """Wrap a fixed SQL expression in a model, for use when the training data is insufficient."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {sql_expr} AS {output_col} FROM __THIS__"
            )
        ]
    )


def save_and_reload(
    spark: SparkSession, model: PipelineModel, output: str
) -> PipelineModel:
    """Save a model as the next version in ``output``, then reload it as a downstream job would."""
    models_dir = Location(spark, f"{output}/models")
    version_dir = models_dir / f"{int(max(models_dir.names(), default=0)) + 1:06d}"
    staging_dir = version_dir.draft()
    model.save(staging_dir.path)
    staging_dir.publish_as(version_dir)
    return load_model(spark, output)


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest model version saved in ``output``."""
    versions = Location(spark, f"{output}/models").names()
    if not versions:
        raise FileNotFoundError(f"No model has been saved in {output}")
    return PipelineModel.load(f"{output}/models/{versions[-1]}")
