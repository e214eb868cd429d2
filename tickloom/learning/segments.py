"""Cluster Ethereum addresses into behavioural segments by the count and amount of transfers sent and received."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p

from tickloom.learning import training
from tickloom.operators import ethereum
from tickloom.plans.ethereum.activity import address_profiles
from tickloom.sources.scratch import materialize, create_scratch_dir
from tickloom.sources.tables import read_table

BEHAVIOUR_COLUMNS = ["sent", "received", "amount_sent", "amount_received"]

_FEATURE_COLUMNS = [f"log_{name}" for name in BEHAVIOUR_COLUMNS]
_SEED = 7


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Assign a ``segment`` to each address profile, including addresses not seen during training."""
    return model.transform(_with_log_features(profiles)).select(
        "address", *BEHAVIOUR_COLUMNS, "segment"
    )


def train_segment_model(
    pages: DataFrame, output: str, segments: int = 5, tasks: int = 16
) -> DataFrame:
    """Fit k-means on log-scaled address features, save the model, and assign each address to a segment.

    The seeded initialization samples per partition. For reproducibility, training uses ``tasks`` partitions
    regardless of input size or session config. Increase it for many millions of addresses.
    """
    profiles = materialize(
        address_profiles(ethereum.transactions(pages)).select(
            "address", *BEHAVIOUR_COLUMNS
        )
    )
    if not profiles.isEmpty():
        train_df = profiles.repartition(tasks, "address").sortWithinPartitions(
            "address"
        )
        k_means = KMeans(
            k=segments, seed=_SEED, maxIter=100, tol=1e-3, predictionCol="segment"
        )
        model = training.fit(k_means, _FEATURE_COLUMNS, _with_log_features(train_df))
    else:
        model = training.build_fallback_model("0", "segment")
    return assign_segments(
        training.save_and_reload(pages.sparkSession, model, output), profiles
    )


def _with_log_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns(
        {
            feature: log1p(F.abs(name))
            for feature, name in zip(_FEATURE_COLUMNS, BEHAVIOUR_COLUMNS)
        }
    )


def learn_address_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address to one of five segments."""
    return train_segment_model(
        read_table(spark, data_dir, "eth_pages"), create_scratch_dir(spark, "model")
    )
