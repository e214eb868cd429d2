"""Predict the probability that a pending Bitcoin transaction confirms within 20 minutes."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, coalesce, col, lit

from tickloom.functions.clock import MINUTE
from tickloom.learning import training
from tickloom.operators import bitcoin
from tickloom.operators.confirmations import (
    to_confirmation_state,
    merge_progress,
    waits,
)
from tickloom.sources.folders import append_report
from tickloom.sources.scratch import materialize, create_scratch_dir
from tickloom.sources.tables import read_table

FAST_CONFIRMATION_S = 20 * MINUTE


def build_confirmation_examples(responses: DataFrame) -> DataFrame:
    """Build examples with the label ``fast`` from transactions observed as both pending and confirmed."""
    waits_df = waits(
        merge_progress(to_confirmation_state(bitcoin.parse_valid_details(responses)))
    ).dropna(subset=["fee_rate", "wait_seconds"])
    return waits_df.select(
        "txid",
        "first_seen",
        "fee_rate",
        (col("wait_seconds") <= FAST_CONFIRMATION_S).alias("fast"),
    )


def score_transactions(model: PipelineModel, transactions: DataFrame) -> DataFrame:
    """Add the ``probability`` of a fast confirmation to transactions with a ``fee_rate``."""
    probability = F.round("probability", training.PREDICTION_DECIMALS).alias(
        "probability"
    )
    return model.transform(_with_fee_rate_feature(transactions)).select(
        *transactions.columns, probability
    )


def train_confirmation_model(responses: DataFrame, output: str) -> DataFrame:
    """Fit a logistic regression on the initial fee rate, save it, and score the last two days.

    Test metrics are appended to ``reports`` along with two baselines: the raw fee rate and the
    positive class rate of the training set.
    """
    spark = responses.sparkSession
    train_df, test_df = training.split_by_time(
        materialize(build_confirmation_examples(responses)), "first_seen"
    )
    labelled_df = _with_fee_rate_feature(train_df).withColumn(
        "label", col("fast").cast("double")
    )
    base_rate, has_variance = labelled_df.agg(
        coalesce(avg("label"), lit(0.5)), F.min("bid") < F.max("bid")
    ).first()
    if has_variance and 0 < base_rate < 1:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, predictionCol="probability"
        )
        model = training.fit(estimator, ["bid"], labelled_df)
    else:
        model = training.build_fallback_model(f"double({base_rate})", "probability")
    predictions = score_transactions(
        training.save_and_reload(spark, model, output), test_df.drop("first_seen")
    )
    append_report(
        spark, f"{output}/reports", _evaluate_predictions(predictions, base_rate)
    )
    return predictions


def _with_fee_rate_feature(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("bid", asinh("fee_rate"))


def _evaluate_predictions(predictions: DataFrame, base_rate: float) -> dict[str, float]:
    label = col("fast").cast("double")

    def compute_auc(score_col: str) -> float:
        return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            predictions.withColumn("label", label)
        )

    mse_exprs = (
        avg((label - prediction) ** 2) for prediction in (col("probability"), base_rate)
    )
    count, model_mse, baseline_mse = predictions.agg(F.count("*"), *mse_exprs).first()
    return {
        "test_examples": count,
        "auc": compute_auc("probability") if count else math.nan,
        "auc_of_fee_rate": compute_auc("fee_rate") if count else math.nan,
        "squared_error": model_mse if count else math.nan,
        "squared_error_of_share": baseline_mse if count else math.nan,
    }


def learn_btc_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent transactions with their predicted fast-confirmation probability and actual outcome."""
    return train_confirmation_model(
        read_table(spark, data_dir, "btc_tx_responses"),
        create_scratch_dir(spark, "model"),
    )
