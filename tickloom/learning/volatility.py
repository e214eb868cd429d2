"""Forecast the size of each asset's next hourly move, measured as the absolute log return of its USD price."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lag, lit, log, when

from tickloom.functions.clock import HOUR, add_seconds
from tickloom.learning import training
from tickloom.operators.quotes import PAIR, hourly_returns, filter_usd
from tickloom.sources.folders import append_report
from tickloom.sources.scratch import materialize, create_scratch_dir
from tickloom.sources.tables import read_table

_FEATURES = ["usual_size", "recent_size", "rebound"]
_USUAL_HOURS, _RECENT_HOURS = 48, 6
_MOVE_EPSILON = 1e-4
# A price that doubles or halves within an hour is treated as a feed error that reverts at the next close.
_FEED_ERROR_THRESHOLD = math.log(2)


def build_volatility_examples(quotes: DataFrame) -> DataFrame:
    """Build one example per asset and hour where the preceding hour also has a return.

    Each example has the ``actual`` move and features computed from earlier hours only.
    """
    window = Window.partitionBy(*PAIR).orderBy("hour_start")
    lag1_return = lag("log_return").over(window)
    lag2_return = lag("log_return", 2, 0.0).over(window)
    log_move = _log_move(F.abs("log_return"))
    is_unreverted_jump = (F.abs(lag1_return) > _FEED_ERROR_THRESHOLD) & (
        F.abs(lag1_return + lag2_return) > _FEED_ERROR_THRESHOLD
    )
    rebound = when(
        col("jumped"), _log_move(col("previous")) - col("usual_size")
    ).otherwise(0.0)
    return (
        hourly_returns(filter_usd(quotes))
        .withColumns(
            {
                "actual": F.abs("log_return"),
                "previous": when(
                    lag("hour_start").over(window) == add_seconds("hour_start", -HOUR),
                    F.abs(lag1_return),
                ),
                "usual_size": avg(log_move).over(window.rowsBetween(-_USUAL_HOURS, -1)),
                "recent_size": avg(log_move).over(
                    window.rowsBetween(-_RECENT_HOURS, -1)
                ),
                "jumped": is_unreverted_jump,
            }
        )
        .filter(col("previous").isNotNull())
        .withColumn("rebound", rebound)
        .select("asset", "hour_start", "actual", "previous", *_FEATURES)
    )


def forecast_moves(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score the examples and return each ``forecast`` alongside the actual and previous moves."""
    forecast = F.round(
        greatest(exp("prediction") - _MOVE_EPSILON, lit(0.0)),
        training.PREDICTION_DECIMALS,
    )
    return model.transform(examples).select(
        "asset", "hour_start", "actual", "previous", forecast.alias("forecast")
    )


def train_volatility_model(quotes: DataFrame, output: str) -> DataFrame:
    """Fit a linear regression on log move sizes, save it, and forecast the last two days.

    The log scale keeps a few outliers from dominating the fit. The test mean absolute error is appended to
    ``reports`` along with two baselines: repeating the previous move and predicting zero.
    """
    spark = quotes.sparkSession
    train_df, test_df = training.split_by_time(
        materialize(build_volatility_examples(quotes)), "hour_start"
    )
    labelled_df = train_df.withColumn("label", _log_move(col("actual")))
    if labelled_df.agg(F.min("label") < F.max("label")).first()[0]:
        model = training.fit(
            LinearRegression(solver="normal", regParam=1e-3), _FEATURES, labelled_df
        )
    else:
        model = training.build_fallback_model("usual_size + rebound", "prediction")
    forecasts = forecast_moves(training.save_and_reload(spark, model, output), test_df)
    append_report(spark, f"{output}/reports", _evaluate_forecasts(forecasts))
    return forecasts


def _evaluate_forecasts(forecasts: DataFrame) -> dict[str, float]:
    predictions = {
        "error": col("forecast"),
        "error_of_previous": col("previous"),
        "error_of_zero": lit(0.0),
    }
    mae_exprs = (
        avg(F.abs(prediction - col("actual"))).alias(name)
        for name, prediction in predictions.items()
    )
    return (
        forecasts.agg(count("*").alias("test_examples"), *mae_exprs)
        .fillna(math.nan, list(predictions))
        .first()
        .asDict()
    )


def _log_move(move: Column) -> Column:
    return log(move + _MOVE_EPSILON)


def learn_hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and forecast hourly moves for the last two days."""
    return train_volatility_model(
        read_table(spark, data_dir, "price_quotes"), create_scratch_dir(spark, "model")
    )
