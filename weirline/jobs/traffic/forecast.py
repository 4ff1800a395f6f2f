"""Forecast each sensor's next vehicle count from its recent readings."""

from datetime import datetime, timezone

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from weirline.datasets import TRAFFIC_COUNTS
from weirline.functions.nulls import all_not_null
from weirline.operators.count_windows import with_trailing_window_columns
from weirline.operators.linear_model import LinearModel
from weirline.plans.lineage import materialize
from weirline.storage import get_temp_dir

TRAINING_ENDS = datetime(2024, 5, 18, 1, tzinfo=timezone.utc)

# Sensors report faults as -1 and 65535.
VALID_COUNT_RANGE = (0, 65534)

# Each feature is the mean of this many preceding readings.
FEATURES = {"mean_of_1": 1, "mean_of_4": 4, "mean_of_16": 16}
_FALLBACK_MODEL = LinearModel(0.0, {"mean_of_16": 1.0})


def extract_reading_features(readings: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` from prior readings only, for each valid reading after a sensor's first."""
    lookback = max(FEATURES.values())

    def build_lag_features(sensor_window: WindowSpec) -> dict[str, Column]:
        means = {
            name: F.avg("vehicles").over(sensor_window.rowsBetween(-window_size, -1))
            for name, window_size in FEATURES.items()
        }
        known_at = F.max("received_at").over(sensor_window.rowsBetween(-lookback, 0))
        return {
            "previous_vehicles": F.lag("vehicles").over(sensor_window),
            "known_at": known_at,
            **means,
        }

    valid_readings = readings.filter(
        all_not_null("sensor_id") & F.col("vehicles").between(*VALID_COUNT_RANGE)
    )
    projected = valid_readings.select("seq", "sensor_id", "received_at", "vehicles")
    features_df = with_trailing_window_columns(
        projected, ["sensor_id"], ["seq"], lookback, build_lag_features
    )
    return features_df.filter(all_not_null("previous_vehicles"))


def train_forecaster(features_df: DataFrame) -> LinearModel:
    """Fit weighted least squares in one pass; use the longest moving average if input is empty."""
    if features_df.isEmpty():
        return _FALLBACK_MODEL
    # Variance grows with the count. The weights keep busy sensors and spikes from dominating.
    training_df = features_df.withColumn(
        "weight", 1 / (1 + F.greatest("vehicles", *FEATURES))
    )
    estimator = LinearRegression(
        labelCol="vehicles", weightCol="weight", solver="normal", regParam=0.01
    )
    return LinearModel.fit(estimator, training_df, list(FEATURES))


def forecast(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each reading with the model's predicted count, clipped at zero."""
    predicted = F.greatest(model.margin(), F.lit(0.0)).alias("predicted")
    return features_df.select(
        "seq", "sensor_id", "vehicles", "previous_vehicles", predicted
    )


def forecast_later_readings(
    readings: DataFrame, *, model_path: str, training_ends: datetime
) -> DataFrame:
    """Train on readings received before ``training_ends``, save the model and forecast the rest."""
    spark = readings.sparkSession
    features_df = materialize(extract_reading_features(readings), "reading-features")
    train_forecaster(features_df.filter(F.col("known_at") < training_ends)).save(
        spark, model_path
    )
    holdout_df = features_df.filter(F.col("received_at") >= training_ends)
    return forecast(holdout_df, LinearModel.load(spark, model_path))


def forecast_readings(readings: DataFrame, *, model_path: str) -> DataFrame:
    """Use a saved model to forecast every valid reading after each sensor's first."""
    model = LinearModel.load(readings.sparkSession, model_path)
    return forecast(extract_reading_features(readings), model)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts for the readings received after the training period."""
    model_path = f"{get_temp_dir(spark, 'forecast-model')}/model.json"
    readings = TRAFFIC_COUNTS.load(spark, data_dir)
    return forecast_later_readings(
        readings, model_path=model_path, training_ends=TRAINING_ENDS
    )
