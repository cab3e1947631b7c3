"""Queries that train models on the purchases and apply them."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models import forecast
from tillwatch.models.anomaly import rank_anomalous_hours
from tillwatch.models.risk import RiskModel
from tillwatch.schema import EVENT_TIME
from tillwatch.sources.dataset import Dataset
from tillwatch.workspace import new_run_folder

FORECAST_START = datetime(2024, 3, 25, tzinfo=timezone.utc)


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure risk model on the purchases, save it, and score the feed."""
    dataset = Dataset(spark, data_dir)
    model = RiskModel.train(dataset.purchases(), new_run_folder(spark, "risk-model"))
    return model.score(dataset.feed()).select("message_id", "failure_probability")


def hourly_load_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast one week of hourly transactions and failures per region from the preceding weeks."""
    return forecast.forecast_hourly_load(
        Dataset(spark, data_dir).valid_purchases(), start
    )


def forecast_breaches(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Detect hours in the forecast week with far more failures, or far more or less traffic, than predicted."""
    valid_df = Dataset(spark, data_dir).valid_purchases()
    # Read one extra hour: traffic in it confirms that the last hour of the week is complete.
    actuals_df = valid_df.filter(
        (F.col(EVENT_TIME) >= F.lit(start))
        & (F.col(EVENT_TIME) < F.lit(start + timedelta(weeks=1, hours=1)))
    )
    return forecast.detect_forecast_breaches(
        forecast.forecast_hourly_load(valid_df, start), actuals_df
    )


def interval_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's hours by anomaly score, based on volume, amounts, statuses and rejections."""
    return rank_anomalous_hours(Dataset(spark, data_dir).purchases())
