"""Baseline forecasts that need no fitted model, with error metrics and calibrated prediction intervals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.units import SLOT_KEYS, UNIT_KEYS, explode_units
from zonecast.operators import evaluation, features, forecasting, series
from zonecast.plans.city import City
from zonecast.sources.workspace import materialize


def slot_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out weeks with each slot's training mean."""
    city = City(spark, data_dir)
    panel = series.densify_slots(
        city.slot_counts, city.span.first_week, city.span.weeks
    )
    predictions = evaluation.slot_mean_baseline(features.split_weeks(panel, city.span))
    return predictions.select("week_start", *SLOT_KEYS, "n", "baseline")


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the slot baseline's error on the held-out weeks, for the city and for each zone."""
    error_aggs = evaluation.error_metrics("baseline", evaluation.SLOT_ERROR_PLACES)
    return (
        slot_mean_baseline(spark, data_dir)
        .select(explode_units("city", "zone"), "n", "baseline")
        .groupBy(*UNIT_KEYS)
        .agg(F.expr("count(*) AS test_rows"), *error_aggs)
    )


def seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out day of every series with the count from the same weekday a week earlier."""
    predictions = evaluation.seasonal_naive(City(spark, data_dir).daily_lags)
    return predictions.select(*UNIT_KEYS, "event_date", "n", "baseline", "residual")


def _forecast_moving_average(city: City) -> DataFrame:
    return evaluation.moving_average_forecast(city.daily_lags)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the seven-day moving average with the seasonal naive baseline for every series."""
    predictions = evaluation.seasonal_naive(
        _forecast_moving_average(City(spark, data_dir))
    )
    test_days = F.expr("count(*) AS test_days")
    return evaluation.baseline_comparison(
        predictions, UNIT_KEYS, evaluation.DAILY_ERROR_PLACES, test_days
    )


def conformal_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset that widens or narrows each series' Poisson interval for 80% coverage."""
    return evaluation.conformal_offset(_forecast_moving_average(City(spark, data_dir)))


def prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a moving-average prediction and a calibrated 80% interval for every held-out day."""
    predictions = materialize(
        _forecast_moving_average(City(spark, data_dir)).filter("split != 'train'")
    )
    offsets = evaluation.conformal_offset(predictions)
    return evaluation.prediction_interval(
        predictions.filter("split = 'test'"), offsets
    ).select(*UNIT_KEYS, "event_date", "n", "pred", "raw_lo", "raw_hi", "p10", "p90")


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical coverage of each series' raw and calibrated intervals."""
    test_days = F.expr("count(*) AS test_days")
    return (
        prediction_interval(spark, data_dir)
        .groupBy(*UNIT_KEYS)
        .agg(test_days, *evaluation.interval_coverage())
    )


def forecast_recursive(
    spark: SparkSession,
    data_dir: str,
    horizon: int = forecasting.HORIZON_DAYS,
    predictor: Callable[[Column], Column] = forecasting.mean_of_day_and_week_before,
) -> DataFrame:
    """Forecast every series without a fitted model, feeding each prediction back as history."""
    city = City(spark, data_dir)
    lookback_days = (
        features.WARMUP_DAYS + features.CALIBRATION_DAYS + features.TEST_DAYS
    )
    recent_series = materialize(
        series.last_days(city.daily_series(), city.span, lookback_days)
    )
    predictions = evaluation.moving_average_forecast(
        features.daily_lags(recent_series, city.span)
    )
    origins = forecasting.forecast_origins(recent_series, city.span)
    return forecasting.forecast_recursive(
        origins, evaluation.conformal_offset(predictions), horizon, predictor
    )
