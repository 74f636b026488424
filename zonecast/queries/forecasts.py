"""Model queries: holdout predictions, forecasts and evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonecast.models import ensemble
from zonecast.models.daily import BOUND_TARGETS, DAILY_SETTINGS, POINT_TARGET, Target
from zonecast.models.slots import SLOT_SETTINGS
from zonecast.models.trees import TreeSettings
from zonecast.operators import alerts, audit, features, forecasting, risk, series
from zonecast.plans import forecasters
from zonecast.plans.city import City
from zonecast.plans.concurrency import together
from zonecast.plans.counts import Counts
from zonecast.plans.forecasters import DailyForecaster, SlotForecaster
from zonecast.sources import datasets
from zonecast.sources.workspace import materialize


def _slots(city: City, settings: TreeSettings = SLOT_SETTINGS) -> SlotForecaster:
    return SlotForecaster(city.slot_counts, city.span, settings)


def _build_city_forecaster(
    city: City,
    settings: TreeSettings = DAILY_SETTINGS,
    targets: Sequence[Target] = (POINT_TARGET, *BOUND_TARGETS),
) -> DailyForecaster:
    return DailyForecaster(
        city.daily_series(["city"]), city.holidays, city.span, settings, targets
    )


def fit_slot_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = SLOT_SETTINGS
) -> DataFrame:
    """Fit the weekly slot count model and return its holdout predictions alongside the baseline."""
    return _slots(City(spark, data_dir), settings).held_out()


def forecast_next_week(
    spark: SparkSession, data_dir: str, settings: TreeSettings = SLOT_SETTINGS
) -> DataFrame:
    """Write the slot model's forecast for next week, with each slot's risk index."""
    return datasets.SLOT_FORECAST.stage(
        _slots(City(spark, data_dir), settings).next_week()
    )


def risk_tier_backtest(
    spark: SparkSession, data_dir: str, settings: TreeSettings = SLOT_SETTINGS
) -> DataFrame:
    """Compute each risk tier's share of incidents per holdout week, for the model and the baseline."""
    return risk.risk_tier_backtest(
        materialize(fit_slot_model(spark, data_dir, settings))
    )


def fit_daily_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DAILY_SETTINGS
) -> DataFrame:
    """Fit the citywide daily model and return its holdout predictions alongside the baseline."""
    predictions = _build_city_forecaster(
        City(spark, data_dir), settings, [POINT_TARGET]
    ).held_out()
    return predictions.select("event_date", "n", "baseline", "pred")


def fit_quantile_models(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DAILY_SETTINGS
) -> DataFrame:
    """Fit p10 and p90 quantile models for the citywide daily total and calibrate them to 80% coverage."""
    forecaster = _build_city_forecaster(City(spark, data_dir), settings, BOUND_TARGETS)
    return forecaster.calibrate(forecaster.models.predict(forecaster.features)).select(
        "event_date", "split", "n", "raw_lo", "raw_hi", "conformal_offset", "p10", "p90"
    )


def city_forecast(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DAILY_SETTINGS
) -> DataFrame:
    """Write the citywide 14-day forecast with a calibrated 80% prediction interval."""
    return datasets.FORECAST.stage(
        _build_city_forecaster(City(spark, data_dir), settings).forecast()
    )


def zone_forecasts(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DAILY_SETTINGS
) -> DataFrame:
    """Write 14-day forecasts for all zones and districts, with prediction intervals calibrated per unit."""
    city = City(spark, data_dir)
    forecaster = DailyForecaster(
        city.daily_series(["district", "zone"]), city.holidays, city.span, settings
    )
    return datasets.UNIT_FORECASTS.stage(forecaster.forecast())


def forecast_timeline(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DAILY_SETTINGS
) -> DataFrame:
    """Combine the city's last 60 observed days and its 14-day forecast into one timeline."""
    forecaster = _build_city_forecaster(City(spark, data_dir), settings)
    history = series.last_days(
        forecaster.series, forecaster.span, forecasting.HISTORY_DAYS
    )
    return forecasting.build_forecast_timeline(
        history, forecaster.forecast(), forecaster.span
    )


def horizon_backtest(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DAILY_SETTINGS
) -> DataFrame:
    """Backtest the citywide forecast and return its error and coverage at horizons of 1 to 14 days."""
    horizon_metrics = _build_city_forecaster(City(spark, data_dir), settings).backtest()
    return horizon_metrics.select(
        "horizon", "origins", "baseline_mae", "model_mae", "coverage_pct"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of holiday features on the daily model and zone context features on the slot model."""
    city = City(spark, data_dir)
    return forecasters.run_feature_ablation(
        _slots(city), _build_city_forecaster(city, targets=[POINT_TARGET])
    )


def metrics_report(
    spark: SparkSession,
    data_dir: str,
    slot_settings: TreeSettings = SLOT_SETTINGS,
    daily_settings: TreeSettings = DAILY_SETTINGS,
) -> DataFrame:
    """Write evaluation metrics for both models and their baselines, with interval coverage and alert counts."""
    city = City(spark, data_dir)
    counts, quality = Counts.of_reports(city.reports, city.aliases)
    top_alerts = alerts.top_alerts(
        alerts.poisson_change_scores(counts.slots, counts.span)
    )
    summary = audit.with_date_range(quality, counts.span)
    slot_metrics, city_metrics = together(
        spark,
        lambda: SlotForecaster(counts.slots, counts.span, slot_settings).metrics(),
        lambda: DailyForecaster(
            counts.city(), city.holidays, counts.span, daily_settings
        ).metrics(),
    )
    report = forecasters.build_metrics_report(
        slot_metrics, city_metrics, top_alerts, summary
    )
    return datasets.METRICS.stage(report).drop("data")


def daily_model_pool(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DAILY_SETTINGS
) -> DataFrame:
    """Fit five model types to every daily series, then rank them and their ensemble on the test set."""
    city = City(spark, data_dir)
    features_df = materialize(
        features.daily_features(city.daily_series(), city.holidays, city.span)
    )
    return ensemble.compare_members(ensemble.predict_members(features_df, settings))
