"""Recursive multi-day forecasts that use each day's prediction as input for later days."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import date_literal
from zonecast.functions.units import UNIT_KEYS
from zonecast.operators.evaluation import poisson_band, prediction_interval
from zonecast.operators.features import WARMUP_DAYS
from zonecast.operators.series import last_days
from zonecast.operators.span import DateSpan

HORIZON_DAYS = 14
HISTORY_DAYS = 60


def forecast_origins(series: DataFrame, span: DateSpan, num_days: int = 1) -> DataFrame:
    """Return each series' last ``num_days`` dates as ``origin``, with the ``history`` needed for lags.

    ``history`` is an array of counts, oldest first, up to and including the origin.
    """
    window_spec = (
        f"PARTITION BY level, unit ORDER BY event_date ROWS {WARMUP_DAYS - 1} PRECEDING"
    )
    with_history = last_days(series, span, num_days + WARMUP_DAYS - 1).withColumn(
        "history", F.expr(f"collect_list(double(n)) OVER ({window_spec})")
    )
    return last_days(with_history, span, num_days).selectExpr(
        *UNIT_KEYS, "event_date AS origin", "history"
    )


def future_days(origins: DataFrame, horizon: int) -> DataFrame:
    """Explode each origin into one row per step from 1 to ``horizon``, with the target ``event_date``."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1 day")
    return origins.selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS horizon"
    ).withColumn("event_date", F.expr("date_add(origin, horizon)"))


def mean_of_day_and_week_before(values: Column) -> Column:
    """Predict the mean of the 1-day and 7-day lags, falling back to the 1-day lag for shorter series."""
    lag_1 = F.element_at(values, -1)
    return (lag_1 + F.coalesce(F.try_element_at(values, F.lit(-7)), lag_1)) / 2


def forecast_recursive(
    origins: DataFrame,
    offsets: DataFrame,
    horizon: int = HORIZON_DAYS,
    predictor: Callable[[Column], Column] = mean_of_day_and_week_before,
) -> DataFrame:
    """Forecast every series without a fitted model and add calibrated Poisson prediction intervals.

    ``predictor`` maps an array of previous values, oldest first, to the next value. The recursion runs
    as an array aggregate within each series' row, so a longer horizon adds no jobs or shuffles.
    """
    forecast_path = F.aggregate(
        F.expr(f"sequence(1, {horizon})"),
        F.expr("CAST(history AS ARRAY<DOUBLE>)"),
        lambda values, _: F.array_append(
            values, F.greatest(predictor(values), F.lit(0.0))
        ),
    )
    pred_index = "(size(history) + horizon - 1)"
    lookback = f"least({pred_index}, {WARMUP_DAYS})"
    total = f"aggregate(slice(path, {pred_index} - {lookback} + 1, {lookback}), 0D, (total, n) -> total + n)"
    predictions = (
        future_days(origins.withColumn("path", forecast_path), horizon)
        .selectExpr(
            *UNIT_KEYS,
            "horizon",
            "event_date",
            f"path[{pred_index}] AS pred",
            f"{total} / {lookback} AS mean",
        )
        .withColumns(poisson_band("mean"))
    )
    return prediction_interval(predictions, offsets, "left").select(
        *UNIT_KEYS, "horizon", "event_date", "pred", "p10", "p90"
    )


def build_forecast_timeline(
    history: DataFrame, forecast: DataFrame, span: DateSpan
) -> DataFrame:
    """Union one series' history and forecast for charting. The lines connect on the last observed day."""
    last_observed_value = (
        f"CASE WHEN event_date = {date_literal(span.last_date)} THEN double(n) END"
    )
    history_rows = history.selectExpr(
        "event_date",
        "'history' AS kind",
        "n AS observed",
        f"{last_observed_value} AS forecast",
    )
    forecast_rows = forecast.selectExpr(
        "event_date", "'forecast' AS kind", "pred AS forecast", "p10", "p90"
    )
    return history_rows.unionByName(forecast_rows, allowMissingColumns=True)
