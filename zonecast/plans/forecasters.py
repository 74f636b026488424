"""Training, evaluation and calibration of forecast models on count series.

Models are never refitted on their test periods, so the published errors apply to the same models
that produce the forecasts. Test errors use observed lags and therefore measure one-step-ahead
accuracy; ``backtest`` measures multi-step accuracy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.rounding import round_half_even
from zonecast.functions.units import SLOT_KEYS, UNIT_KEYS
from zonecast.models.daily import (
    BOUND_TARGETS,
    DAILY_SETTINGS,
    POINT_TARGET,
    DailyModels,
    Target,
    fit_daily_models,
)
from zonecast.models.slots import (
    SLOT_SETTINGS,
    SlotModel,
    fit_slot_model,
    fit_slot_models,
    forecast_next_week,
)
from zonecast.models.trees import TreeSettings
from zonecast.operators import evaluation, features
from zonecast.operators.evaluation import DAILY_ERROR_PLACES, SLOT_ERROR_PLACES
from zonecast.operators.forecasting import HORIZON_DAYS, forecast_origins, future_days
from zonecast.operators.series import last_days
from zonecast.operators.span import DateSpan
from zonecast.plans.concurrency import once, together
from zonecast.sources.workspace import materialize


class SlotForecaster:
    """Fits, evaluates and applies the slot model on weekly slot counts."""

    def __init__(
        self,
        slot_counts: DataFrame,
        span: DateSpan,
        settings: TreeSettings = SLOT_SETTINGS,
    ):
        self.slot_counts = slot_counts
        self.span = span
        self.settings = settings
        self.zone_codes = features.encode_zones(slot_counts)
        self.features = materialize(
            features.slot_features(slot_counts, self.zone_codes, span)
        )

    @once
    def model(self) -> SlotModel:
        """The model fitted on the training weeks."""
        return fit_slot_model(self.features, self.settings)

    def held_out(self, without: Sequence[str] = ()) -> DataFrame:
        """Return the test weeks with ``baseline`` and ``pred``, excluding any ``without`` features from the fit."""
        return self._scored(
            fit_slot_model(self.features, self.settings, without)
            if without
            else self.model
        )

    def held_out_with_and_without(
        self, excluded_features: Sequence[str]
    ) -> list[DataFrame]:
        """Fit the full and ablated models together and return the ``held_out`` result for each."""
        return [
            self._scored(model)
            for model in fit_slot_models(
                self.features, [(), excluded_features], self.settings
            )
        ]

    def _scored(self, model: SlotModel) -> DataFrame:
        predictions = model.predict(evaluation.slot_mean_baseline(self.features))
        return predictions.select("week_start", *SLOT_KEYS, "n", "baseline", "pred")

    def next_week(self) -> DataFrame:
        """Return next week's ranked forecast for every slot."""
        future_features = features.next_week_features(
            self.slot_counts, self.zone_codes, self.span
        )
        return forecast_next_week(self.model, future_features)

    def metrics(self) -> DataFrame:
        """Return one row of metrics comparing the model with its baseline."""
        train_weeks = self.span.weeks - features.WARMUP_WEEKS - features.TEST_WEEKS
        return evaluation.baseline_comparison(
            self.held_out(),
            [],
            SLOT_ERROR_PLACES,
            F.expr("min(week_start) AS test_from"),
            F.expr(f"count(*) DIV {features.TEST_WEEKS} AS n_slots"),
        ).selectExpr(
            "'slot' AS model",
            f"{train_weeks}L AS train_periods",
            f"{features.TEST_WEEKS}L AS test_periods",
            "*",
        )


class DailyForecaster:
    """Fits, evaluates and applies the daily models on gap-filled series. The input is read multiple times."""

    def __init__(
        self,
        series: DataFrame,
        holidays: DataFrame,
        span: DateSpan,
        settings: TreeSettings = DAILY_SETTINGS,
        targets: Sequence[Target] = (POINT_TARGET, *BOUND_TARGETS),
    ):
        self.series = series
        self.holidays = holidays
        self.span = span
        self.settings = settings
        self.targets = targets
        self.features = materialize(features.daily_features(series, holidays, span))

    @once
    def models(self) -> DailyModels:
        """The fitted models."""
        return fit_daily_models(self.features, self.targets, self.settings)

    @once
    def offsets(self) -> DataFrame:
        """The conformal offset for each series, computed from its own calibration split."""
        calibration = self.models.predict(self.features.filter("split = 'calibration'"))
        return materialize(evaluation.conformal_offset(calibration))

    def calibrate(self, predictions: DataFrame) -> DataFrame:
        """Add calibrated interval bounds to predictions that have raw bounds."""
        return evaluation.prediction_interval(predictions, self.offsets)

    def held_out(self, without: Sequence[str] = ()) -> DataFrame:
        """Return the test days with ``baseline`` and predictions, excluding any ``without`` features from the fit."""
        if without:
            models = fit_daily_models(
                self.features, self.targets, self.settings, without
            )
        else:
            models = self.models
        return models.predict(self.features.filter("split = 'test'")).withColumn(
            "baseline", F.col("lag_7")
        )

    def forecast(self, horizon: int = HORIZON_DAYS) -> DataFrame:
        """Forecast ``pred``, ``p10`` and ``p90`` for the days after the last observation, rounded to one decimal."""
        return self._forecast_from(forecast_origins(self.series, self.span), horizon)

    def _forecast_from(self, origins: DataFrame, horizon: int) -> DataFrame:
        future_features = features.calendar_features(
            future_days(origins, horizon), self.holidays, self.span
        )
        return forecast_with_intervals(self.models, self.offsets, future_features)

    def backtest(self, horizon: int = HORIZON_DAYS) -> DataFrame:
        """Run a rolling-origin backtest and return error and coverage per series and horizon step.

        Uses every origin whose full horizon falls within the test period. The baseline is seasonal
        naive: the latest count for the same weekday known at the origin.
        """
        origins = forecast_origins(
            self.series, self.span, features.TEST_DAYS + 1
        ).filter(F.date_add("origin", horizon) <= self.span.last_date)
        actuals = last_days(self.series, self.span, features.TEST_DAYS)
        predictions = (
            self._forecast_from(origins, horizon)
            .join(origins, [*UNIT_KEYS, "origin"])
            .withColumn(
                "baseline", F.expr("element_at(history, (horizon - 1) % 7 - 7)")
            )
            .join(actuals, [*UNIT_KEYS, "event_date"])
        )
        return evaluation.baseline_comparison(
            predictions,
            [*UNIT_KEYS, "horizon"],
            DAILY_ERROR_PLACES,
            F.expr("count(*) AS origins"),
            evaluation.coverage("p10", "p90").alias("coverage_pct"),
        )

    def metrics(self) -> DataFrame:
        """Return one row per series with point model errors, baseline errors and interval coverage."""
        train_days = self.span.days - features.WARMUP_DAYS - features.TEST_DAYS
        return evaluation.baseline_comparison(
            self.calibrate(self.held_out()),
            UNIT_KEYS,
            DAILY_ERROR_PLACES,
            F.expr("count(*) AS test_periods"),
            F.expr("min(event_date) AS test_from"),
            round_half_even("max(conformal_offset)", 1).alias("conformal_offset"),
            *evaluation.interval_coverage(),
        ).selectExpr("'daily' AS model", f"{train_days}L AS train_periods", "*")


def forecast_with_intervals(
    models: DailyModels, offsets: DataFrame, future_features: DataFrame
) -> DataFrame:
    """Add ``pred`` and calibrated ``p10`` and ``p90``, rounded to one decimal, to future calendar feature rows."""
    calibrated = evaluation.prediction_interval(
        models.forecast(future_features), offsets
    )
    return calibrated.withColumns(
        {name: round_half_even(name, 1) for name in ("pred", "p10", "p90")}
    )


def build_metrics_report(
    slot_metrics: DataFrame,
    city_metrics: DataFrame,
    alerts: DataFrame,
    summary: DataFrame,
) -> DataFrame:
    """Combine both models' metrics with the alert counts and a ``data`` struct summarizing the input.

    Metrics are reported whether or not a model outperforms its baseline.
    """
    alert_counts = alerts.selectExpr(
        "struct(count_if(direction = 'rising') AS rising_alerts,"
        " count_if(direction = 'falling') AS falling_alerts)"
    )
    data_summary = summary.selectExpr(
        "struct(date_min, date_max, total_rows, no_date, no_zone, bad_hour, kept_rows, dropped_pct)"
    )
    return (
        slot_metrics.unionByName(
            city_metrics.drop(*UNIT_KEYS), allowMissingColumns=True
        )
        .withColumns({"counts": alert_counts.scalar(), "data": data_summary.scalar()})
        .select("*", "counts.*")
        .drop("counts")
    )


def run_feature_ablation(
    slot_forecaster: SlotForecaster, city_forecaster: DailyForecaster
) -> DataFrame:
    """Measure the effect of removing zone context from the slot model and holidays from the daily model."""
    (slots_full, slots_ablated), city_full, city_ablated = together(
        slot_forecaster.features.sparkSession,
        lambda: slot_forecaster.held_out_with_and_without(["zone_roll_4"]),
        city_forecaster.held_out,
        lambda: city_forecaster.held_out(without=["is_holiday", "is_holiday_eve"]),
    )
    zone_ablation = evaluation.ablation(slots_full, slots_ablated, SLOT_ERROR_PLACES)
    holiday_ablation = evaluation.ablation(city_full, city_ablated, DAILY_ERROR_PLACES)
    return zone_ablation.selectExpr(
        "'slot' AS model", "'zone_context' AS removed", "*"
    ).union(
        holiday_ablation.selectExpr("'daily' AS model", "'holidays' AS removed", "*")
    )
