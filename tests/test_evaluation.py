"""Tests for baselines, calibrated intervals and recursive forecasting without a trained model."""

import pytest
from pyspark.sql import functions as F

from tests.builders import daily_series, day, make_df, rows, make_date_span
from zonecast.operators import evaluation, forecasting

INTERVALS_SCHEMA = (
    "level string, unit string, split string, n bigint, raw_lo double, raw_hi double"
)
OFFSETS_SCHEMA = "level string, unit string, conformal_offset double"


def test_unseen_slot_falls_back_to_global_training_mean(spark):
    records = [
        ("A", "train", 1),
        ("A", "train", 2),
        ("B", "train", 6),
        ("A", "test", 99),
        ("NEW", "test", 99),
    ]
    panel = make_df(
        spark, "zone_name string, split string, n bigint", records
    ).selectExpr("*", "0 AS dow", "0 AS band")
    assert rows(evaluation.slot_mean_baseline(panel), "zone_name", "baseline") == [
        ("A", 1.5),
        ("NEW", 3),
    ]


def test_gains_are_computed_from_rounded_errors(spark):
    gains = spark.range(1).select(
        evaluation.gain_pct("0.8629D", "0.8978D", 4), evaluation.gain_pct("1D", "0D", 2)
    )
    assert tuple(gains.first()) == (3.89, None)


def test_conformal_offset_is_interpolated_and_may_be_negative(spark):
    records = [("zone", "WIDE", "calibration", n, 0.0, 0.0) for n in range(1, 91)]
    records += [("zone", "FOURTEEN", "calibration", 5, 0.0, 10.0)] * 14
    records += [
        ("zone", "ONE", "calibration", 3, 0.0, 1.0),
        ("zone", "ONE", "test", 99, 0.0, 1.0),
    ]
    assert rows(
        evaluation.conformal_offset(make_df(spark, INTERVALS_SCHEMA, records)).drop(
            "level"
        )
    ) == [
        ("FOURTEEN", 14, 12 / 14, -5),
        ("ONE", 1, 1, 2),
        ("WIDE", 90, 73 / 90, pytest.approx(73.1889, abs=1e-4)),
    ]


def test_crossed_bounds_are_preserved_and_have_zero_coverage(spark):
    raw_intervals = make_df(
        spark,
        INTERVALS_SCHEMA,
        [("zone", "A", "test", 5, 4.0, 6.0), ("zone", "B", "test", 0, 1.0, 2.0)],
    )
    intervals = evaluation.prediction_interval(
        raw_intervals,
        make_df(spark, OFFSETS_SCHEMA, [("zone", "A", -2.0), ("zone", "B", 3.0)]),
    )
    assert rows(intervals, "unit", "p10", "p90") == [("A", 6, 4), ("B", 0, 5)]
    assert rows(intervals.groupBy("unit").agg(*evaluation.interval_coverage())) == [
        ("A", 100, 0),
        ("B", 0, 100),
    ]


def test_constant_series_forecast_is_constant_and_missing_offset_gives_null_bounds(
    spark,
):
    origins = forecasting.forecast_origins(
        daily_series(spark, A=[9] * 40, B=[-1] * 40), make_date_span(40)
    )
    forecast = forecasting.forecast_recursive(
        origins, make_df(spark, OFFSETS_SCHEMA, [("zone", "A", 1.0)])
    )
    assert rows(forecast.groupBy("unit", "pred", "p10", "p90").count()) == [
        ("A", 9, 5, 13, 14),
        ("B", 0, None, None, 14),
    ]


def test_recursive_forecast_accepts_custom_horizon_and_predictor(spark):
    origins = forecasting.forecast_origins(
        daily_series(spark, A=[1, 1]), make_date_span(2)
    )
    forecast = forecasting.forecast_recursive(
        origins,
        make_df(spark, OFFSETS_SCHEMA, []),
        horizon=4,
        predictor=lambda values: F.element_at(values, -1) + F.element_at(values, -2),
    )
    assert rows(forecast, "event_date", "pred") == [
        (day(2), 2),
        (day(3), 3),
        (day(4), 5),
        (day(5), 8),
    ]


def test_timeline_connects_history_and_forecast_at_last_observation(spark):
    forecast = make_df(
        spark,
        "event_date date, pred double, p10 double, p90 double",
        [(day(2), 5.0, 4.0, 6.0)],
    )
    assert rows(
        forecasting.build_forecast_timeline(
            daily_series(spark, A=[1, 2]), forecast, make_date_span(2)
        )
    ) == [
        (day(0), "history", 1, None, None, None),
        (day(1), "history", 2, 2, None, None),
        (day(2), "forecast", None, 5, 4, 6),
    ]
