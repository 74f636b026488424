"""Baselines, error metrics and calibrated prediction intervals. ``n`` is the actual count throughout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.rounding import round_half_even, rounded_ratio
from zonecast.functions.units import SLOT_KEYS, UNIT_KEYS
from zonecast.sources.workspace import materialize

COVERAGE_PCT = 80
SLOT_ERROR_PLACES = 4
DAILY_ERROR_PLACES = 2

# Floating-point tolerance for comparing counts with interval bounds.
_TOLERANCE = 1e-9


def slot_mean_baseline(panel: DataFrame) -> DataFrame:
    """Return test rows with the slot's training mean as ``baseline``, or the global mean for unseen slots."""
    train_stats = materialize(
        panel.filter("split = 'train'")
        .groupBy(*SLOT_KEYS)
        .agg(F.expr("sum(n) AS train_total"), F.expr("count(*) AS train_rows"))
    )
    global_mean = train_stats.selectExpr("sum(train_total) / sum(train_rows)").scalar()
    return (
        panel.filter("split = 'test'")
        .join(train_stats, SLOT_KEYS, "left")
        .select(
            *panel.columns,
            F.coalesce(F.expr("train_total / train_rows"), global_mean).alias(
                "baseline"
            ),
        )
    )


def seasonal_naive(lag_features: DataFrame) -> DataFrame:
    """Return test rows with the 7-day lag as ``baseline``, along with its ``residual``."""
    return lag_features.filter("split = 'test'").selectExpr(
        "*", "bigint(lag_7) AS baseline", "n - bigint(lag_7) AS residual"
    )


def mae(prediction_col: str, decimals: int) -> Column:
    """Return an aggregate expression for the rounded mean absolute error."""
    return round_half_even(f"avg(abs(double(n - {prediction_col})))", decimals)


def rmse(prediction_col: str, decimals: int) -> Column:
    """Return an aggregate expression for the rounded root mean squared error."""
    return round_half_even(f"sqrt(avg(pow(n - {prediction_col}, 2)))", decimals)


def error_metrics(prediction_col: str, decimals: int, prefix: str = "") -> list[Column]:
    """Return the MAE and RMSE aggregates, aliased as ``{prefix}mae`` and ``{prefix}rmse``."""
    return [
        mae(prediction_col, decimals).alias(f"{prefix}mae"),
        rmse(prediction_col, decimals).alias(f"{prefix}rmse"),
    ]


def gain_pct(error_col: str, baseline_col: str, decimals: int) -> Column:
    """Return the percentage reduction in rounded error relative to the baseline. Positive is better."""
    model_error, baseline_error = (
        f"rint({name} * 1e{decimals})" for name in (error_col, baseline_col)
    )
    return rounded_ratio(f"100 * ({baseline_error} - {model_error})", baseline_error, 2)


def baseline_comparison(
    scored: DataFrame, group_cols: Sequence[str], decimals: int, *extra_aggs: Column
) -> DataFrame:
    """Compute any ``extra_aggs``, the ``baseline`` and ``pred`` errors, and the percentage gains per group."""
    return (
        scored.groupBy(*group_cols)
        .agg(
            *extra_aggs,
            *error_metrics("baseline", decimals, "baseline_"),
            *error_metrics("pred", decimals, "model_"),
        )
        .withColumns(
            {
                f"{metric}_gain_pct": gain_pct(
                    f"model_{metric}", f"baseline_{metric}", decimals
                )
                for metric in ("mae", "rmse")
            }
        )
    )


def ablation(
    full_predictions: DataFrame, reduced_predictions: DataFrame, decimals: int
) -> DataFrame:
    """Return a single row comparing the MAE of a full and a reduced model on the same test set."""
    predictions = full_predictions.selectExpr(
        "n", "baseline AS baseline_pred", "pred AS full_pred"
    ).unionByName(
        reduced_predictions.selectExpr("n", "pred AS reduced_pred"),
        allowMissingColumns=True,
    )
    mae_aggs = (
        mae(f"{name}_pred", decimals).alias(f"{name}_mae")
        for name in ("baseline", "full", "reduced")
    )
    return predictions.agg(
        F.expr("count(full_pred) AS test_rows"), *mae_aggs
    ).withColumn("gain_pct", gain_pct("full_mae", "reduced_mae", decimals))


def poisson_band(mean_col: str) -> dict[str, Column]:
    """Return uncalibrated bounds one Poisson standard deviation below and above the mean."""
    rate = f"greatest({mean_col}, 0D)"
    return {
        "raw_lo": F.expr(f"{rate} - sqrt({rate})"),
        "raw_hi": F.expr(f"{rate} + sqrt({rate})"),
    }


def moving_average_forecast(lag_features: DataFrame) -> DataFrame:
    """Predict the 7-day mean, with a Poisson interval around the 28-day mean. No training is needed."""
    return lag_features.withColumns(
        {"pred": F.expr("greatest(roll_7, 0D)"), **poisson_band("roll_28")}
    )


def conformal_offset(
    raw_intervals: DataFrame, coverage_pct: int = COVERAGE_PCT
) -> DataFrame:
    """Compute the offset that widens each series' raw interval to the target coverage (negative narrows it).

    Applies conformalized quantile regression (Romano et al., 2019) to the calibration split. The
    split has a fixed number of days, which bounds the size of ``collect_list`` for each series.
    """
    quantile_level = (
        f"ceil({coverage_pct} * (calibration_days + 1) / 100) / calibration_days"
    )
    lower_score = "scores[int(floor(position))]"
    upper_score = "scores[int(ceil(position))]"
    return (
        raw_intervals.filter("split = 'calibration'")
        .groupBy(*UNIT_KEYS)
        .agg(
            F.expr("count(*) AS calibration_days"),
            F.expr(
                "sort_array(collect_list(greatest(raw_lo - n, n - raw_hi))) AS scores"
            ),
        )
        .withColumn("quantile_level", F.expr(f"least({quantile_level}, 1D)"))
        .withColumn("position", F.expr("quantile_level * (calibration_days - 1)"))
        .selectExpr(
            *UNIT_KEYS,
            "calibration_days",
            "quantile_level",
            f"{lower_score} + (position - floor(position)) * ({upper_score} - {lower_score}) AS conformal_offset",
        )
    )


def prediction_interval(
    raw_intervals: DataFrame, offsets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the calibrated bounds ``p10`` and ``p90``. They may cross or exclude the prediction.

    With ``how='left'``, series without an offset are retained with null bounds.
    """
    lower_bound = "raw_lo - conformal_offset"
    return raw_intervals.join(
        offsets.select(*UNIT_KEYS, "conformal_offset"), UNIT_KEYS, how
    ).selectExpr(
        "*",
        f"if({lower_bound} < 0, 0D, {lower_bound}) AS p10",
        "raw_hi + conformal_offset AS p90",
    )


def coverage(lower_col: str, upper_col: str) -> Column:
    """Return an aggregate expression for the percentage of counts within the bounds (inclusive)."""
    in_interval = f"n BETWEEN {lower_col} - {_TOLERANCE} AND {upper_col} + {_TOLERANCE}"
    return rounded_ratio(f"100 * count_if({in_interval})", "count(*)", 1)


def interval_coverage() -> list[Column]:
    """Return coverage aggregates for the raw and calibrated intervals."""
    return [
        coverage("raw_lo", "raw_hi").alias("raw_coverage_pct"),
        coverage("p10", "p90").alias("coverage_pct"),
    ]
