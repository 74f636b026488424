"""Fit several daily forecasters per series, combine them into a weighted ensemble, and evaluate each."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import DAYS_PER_WEEK
from zonecast.functions.units import UNIT_KEYS
from zonecast.models.daily import DAILY_SETTINGS, Target, fit_daily_models
from zonecast.models.trees import TreeSettings
from zonecast.operators.evaluation import DAILY_ERROR_PLACES, baseline_comparison
from zonecast.operators.features import HISTORY_FEATURES
from zonecast.sources.workspace import spread

BASELINE = "seasonal_naive"
ENSEMBLE = "ensemble"
MEMBERS = (
    "moving_average",
    "weekday_profile",
    "exponential_smoothing",
    "autoregression",
    "boosted_trees",
)

_SMOOTHING_RATES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.4)
_RIDGE_PENALTY = 10.0
_REGRESSORS = [
    "month_sin",
    "month_cos",
    "is_holiday",
    "is_holiday_eve",
    *HISTORY_FEATURES,
]
# Avoids division by zero in the weights when a member has zero error.
_MIN_ERROR = 1e-9


def predict_members(
    features_df: DataFrame, settings: TreeSettings = DAILY_SETTINGS
) -> DataFrame:
    """Return one-day-ahead predictions for the calibration and test splits, with one column per member.

    Every member is fitted on the train split only.
    """
    tree_models = fit_daily_models(
        features_df, [Target("boosted_trees", ("train",))], settings
    )
    boosted_df = tree_models.predict(features_df.where("split != 'train'")).select(
        *UNIT_KEYS, "event_date", "boosted_trees"
    )

    def train_mean_sql(*keys: str) -> str:
        return f"avg(if(split = 'train', greatest(n, 0), NULL)) OVER (PARTITION BY {', '.join(keys)})"

    factor_expr = f"coalesce(try_divide({train_mean_sql(*UNIT_KEYS, 'if(is_holiday = 1, -1, dow)')}, {train_mean_sql(*UNIT_KEYS)}), 1)"
    prediction_ddl = "exponential_smoothing double, autoregression double"
    with_factor_df = spread(features_df, *UNIT_KEYS).withColumn(
        "day_factor", F.expr(factor_expr)
    )
    return (
        with_factor_df.groupBy(*UNIT_KEYS)
        .applyInPandas(
            _fit_series, f"{with_factor_df.schema.toDDL()}, {prediction_ddl}"
        )
        .join(boosted_df, [*UNIT_KEYS, "event_date"])
        .withColumns(
            {
                "moving_average": F.expr("greatest(roll_7, 0D)"),
                "weekday_profile": F.expr("greatest(roll_28, 0D) * day_factor"),
            }
        )
        .select(
            *UNIT_KEYS,
            "event_date",
            "split",
            "n",
            F.col("lag_7").alias(BASELINE),
            *MEMBERS,
        )
    )


def _fit_series(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("event_date", ignore_index=True)
    is_train = days["split"] == "train"
    predictions = {
        "exponential_smoothing": _fit_exponential_smoothing(days, is_train),
        "autoregression": _fit_ridge(days, is_train),
    }
    return days.assign(**predictions)[~is_train]


def _fit_exponential_smoothing(days: pd.DataFrame, is_train: pd.Series) -> pd.Series:
    """Predict the smoothed level times the day factor, using the alpha with the lowest squared training error."""
    counts = days["n"].clip(lower=0)
    factors = days["day_factor"]
    levels = (
        counts.ewm(alpha=alpha).mean() / factors.ewm(alpha=alpha).mean()
        for alpha in _SMOOTHING_RATES
    )
    candidates = (
        level.shift().replace(np.inf, np.nan).fillna(0) * factors for level in levels
    )
    return min(
        candidates, key=lambda predicted: ((counts - predicted)[is_train] ** 2).sum()
    )


def _fit_ridge(days: pd.DataFrame, is_train: pd.Series) -> np.ndarray:
    """Fit a ridge regression on lag, weekday, seasonal and holiday features, and return its predictions."""
    design = np.column_stack(
        [days[_REGRESSORS].to_numpy(float), np.eye(DAYS_PER_WEEK)[days["dow"]]]
    )
    scale = design[is_train].std(axis=0)
    design = (design - design[is_train].mean(axis=0)) / np.where(
        scale > _MIN_ERROR, scale, np.inf
    )
    x_train = design[is_train]
    y_train = days["n"][is_train].to_numpy(float)
    penalised_gram = x_train.T @ x_train + _RIDGE_PENALTY * np.eye(design.shape[1])
    return (
        y_train.mean() + design @ np.linalg.solve(penalised_gram, x_train.T @ y_train)
    ).clip(min=0)


def compare_members(predictions_df: DataFrame) -> DataFrame:
    """Return the ensemble ``weight``, test errors, gains over the baseline and rank per series and model.

    Weights are inversely proportional to the MSE on the calibration split (Bates and Granger, 1969), so
    the test split is out of sample for both the ensemble and its members.
    """
    series_window = "OVER (PARTITION BY level, unit)"
    inverse_mse_cols = {
        f"{name}_skill": F.expr(
            f"1 / (avg(if(split = 'calibration', pow(n - {name}, 2), NULL)) {series_window} + {_MIN_ERROR})"
        )
        for name in MEMBERS
    }
    weights = {
        name: f"{name}_skill / ({' + '.join(inverse_mse_cols)})" for name in MEMBERS
    }
    ensemble_expr = " + ".join(f"{name} * {weight}" for name, weight in weights.items())
    stack_rows = [f"'{name}', {weight}, {name}" for name, weight in weights.items()]
    stack_rows += [
        f"'{BASELINE}', 0D, {BASELINE}",
        f"'{ENSEMBLE}', 1D, {ensemble_expr}",
    ]
    unpivot_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (model, weight, pred)"
    )
    unpivoted_df = (
        predictions_df.withColumns(inverse_mse_cols)
        .where("split = 'test'")
        .selectExpr(*UNIT_KEYS, "n", f"{BASELINE} AS baseline", unpivot_expr)
    )
    extra_aggs = [F.expr("max(weight) AS weight"), F.expr("count(*) AS test_days")]
    rank_expr = "row_number() OVER (PARTITION BY level, unit ORDER BY model_rmse, model_mae, model)"
    metrics_df = baseline_comparison(
        unpivoted_df, [*UNIT_KEYS, "model"], DAILY_ERROR_PLACES, *extra_aggs
    )
    return metrics_df.withColumn("model_rank", F.expr(rank_expr))
