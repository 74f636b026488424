"""Daily models: a Poisson point forecast and two quantile bounds for every series.

A series has one row per day regardless of its incident count, so the workload scales with the number
of series, not their volume. Series of similar volume are grouped into small *pools* that share models,
which lets a low-volume zone learn from similar zones; a series far busier than the rest gets its own pool.
All models are trained by ``boosting`` and stay on the cluster as DataFrame rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from zonecast.functions.units import UNIT_KEYS
from zonecast.models.boosting import BLOCK_ROWS, fit_trees
from zonecast.models.losses import Loss, PoissonLoss, QuantileLoss
from zonecast.models.tree_table import TreeModel
from zonecast.models.trees import NoTrainingRows, TreeSettings
from zonecast.operators.features import (
    CALENDAR_FEATURES,
    CALIBRATION_DAYS,
    DAILY_LAGS,
    DAILY_MEANS,
    HISTORY_FEATURES,
    TEST_DAYS,
    WARMUP_DAYS,
)
from zonecast.operators.ranking import with_group_position
from zonecast.sources.workspace import (
    broadcast_if_small,
    distribute_groups_round_robin,
    ship_package,
)

DAILY_SETTINGS = TreeSettings(
    trees=400, learning_rate=0.05, max_leaves=31, min_leaf_rows=20, smoothing=100
)
SERIES_PER_POOL = 32


@dataclass(frozen=True)
class Target:
    """A model's output column, training splits and loss."""

    output: str
    splits: tuple[str, ...]
    loss: Loss = PoissonLoss()


POINT_TARGET = Target("pred", ("train", "calibration"))
# The bound models hold out the calibration split, because it is used to estimate their offset.
BOUND_TARGETS = (
    Target("raw_lo", ("train",), QuantileLoss(0.1)),
    Target("raw_hi", ("train",), QuantileLoss(0.9)),
)


@dataclass(frozen=True)
class DailyModels:
    """``pools`` maps each series to its ``pool``; ``fitted`` holds the trees per pool and ``output``."""

    pools: DataFrame
    fitted: DataFrame
    pool_count: int
    inputs: list[str]
    outputs: list[str]

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add a one-day-ahead prediction column for each output, using observed lags."""
        input_cols = self.inputs

        def predict_one_day_ahead(
            pdf: pd.DataFrame, models: dict[str, TreeModel]
        ) -> pd.DataFrame:
            feature_matrix = pdf[input_cols].to_numpy(float)
            return pdf.assign(
                **{
                    output: model.predict(feature_matrix)
                    for output, model in models.items()
                }
            )

        return self._apply(
            features_df, features_df.columns, "event_date", predict_one_day_ahead
        )

    def forecast(self, future_df: DataFrame) -> DataFrame:
        """Recursively forecast each output for ``future_days`` rows that include calendar features.

        The point prediction feeds the lags of later days. The bounds use the same lags and are never
        fed back.
        """
        input_cols = self.inputs

        def forecast_recursively(
            pdf: pd.DataFrame, models: dict[str, TreeModel]
        ) -> pd.DataFrame:
            steps = [
                step
                for _, step in pdf.sort_values([*UNIT_KEYS, "origin"]).groupby(
                    "horizon"
                )
            ]
            history = np.stack(steps[0]["history"])
            results = []
            for step in steps:
                lags = {f"lag_{lag}": history[:, -lag] for lag in DAILY_LAGS}
                rolling_means = {
                    f"roll_{window}": history[:, -window:].mean(axis=1)
                    for window in DAILY_MEANS
                }
                feature_matrix = step.assign(**lags, **rolling_means)[
                    input_cols
                ].to_numpy(float)
                predictions = {
                    output: model.predict(feature_matrix)
                    for output, model in models.items()
                }
                history = np.column_stack([history, predictions[POINT_TARGET.output]])
                results.append(step.drop(columns="history").assign(**predictions))
            return pd.concat(results)

        return self._apply(
            future_df, future_df.drop("history").columns, "origin", forecast_recursively
        )

    def _apply(
        self,
        df: DataFrame,
        passthrough_cols: list[str],
        date_col: str,
        score_fn: Callable,
    ) -> DataFrame:
        """Cogroup rows with their pool's models and score them.

        With fewer pools than cores, each pool is salted by series and ``date_col`` and its models are replicated.
        """
        ship_package(df.sparkSession)
        schema = StructType(
            [df.schema[name] for name in passthrough_cols]
            + [StructField(name, DoubleType()) for name in self.outputs]
        )
        arrow_schema = to_arrow_schema(schema)
        input_cols = self.inputs
        output_cols = self.outputs

        def score_pool(rows: pa.Table, trees: pa.Table) -> pa.Table:
            if not len(rows):
                return arrow_schema.empty_table()
            models = {
                name: TreeModel(trees.filter(pc.field("output") == name), input_cols)
                for name in output_cols
            }
            return pa.Table.from_pandas(
                score_fn(rows.to_pandas(), models), arrow_schema, preserve_index=False
            )

        num_salts = math.ceil(
            df.sparkSession.sparkContext.defaultParallelism / self.pool_count
        )
        salted_key = F.expr(
            f"pool * {num_salts} + pmod(hash(level, unit, {date_col}), {num_salts})"
        )
        all_salted_keys = F.expr(
            f"explode(sequence(pool * {num_salts}, (pool + 1) * {num_salts} - 1))"
        )
        grouped_rows = distribute_groups_round_robin(
            df.join(self.pools, UNIT_KEYS).withColumn("share", salted_key),
            "share",
            num_salts * self.pool_count,
        )
        grouped_trees = distribute_groups_round_robin(
            self.fitted.withColumn("share", all_salted_keys),
            "share",
            num_salts * self.pool_count,
        )
        return grouped_rows.cogroup(grouped_trees).applyInArrow(score_pool, schema)


def fit_daily_models(
    features_df: DataFrame,
    targets: Sequence[Target] = (POINT_TARGET, *BOUND_TARGETS),
    settings: TreeSettings = DAILY_SETTINGS,
    excluded_features: Sequence[str] = (),
    series_per_pool: int = SERIES_PER_POOL,
    block_rows: int = BLOCK_ROWS,
) -> DailyModels:
    """Fit the targets for every series in a daily feature table, omitting any ``excluded_features``."""
    input_cols = [
        name
        for name in CALENDAR_FEATURES + HISTORY_FEATURES
        if name not in excluded_features
    ]
    pools_df, pool_count = _assign_pools(features_df, targets, series_per_pool)
    model_ids = (
        F.when(
            F.col("split").isin(*target.splits), F.col("pool") * len(targets) + index
        )
        for index, target in enumerate(targets)
    )
    train_df = features_df.join(pools_df, UNIT_KEYS).withColumn(
        "model", F.explode(F.array_compact(F.array(*model_ids)))
    )
    output_cols = [target.output for target in targets]
    losses = [target.loss for target in targets]
    trees_df = fit_trees(
        train_df, "n", input_cols, ["dow"], losses, settings, block_rows
    )
    fitted_df = trees_df.select(
        F.expr(f"int(model DIV {len(targets)}) AS pool"),
        F.get(F.lit(output_cols), F.col("model") % len(targets)).alias("output"),
        *trees_df.drop("model").columns,
    )
    return DailyModels(pools_df, fitted_df, pool_count, input_cols, output_cols)


def _assign_pools(
    features_df: DataFrame, targets: Sequence[Target], max_pool_size: int
) -> tuple[DataFrame, int]:
    """Form balanced pools of at most ``max_pool_size`` series whose training means are within a factor of four.

    Series averaging fewer than four incidents a day share one size class. Trees cannot extrapolate, so a low-volume
    zone that becomes active or inactive needs other series at its new level. There are at most 32 size classes.
    """
    common_splits = set.intersection(*(set(target.splits) for target in targets))
    volumes_df = (
        features_df.where(F.col("split").isin(common_splits))
        .groupBy(*UNIT_KEYS)
        .agg(F.expr("avg(n) AS volume"))
        .withColumn("size_class", F.expr("floor(log(4, greatest(volume, 1)))"))
    )
    class_counts = volumes_df.groupBy("size_class").count().collect()
    if not class_counts:
        raise NoTrainingRows(
            f"A daily model has no training rows: the point model needs more than {WARMUP_DAYS + TEST_DAYS}"
            f" days of incidents, and the bounds {CALIBRATION_DAYS} more."
        )
    if any(num_series > max_pool_size for _, num_series in class_counts):
        volumes_df = with_group_position(
            volumes_df, ["size_class"], ["volume", *UNIT_KEYS]
        )
    cases, pool_count = [], 0
    for size_class, num_series in sorted(class_counts):
        pools_in_class = math.ceil(num_series / max_pool_size)
        index_expr = (
            f"position * {pools_in_class} DIV population" if pools_in_class > 1 else "0"
        )
        cases.append(f"WHEN {size_class} THEN {pool_count} + {index_expr}")
        pool_count += pools_in_class
    pool_expr = f"int(CASE size_class {' '.join(cases)} END) AS pool"
    return broadcast_if_small(volumes_df.selectExpr(*UNIT_KEYS, pool_expr)), pool_count
