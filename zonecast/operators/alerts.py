"""Change alerts that compare each zone's recent counts with the expected count from a reference period.

Only *observed* weeks are used. A week with no reports citywide is treated as an outage and skipped,
so it does not trigger a falling alert in every zone. ``counts`` is any DataFrame with ``zone_name``,
``week_start`` and ``n``, at that grain or finer.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.calendar import date_literal
from zonecast.functions.rounding import rounded_ratio
from zonecast.operators.ranking import top_n_per_group, with_group_position
from zonecast.operators.series import fill_gaps
from zonecast.operators.span import DateSpan

SCORE_COLUMNS = ["observed", "expected", "change_pct", "z"]


@dataclass(frozen=True)
class AlertRules:
    """Comparison periods and thresholds for change alerts.

    The expected count is the reference total scaled to the length of the recent period. Rows with
    an expected count below ``min_expected`` are not scored, since the score would be mostly noise.
    """

    recent_weeks: int = 4
    reference_weeks: int = 12
    min_expected: int = 20
    z_threshold: float = 2

    def __post_init__(self):
        if (
            min(
                self.recent_weeks,
                self.reference_weeks,
                self.min_expected,
                self.z_threshold,
            )
            <= 0
        ):
            raise ValueError("all alert rules must be positive")

    @property
    def weeks(self) -> int:
        """Total number of weeks in the reference and recent periods."""
        return self.recent_weeks + self.reference_weeks

    def compared_weeks(self, span: DateSpan) -> tuple[date, ...]:
        """Return the week start dates (Mondays) of both periods, oldest first."""
        return span.observed_weeks[-self.weeks :]

    def score(self, totals: DataFrame) -> DataFrame:
        """Drop rows below ``min_expected`` and add ``expected``, ``change_pct`` and ``z``."""
        meets_min_expected = (
            f"{self._expectation} >= {self.min_expected * self.reference_weeks}"
        )
        change_pct = rounded_ratio(
            f"100 * {self._excess('observed')}", self._expectation, 1
        )
        expected = rounded_ratio(self._expectation, str(self.reference_weeks), 1)
        return totals.filter(meets_min_expected).withColumns(
            {"expected": expected, "change_pct": change_pct, "z": self.z("observed")}
        )

    def z(self, total_col: str) -> Column:
        """Return the Poisson z-score, ``(total - expected) / sqrt(expected)``."""
        scaled_stddev = f"sqrt({self._expectation} * {self.reference_weeks})"
        return rounded_ratio(self._excess(total_col), scaled_stddev, 2)

    def direction(self, z_col: str = "z") -> Column:
        """Classify the rounded z-score as 'rising', 'falling' or 'steady'."""
        return F.expr(
            f"CASE WHEN {z_col} >= {self.z_threshold} THEN 'rising'"
            f" WHEN {z_col} <= -{self.z_threshold} THEN 'falling' ELSE 'steady' END"
        )

    # Both expressions are scaled by the number of reference weeks so they remain exact integers.
    @property
    def _expectation(self) -> str:
        return f"reference_total * {self.recent_weeks}"

    def _excess(self, total_col: str) -> str:
        return f"({total_col} * {self.reference_weeks} - {self._expectation})"


DEFAULT_RULES = AlertRules()
TOP_ALERTS = 6


def week_steps(spark: SparkSession, weeks: Sequence[date]) -> DataFrame:
    """Map each week to a zero-based ``step``. With one row per week, the result is safe to broadcast."""
    columns = [pa.array(weeks, pa.date32()), pa.array(range(len(weeks)), pa.int32())]
    return spark.createDataFrame(pa.table(columns, ["week_start", "step"]))


def alert_windows(
    spark: SparkSession, span: DateSpan, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first and last Monday and the week count of the 'recent' and 'reference' periods."""
    weeks = rules.compared_weeks(span)
    period_expr = f"if(step >= {len(weeks) - rules.recent_weeks}, 'recent', 'reference') AS period"
    return (
        week_steps(spark, weeks)
        .groupBy(F.expr(period_expr))
        .agg(
            F.expr("min(week_start) AS first_week"),
            F.expr("max(week_start) AS last_week"),
            F.expr("int(count(*)) AS weeks"),
        )
    )


def _compare_periods(
    counts: DataFrame,
    span: DateSpan,
    rules: AlertRules,
    keys: Sequence[str] = ("zone_name",),
) -> DataFrame:
    """Aggregate the weekly series and both period totals for each key present in the compared weeks."""
    week_literals = [
        date_literal(week) for week in rules.compared_weeks(span) or [None]
    ]
    is_recent = f"week_start >= {week_literals[-rules.recent_weeks :][0]}"
    weekly_sums = ", ".join(
        f"sum(if(week_start = {week}, n, 0))" for week in week_literals
    )
    return (
        counts.filter(f"week_start BETWEEN {week_literals[0]} AND {week_literals[-1]}")
        .groupBy(*keys)
        .agg(
            F.expr(f"array({weekly_sums}) AS series"),
            F.expr(f"sum(if({is_recent}, n, 0)) AS observed"),
            F.expr(f"sum(if({is_recent}, 0, n)) AS reference_total"),
            F.expr(f"bool_or({is_recent}) AS reporting"),
            F.expr("max(week_start) AS last_week"),
        )
    )


def zone_week_series(
    counts: DataFrame, span: DateSpan, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return zone counts for the compared weeks, oldest first, with a min-max scaled ``shape`` for sparklines."""
    value_range = "greatest(array_max(series) - array_min(series), 1)"
    shape_expr = (
        f"transform(series, n -> (n - array_min(series)) / {value_range}) AS shape"
    )
    return _compare_periods(counts, span, rules).selectExpr(
        "zone_name", "series", shape_expr
    )


def poisson_change_scores(
    counts: DataFrame,
    span: DateSpan,
    rules: AlertRules = DEFAULT_RULES,
    include_silent: bool = False,
) -> DataFrame:
    """Score zones that meet ``min_expected``, skipping those with no recent rows unless ``include_silent``."""
    totals = _compare_periods(counts, span, rules)
    scored = rules.score(totals if include_silent else totals.filter("reporting"))
    return scored.select("zone_name", *SCORE_COLUMNS, "series")


def find_silent_zones(
    counts: DataFrame, span: DateSpan, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return zones that meet ``min_expected`` but have no rows in the recent period."""
    silent_zones = _compare_periods(counts, span, rules).filter("NOT reporting")
    return rules.score(silent_zones).select("zone_name", "last_week", "expected", "z")


def _filter_alerts(scores: DataFrame, rules: AlertRules) -> DataFrame:
    return scores.withColumn("direction", rules.direction()).filter(
        "direction != 'steady'"
    )


def _severity_order() -> list[Column]:
    return [F.expr("-abs(z)"), F.asc("zone_name")]


def top_alerts(
    scores: DataFrame, rules: AlertRules = DEFAULT_RULES, count: int = TOP_ALERTS
) -> DataFrame:
    """Return up to ``count`` alerts per direction, ranked by absolute z-score."""
    alerts = _filter_alerts(scores, rules)
    ranked = top_n_per_group(
        alerts, ["direction"], _severity_order(), count, "alert_rank"
    )
    return ranked.select("direction", "alert_rank", *scores.columns)


def category_change_alerts(
    counts: DataFrame, span: DateSpan, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Score each zone and category to show which incident category drives a change."""
    keys = ["zone_name", "category"]
    totals = _compare_periods(
        counts.filter("category IS NOT NULL"), span, rules, keys
    ).filter("reporting")
    return rules.score(totals).select(
        *keys, *SCORE_COLUMNS, rules.direction().alias("direction")
    )


def replay_scores(
    zone_weeks: DataFrame, span: DateSpan, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Compute scores as of each historical week. The input must have one row per zone and week.

    ``later_z`` scores the period after ``as_of_week`` against the same expected count. It is null
    until that period has been fully observed.
    """
    num_weeks = len(span.observed_weeks)
    recent_weeks = rules.recent_weeks
    week_index = F.broadcast(week_steps(zone_weeks.sparkSession, span.observed_weeks))

    def build_window(frame: str) -> str:
        return f"OVER (PARTITION BY zone_name ORDER BY step ROWS BETWEEN {frame})"

    reference_window = build_window(
        f"{rules.weeks - 1} PRECEDING AND {recent_weeks} PRECEDING"
    )
    recent_window = build_window(f"{recent_weeks - 1} PRECEDING AND CURRENT ROW")
    following_window = build_window(f"1 FOLLOWING AND {recent_weeks} FOLLOWING")
    dense_counts = fill_gaps(
        zone_weeks.join(week_index, "week_start"), ["zone_name"], "step", num_weeks
    )
    totals = dense_counts.selectExpr(
        "zone_name",
        "step",
        f"sum(n) {reference_window} AS reference_total",
        f"sum(n) {recent_window} AS observed",
        f"bool_or(reported) {recent_window} AS reporting",
        f"CASE WHEN step < {num_weeks - recent_weeks} THEN sum(n) {following_window} END AS later_total",
    )
    return (
        rules.score(totals.filter(f"reporting AND step >= {rules.weeks - 1}"))
        .withColumn("later_z", rules.z("later_total"))
        .join(week_index, "step")
        .selectExpr("week_start AS as_of_week", "zone_name", *SCORE_COLUMNS, "later_z")
    )


def alert_history(
    replayed_scores: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return all historical alerts, ranked within each week and direction with no top-N limit."""
    alerts = _filter_alerts(replayed_scores.drop("later_z"), rules)
    ranked = with_group_position(alerts, ["as_of_week", "direction"], _severity_order())
    return ranked.selectExpr(
        "as_of_week",
        "zone_name",
        "direction",
        "int(position + 1) AS alert_rank",
        *SCORE_COLUMNS,
    )


def alert_backtest(
    replayed_scores: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision and recall of historical alerts, using the following period as ground truth."""
    cases = replayed_scores.filter("later_z IS NOT NULL").select(
        rules.direction("z").alias("said"), rules.direction("later_z").alias("happened")
    )
    outcome_structs = ", ".join(
        f"struct('{direction}' AS direction, count(*) AS cases, count_if(said = '{direction}') AS alerts,"
        f" count_if(happened = '{direction}') AS changes,"
        f" count_if(said = '{direction}' AND happened = '{direction}') AS hits)"
        for direction in ("rising", "falling")
    )
    return (
        cases.selectExpr(f"array({outcome_structs}) AS outcomes")
        .selectExpr("inline(outcomes)")
        .selectExpr(
            "*",
            "try_divide(hits, alerts) AS alert_precision",
            "try_divide(hits, changes) AS alert_recall",
        )
    )
