"""Feature engineering. No feature leaks data from the current period, future periods or other series."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import cyclic_month, date_literal
from zonecast.functions.units import SLOT_KEYS, UNIT_KEYS
from zonecast.operators.ranking import with_position
from zonecast.operators.series import densify_slots
from zonecast.operators.span import WEEK, DateSpan
from zonecast.sources.workspace import broadcast_if_small

WARMUP_WEEKS = 8
TEST_WEEKS = 26
WARMUP_DAYS = 28
TEST_DAYS = 90
CALIBRATION_DAYS = 90

DAILY_LAGS = (1, 7, 14)
DAILY_MEANS = (7, 28)

SLOT_FEATURES = [
    "zone_code",
    "trend",
    "month_sin",
    "month_cos",
    "lag_1",
    "roll_4",
    "roll_8",
    "zone_roll_4",
]
CALENDAR_FEATURES = [
    "dow",
    "month_sin",
    "month_cos",
    "trend",
    "is_holiday",
    "is_holiday_eve",
]
HISTORY_FEATURES = [f"lag_{days}" for days in DAILY_LAGS] + [
    f"roll_{days}" for days in DAILY_MEANS
]


def encode_zones(table: DataFrame) -> DataFrame:
    """Assign each distinct zone a zero-based ``zone_code``, ordered by name."""
    zones = with_position(table.select("zone_name").distinct(), ["zone_name"])
    return zones.selectExpr("zone_name", "int(position) AS zone_code")


def trend_index(date_col: str, start_date: date | None, step_days: int = 1) -> Column:
    """Return the number of whole periods from ``start_date`` to ``date_col``."""
    return F.expr(
        f"int(datediff({date_col}, {date_literal(start_date)}) DIV {step_days})"
    )


def temporal_split(
    table: DataFrame,
    periods: int,
    warmup_size: int,
    test_size: int,
    calibration_size: int = 0,
) -> DataFrame:
    """Assign each row a ``split`` by ``trend``, dropping warm-up rows that are only needed for lags.

    The last periods are 'test', those before them 'calibration', and the rest 'train'.
    """
    split_expr = (
        f"CASE WHEN trend >= {periods - test_size} THEN 'test'"
        f" WHEN trend >= {periods - test_size - calibration_size} THEN 'calibration' ELSE 'train' END"
    )
    return table.filter(f"trend >= {warmup_size}").withColumn(
        "split", F.expr(split_expr)
    )


def _lag_count(keys: list[str], periods: int) -> Column:
    return F.expr(
        f"double(lag(n, {periods}) OVER (PARTITION BY {', '.join(keys)} ORDER BY trend))"
    )


def _trailing_mean(keys: list[str], periods: int) -> Column:
    """Return the mean total per period over the previous ``periods``, or null until the window is full."""
    frame = f"RANGE BETWEEN {periods} PRECEDING AND 1 PRECEDING"
    rolling_sum = f"sum(n) OVER (PARTITION BY {', '.join(keys)} ORDER BY trend {frame})"
    return F.expr(f"CASE WHEN trend >= {periods} THEN {rolling_sum} / {periods} END")


def _add_slot_features(
    panel: DataFrame, zone_codes: DataFrame, span: DateSpan
) -> DataFrame:
    return (
        panel.withColumn("trend", trend_index("week_start", span.first_week, 7))
        .withColumn("zone_roll_4", _trailing_mean(["zone_name"], 4))
        .withColumns(
            {
                "lag_1": _lag_count(SLOT_KEYS, 1),
                "roll_4": _trailing_mean(SLOT_KEYS, 4),
                "roll_8": _trailing_mean(SLOT_KEYS, 8),
            }
        )
        .join(broadcast_if_small(zone_codes), "zone_name")
        .withColumns(cyclic_month("week_start"))
    )


def split_weeks(
    panel: DataFrame, span: DateSpan, test_weeks: int = TEST_WEEKS
) -> DataFrame:
    """Split a weekly panel into 'train' and 'test' weeks, dropping the warm-up weeks."""
    with_trend = panel.withColumn(
        "trend", trend_index("week_start", span.first_week, 7)
    )
    return temporal_split(with_trend, span.weeks, WARMUP_WEEKS, test_weeks)


def slot_features(
    slot_counts: DataFrame,
    zone_codes: DataFrame,
    span: DateSpan,
    test_weeks: int = TEST_WEEKS,
) -> DataFrame:
    """Build the slot model's feature table: calendar features, lags, and slot and zone rolling means."""
    panel = densify_slots(slot_counts, span.first_week, span.weeks)
    features = split_weeks(
        _add_slot_features(panel, zone_codes, span), span, test_weeks
    )
    return features.select("week_start", *SLOT_KEYS, "n", *SLOT_FEATURES, "split")


def next_week_features(
    slot_counts: DataFrame, zone_codes: DataFrame, span: DateSpan
) -> DataFrame:
    """Build features for every slot in the forecast week.

    Only the lookback window needed for the lags is densified. Placeholder rows in the forecast week
    retain zones that had no incidents in that window.
    """
    forecast_week = date_literal(span.forecast_week)
    lookback_start = span.forecast_week - WARMUP_WEEKS * WEEK if span.weeks else None
    placeholders = zone_codes.selectExpr(
        f"{forecast_week} AS week_start",
        "zone_name",
        "0 AS dow",
        "0 AS band",
        "0L AS n",
    )
    recent_counts = slot_counts.filter(
        f"week_start >= {date_literal(lookback_start)}"
    ).unionByName(placeholders)
    return (
        _add_slot_features(
            densify_slots(recent_counts, lookback_start, WARMUP_WEEKS + 1),
            zone_codes,
            span,
        )
        .filter(f"week_start = {forecast_week}")
        .select(*SLOT_KEYS, "week_start", *SLOT_FEATURES)
    )


def holiday_flags(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and ``is_holiday_eve`` as 0/1 flags. A date can have both set.

    The lookup has at most one row per calendar date, so it is safe to broadcast.
    """
    holidays_and_eves = holidays.selectExpr(
        "stack(2, holiday, 1, 0, date_sub(holiday, 1), 0, 1) AS (event_date, day_off, eve)"
    )
    lookup = holidays_and_eves.groupBy("event_date").agg(
        F.expr("max(day_off) AS is_holiday"), F.expr("max(eve) AS is_holiday_eve")
    )
    flagged = df.join(F.broadcast(lookup), "event_date", "left")
    return flagged.fillna(0, ["is_holiday", "is_holiday_eve"])


def calendar_features(df: DataFrame, holidays: DataFrame, span: DateSpan) -> DataFrame:
    """Add features that depend only on ``event_date`` and are therefore available for future dates."""
    return holiday_flags(df, holidays).withColumns(
        {
            "dow": F.expr("weekday(event_date)"),
            "trend": trend_index("event_date", span.first_date),
            **cyclic_month("event_date"),
        }
    )


def daily_lags(
    series: DataFrame,
    span: DateSpan,
    test_days: int = TEST_DAYS,
    calibration_days: int = CALIBRATION_DAYS,
) -> DataFrame:
    """Add lags, rolling means and ``split`` to gap-free series, dropping the warm-up days."""
    lags = {f"lag_{days}": _lag_count(UNIT_KEYS, days) for days in DAILY_LAGS}
    rolling_means = {
        f"roll_{days}": _trailing_mean(UNIT_KEYS, days) for days in DAILY_MEANS
    }
    with_trend = series.withColumn("trend", trend_index("event_date", span.first_date))
    lag_features = with_trend.withColumns(lags | rolling_means)
    return temporal_split(
        lag_features, span.days, WARMUP_DAYS, test_days, calibration_days
    )


def daily_features(series: DataFrame, holidays: DataFrame, span: DateSpan) -> DataFrame:
    """Build the daily models' feature table from gap-free series."""
    return calendar_features(daily_lags(series, span), holidays, span).select(
        *UNIT_KEYS, "event_date", "n", *CALENDAR_FEATURES, *HISTORY_FEATURES, "split"
    )


def holiday_effect(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each series' mean count on holidays and holiday eves with ordinary days, matched by weekday."""
    day_type_expr = (
        "CASE WHEN is_holiday = 1 THEN 'holiday' WHEN is_holiday_eve = 1 THEN 'eve'"
        " ELSE 'ordinary' END AS day_type"
    )
    weekday_window = "OVER (PARTITION BY level, unit, dow)"
    return (
        holiday_flags(series, holidays)
        .groupBy(
            *UNIT_KEYS, F.expr("weekday(event_date) AS dow"), F.expr(day_type_expr)
        )
        .agg(F.expr("count(*) AS days"), F.expr("sum(n) AS total"))
        .selectExpr(
            "*",
            f"max(if(day_type = 'ordinary', days, NULL)) {weekday_window} AS usual_days",
            f"max(if(day_type = 'ordinary', total, NULL)) {weekday_window} AS usual_total",
        )
        .groupBy(*UNIT_KEYS, "day_type")
        .agg(
            F.expr("sum(days) AS n_days"),
            F.expr("sum(total) / sum(days) AS mean_n"),
            F.expr(
                "sum(days * usual_total / usual_days)"
                " / sum(days) FILTER (WHERE usual_days IS NOT NULL) AS usual_n"
            ),
        )
        .selectExpr("*", "try_divide(mean_n, usual_n) + 0.0 AS ratio")
    )
