"""Tests for change alerts and weekly anomaly detection."""

import numpy as np

from tests.builders import day, make_df, rows, make_date_span, nth_week_start
from zonecast.models.anomalies import score_zone_week_anomalies
from zonecast.operators import alerts
from zonecast.operators.span import DateSpan

SIXTEEN_WEEKS = make_date_span(16 * 7)
ZONE_WEEKS_SCHEMA = "zone_name string, week_start date, n bigint"


def totals(spark, **zones):
    """Build weekly counts from each zone's (12-week reference, 4-week recent) totals, skipping None."""
    records = [
        (zone, nth_week_start(week), n)
        for zone, pair in zones.items()
        for week, n in zip((0, 15), pair)
    ]
    return make_df(
        spark, ZONE_WEEKS_SCHEMA, [row for row in records if row[2] is not None]
    )


def test_thresholds_apply_to_rounded_score(spark):
    counts = totals(
        spark,
        UP=(300, 120),
        CALM=(300, 81),
        EDGE=(1203, 441),
        SMALL=(57, 90),
        DOWN=(60, 11),
    )
    scores = alerts.poisson_change_scores(counts, SIXTEEN_WEEKS)
    assert rows(scores, "zone_name", "expected", "change_pct", "z") == [
        ("CALM", 100, -19, -1.9),
        ("DOWN", 20, -45, -2.01),
        ("EDGE", 401, 10, 2),
        ("UP", 100, 20, 2),
    ]
    assert rows(alerts.top_alerts(scores), "direction", "alert_rank", "zone_name") == [
        ("falling", 1, "DOWN"),
        ("rising", 1, "EDGE"),
        ("rising", 2, "UP"),
    ]


def test_custom_rules_override_windows_and_thresholds(spark):
    rules = alerts.AlertRules(
        recent_weeks=1, reference_weeks=2, min_expected=4, z_threshold=3
    )
    counts = make_df(
        spark,
        ZONE_WEEKS_SCHEMA,
        [("A", nth_week_start(week), n) for week, n in enumerate([99, 3, 5, 9])],
    )
    scores = alerts.poisson_change_scores(counts, make_date_span(28), rules)
    assert rows(scores) == [("A", 9, 4, 125, 2.5, [3, 5, 9])]
    assert rows(alerts.top_alerts(scores, rules)) == []


def test_missing_recent_rows_differ_from_zero_total(spark):
    counts = totals(spark, SILENT=(300, None), ZERO=(300, 0))
    assert rows(
        alerts.poisson_change_scores(counts, SIXTEEN_WEEKS), "zone_name", "z"
    ) == [("ZERO", -10)]
    assert rows(alerts.find_silent_zones(counts, SIXTEEN_WEEKS)) == [
        ("SILENT", nth_week_start(0), 100, -10)
    ]
    assert (
        alerts.poisson_change_scores(counts, SIXTEEN_WEEKS, include_silent=True).count()
        == 2
    )


def test_windows_skip_empty_and_incomplete_weeks(spark):
    span = DateSpan(
        day(0), day(70), tuple(nth_week_start(week) for week in (0, 1, 2, 5, 9, 10))
    )
    assert rows(alerts.alert_windows(spark, span)) == [
        ("recent", nth_week_start(1), nth_week_start(9), 4),
        ("reference", nth_week_start(0), nth_week_start(0), 1),
    ]
    counts = make_df(
        spark,
        ZONE_WEEKS_SCHEMA,
        [
            ("A", nth_week_start(1), 4),
            ("A", nth_week_start(9), 2),
            ("A", nth_week_start(10), 50),
        ],
    )
    assert rows(alerts.zone_week_series(counts, span)) == [
        ("A", [0, 4, 0, 0, 2], [0, 1, 0, 0, 0.5])
    ]


def test_backtest_counts_sustained_increase_as_hit(spark):
    counts = make_df(
        spark,
        ZONE_WEEKS_SCHEMA,
        [("A", nth_week_start(week), 25 if week < 12 else 50) for week in range(20)],
    )
    replayed_scores = alerts.replay_scores(counts, make_date_span(20 * 7))
    assert rows(alerts.alert_backtest(replayed_scores)) == [
        ("falling", 1, 0, 0, 0, None, None),
        ("rising", 1, 1, 1, 1, 1, 1),
    ]
    assert rows(alerts.alert_history(replayed_scores), "as_of_week", "z")[0] == (
        nth_week_start(15),
        10,
    )


def test_injected_anomalies_are_detected_and_explained(spark):
    num_weeks = 60
    categories = ["Robo", "Hurto", None]
    rates = np.ones((6, num_weeks, 3, 6)) * np.array([6.0, 3.0, 1.0])[:, None]
    rates[:, 10] *= 0.5
    rates[0, 20] *= 2.2
    rates[1, 30] = rates[1, 30, ::-1]
    rates[2, 40] *= [4, 0.4, 0.4, 0.4, 0.4, 0.4]
    rates[3, 50] = 0
    counts = np.random.default_rng(3).poisson(rates)
    records = [
        (f"Z{z}", nth_week_start(w), int(counts[z, w, c, b]), categories[c], int(b))
        for z, w, c, b in np.argwhere(counts)
    ]
    records += [
        ("TYPO", nth_week_start(5), 1, "Robo", 0),
        ("NEGATIVE", nth_week_start(6), -2, "Robo", 0),
    ]
    counts_df = make_df(
        spark, f"{ZONE_WEEKS_SCHEMA}, category string, band int", records
    )

    scores = score_zone_week_anomalies(
        counts_df, make_date_span(num_weeks * 7)
    ).toPandas()
    assert len(scores) == 8 * num_weeks
    assert np.isfinite(scores["anomaly_score"]).all()
    anomalies = scores[scores["is_anomaly"]].sort_values("zone_name")
    assert anomalies[["zone_name", "week_start", "main_signal"]].values.tolist() == [
        ["Z0", nth_week_start(20), "volume"],
        ["Z1", nth_week_start(30), "category_mix"],
        ["Z2", nth_week_start(40), "time_of_day"],
        ["Z3", nth_week_start(50), "volume"],
    ]
    assert anomalies["alerted"].tolist() == [True, False, False, True]
