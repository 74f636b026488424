"""Tests for profiles, the risk index, map views and spreadsheet exports."""

import re
from datetime import date

import pytest

from tests.builders import MONDAY, make_df, incidents, make_report, rows
from tests.plans import get_physical_plan
from zonecast.operators import profiles, risk, views
from zonecast.operators.span import DateSpan
from zonecast.sources import spreadsheets

ZONE_SLOTS_SCHEMA = (
    "zone_name string, dow int, band int, week_start date, pred double, expected double"
)
UNIT_SLOTS_SCHEMA = "level string, unit string, dow int, band int, expected double, risk_index double, area_km2 double"
SHARES_SCHEMA = (
    "level string, unit string, category string, share double, total_12m bigint"
)


def tallies(spark, records):
    incidents_df = incidents(spark, records)
    return profiles.aggregate_recent_incidents(incidents_df, DateSpan.of(incidents_df))


def test_profile_window_spans_366_days(spark):
    event_dates = [date(2025, 12, 31), date(2024, 12, 31), date(2024, 12, 30)]
    recent_counts = tallies(
        spark, [make_report(fecha=event_date) for event_date in event_dates]
    )
    assert rows(profiles.zone_profile(recent_counts), "total_12m") == [(2,)]


def test_total_includes_null_categories_and_district_mode_is_unweighted(spark):
    records = [
        make_report(tipo="Robo", cantidad=3, uso_arma="SI", comuna=7, franja=23),
        make_report(uso_arma="si", comuna=3),
        make_report(barrio="ZERO", tipo="Robo", cantidad=0),
    ]
    assert rows(profiles.zone_profile(tallies(spark, records))) == [
        ("A", 3, 4, [("Robo", 75)], [("Robo", 0.75)], 75, 0, [1, 0, 0, 0, 0, 3]),
        ("ZERO", None, 0, [("Robo", None)], [("Robo", None)], None, None, [0] * 6),
    ]


def test_tied_predictions_get_distinct_ranks(spark):
    slots_df = make_df(
        spark,
        ZONE_SLOTS_SCHEMA,
        [
            (zone, 0, 0, MONDAY, pred, pred)
            for zone, pred in zip("BAC", (0.5, 0.5, 2.0))
        ],
    )
    assert rows(risk.risk_index(slots_df), "zone_name", "risk_index", "risk_tier") == [
        ("A", 0, "low"),
        ("B", 50, "mid"),
        ("C", 100, "high"),
    ]


def test_risk_tier_thresholds_are_at_half_points(spark):
    slots_df = make_df(
        spark,
        ZONE_SLOTS_SCHEMA,
        [(str(i), 0, 0, MONDAY, float(i), 0.0) for i in range(1001)],
    )
    tier_minimums_df = risk.risk_index(slots_df).groupBy("risk_tier").min("risk_index")
    assert rows(tier_minimums_df) == [("high", 74.5), ("low", 0), ("mid", 39.5)]


def test_district_rollup_sums_exactly_and_sorts_null_district_last(spark):
    expected_by_zone = {"A": 0.1, "B": 0.2, "C": 0.3, "D": 0.3}
    slots_df = make_df(
        spark,
        ZONE_SLOTS_SCHEMA,
        [
            (zone, 0, 0, MONDAY, value, value)
            for zone, value in expected_by_zone.items()
        ],
    )
    zone_districts_df = make_df(
        spark, "zone_name string, district int", [("A", 2), ("B", 2), ("C", 10)]
    )
    rollup_df = risk.district_rollup(slots_df, zone_districts_df)
    assert rows(rollup_df, "risk_index", "district", "zone_count", "expected") == [
        (0, 2, 2, 0.3),
        (50, 10, 1, 0.3),
        (100, None, 1, 0.3),
    ]


def test_top_peaks_breaks_ties_by_earliest_slot_then_display_order(spark):
    records = [
        ("district", unit, *slot, 1.0, 0.0, None)
        for unit in ("None", "10", "9")
        for slot in ((2, 0), (1, 5))
    ]
    peaks_df = views.top_peaks(make_df(spark, UNIT_SLOTS_SCHEMA, records), count=2)
    assert rows(peaks_df, "peak_rank", "unit", "dow", "band") == [
        (1, "9", 1, 5),
        (2, "10", 1, 5),
    ]


def test_p95_cap_selects_by_rank_without_interpolation(spark):
    values_by_band = {0: range(1, 21), 1: range(1, 49), 2: [0, 0, 0]}
    records = [
        ("zone", str(i), 0, band, float(v), 0.0, None)
        for band in values_by_band
        for i, v in enumerate(values_by_band[band])
    ]
    density_df = views.with_density(
        make_df(spark, UNIT_SLOTS_SCHEMA, records).selectExpr(
            "*", "'Todos' AS category"
        )
    )
    assert rows(views.p95_cap(density_df), "band", "units", "cap_per_km2") == [
        (0, 20, 20),
        (1, 48, 46),
        (2, 3, 1),
    ]


@pytest.mark.parametrize(
    "per_km2, cap, shades", [(True, 4, [1, 0.5, 0]), (False, 16, [0.25, 1, 0])]
)
def test_capped_intensity_avoids_level_as_sole_join_key(spark, per_km2, cap, shades):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    slots_df = make_df(
        session,
        UNIT_SLOTS_SCHEMA,
        [("zone", "A", 0, 0, 1.0, 0.0, 0.25), ("zone", "B", 0, 0, 16.0, 0.0, 16.0)],
    )
    density_df = views.with_density(slots_df.selectExpr("*", "'Todos' AS category"))
    map_units_df = make_df(
        session, "level string, unit string", [("zone", unit) for unit in "ABC"]
    )
    intensity_df = views.capped_intensity(density_df, map_units_df, per_km2)
    assert not re.search(r"Join \[level#\d+\]", get_physical_plan(intensity_df))
    assert rows(intensity_df, "unit", "cap", "intensity") == [
        (unit, cap, shade) for unit, shade in zip("ABC", shades)
    ]


def test_map_views_include_units_missing_from_forecast_or_map(spark):
    forecast = [("A", 0, 1.0, 0.25), ("A", 1, 4.0, 0.25), ("B", 0, 16.0, 16.0)]
    slots_df = make_df(
        spark,
        UNIT_SLOTS_SCHEMA,
        [("zone", unit, 0, band, n, 0.0, area) for unit, band, n, area in forecast],
    )
    shares_df = make_df(spark, SHARES_SCHEMA, [("zone", "A", "Robo", 0.5, 10)])
    map_units_df = make_df(
        spark, "level string, unit string", [("zone", "A"), ("district", "7")]
    )
    views_df = views.map_views(
        slots_df, shares_df, profiles.category_volume(shares_df), map_units_df
    ).filter("dow = 0 AND band = 0")
    columns = [
        "unit",
        "category",
        "density",
        "count_cap",
        "density_cap",
        "count_shade",
        "density_shade",
        "heat",
    ]
    assert rows(views_df, *columns, "has_forecast") == [
        ("7", "Robo", 0, 1, 1, 0, 0, None, False),
        ("7", "Todos", 0, 1, 1, 0, 0, None, False),
        ("A", "Robo", 2, 0.5, 2, 1, 1, 0.5, True),
        ("A", "Todos", 4, 16, 4, 0.25, 1, 0.5, True),
        ("B", "Robo", 0, 0.5, 2, None, None, 1, True),
        ("B", "Todos", 1, 16, 4, None, None, 1, True),
    ]


def test_backtest_assigns_tiers_per_week_for_baseline_and_model(spark):
    schema = "week_start date, zone_name string, dow int, band int, n bigint, baseline double, pred double"
    records = [
        (MONDAY, "A", 0, band, n, -float(band), float(n))
        for band, n in enumerate([7, 2, 1])
    ]
    records += [(date(2024, 1, 8), "A", 0, band, 0, 0.0, 0.0) for band in range(3)]
    tiers = rows(risk.risk_tier_backtest(make_df(spark, schema, records)))
    assert [row[1:] for row in tiers[:3]] == [
        ("high", 1, 1, 7, 0.1, 0.7),
        ("low", 1, 7, 1, 0.7, 0.1),
        ("mid", 1, 2, 2, 0.2, 0.2),
    ]
    assert [row[2:] for row in tiers[3:]] == [(1, 0, 0, None, None)] * 3


def test_all_categories_label_overrides_source_category_with_same_name(spark):
    slots_df = make_df(
        spark,
        UNIT_SLOTS_SCHEMA,
        [("zone", "A", 0, 0, 1.1, 0.0, 2.0), ("zone", "B", 0, 0, 3.0, 0.0, 0.0)],
    )
    shares_df = make_df(
        spark,
        SHARES_SCHEMA,
        [("zone", "A", "Robo", 0.1, 10), ("zone", "A", "Todos", 0.9, 10)],
    )
    scaled_df = views.scale_by_category(
        slots_df, shares_df, profiles.category_volume(shares_df)
    )
    assert rows(scaled_df, "unit", "category", "expected", "expected_per_km2") == [
        ("A", "Robo", 0.11, 0.055),
        ("A", "Todos", 1.1, 0.55),
        ("B", "Robo", 0, None),
        ("B", "Todos", 3, None),
    ]


@pytest.mark.parametrize("per_km2, shown", [(True, 0.25), (False, 0.5)])
def test_slot_snapshot_applies_view_parameters(spark, per_km2, shown):
    slots_df = make_df(
        spark,
        UNIT_SLOTS_SCHEMA,
        [("zone", "A", 1, 2, 2.0, 74.5, 2.0), ("zone", "B", 1, 2, 3.0, 0.0, None)],
    )
    shares_df = make_df(
        spark,
        SHARES_SCHEMA,
        [("zone", "A", "O'Robo", 0.25, 4), ("zone", "B", "O'Robo", 1.0, 4)],
    )
    map_units_df = make_df(
        spark, "level string, unit string", [("zone", "A"), ("zone", "PARK")]
    )
    snapshot_df = views.slot_snapshot(
        slots_df, shares_df, map_units_df, 1, 2, "O'Robo", per_km2
    )
    assert rows(snapshot_df.drop("level")) == [
        ("A", True, True, 0.5, shown, 75),
        ("B", True, False, 3, 3, 0),
        ("PARK", False, True, None, 0, None),
    ]


def test_csv_export_uses_bom_semicolons_and_crlf(spark, tmp_path):
    slots_df = make_df(
        spark,
        UNIT_SLOTS_SCHEMA,
        [("district", "3", 2, 5, 0.01, 39.5, 4.0), ("zone", "Ñ", 0, 0, 2.5, 0.4, 0.0)],
    )
    spreadsheets.write_slot_csv(slots_df, MONDAY, str(tmp_path))
    header = (
        chr(0xFEFF)
        + "zona;dia;franja;esperado_semanal;esperado_por_km2;indice_riesgo\r\n"
    )
    assert {
        file.parent.name: file.read_bytes().decode() for file in tmp_path.rglob("*.csv")
    } == {
        "export=district_2024-01-01": header
        + "Comuna 3;Miércoles;20-24;0.01;0.003;40\r\n",
        "export=zone_2024-01-01": header + "Ñ;Lunes;00-04;2.50;;0\r\n",
    }


def test_csv_export_round_trips_edge_case_labels_and_categories(spark, tmp_path):
    labels = ["", " edge ", "a;b", 'say "x"', "back\\slash", "#1", "two\nlines", "zona"]
    categories = ["Robo", "robo", "Robo ", "s/d", "..", "Daños " * 100]
    records = [
        ("zone", label, 0, 0, -0.004, 0.0, None, category)
        for label in labels
        for category in categories
    ]
    slots_df = make_df(spark, f"{UNIT_SLOTS_SCHEMA}, category string", records)
    spreadsheets.write_slot_csv(slots_df, MONDAY, str(tmp_path), by_category=True)
    assert len({file.parent.name.lower() for file in tmp_path.rglob("*.csv")}) == len(
        categories
    )
    reloaded_df = spreadsheets.read_slot_csv(spark, str(tmp_path), by_category=True)
    assert rows(
        reloaded_df, "zone_label", "category", "expected", "expected_per_km2"
    ) == sorted(
        (label, category, "0.00", None) for label in labels for category in categories
    )
