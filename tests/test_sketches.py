"""Check that approximate results stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_df, rows
from tests.comparison import run_reference_sql
from zonecast.operators import sketches
from zonecast.queries import geography, planning, reports


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("slots", [42, 30_000])
def test_approx_risk_index_is_within_one_point(spark, slots):
    values = np.random.default_rng(0).normal(size=slots).clip(min=0)
    records = [(str(i), 0, 0, value, value) for i, value in enumerate(values)]
    slots_df = make_df(
        spark,
        "zone_name string, dow int, band int, pred double, expected double",
        records,
    )
    pred, approx_index = np.array(
        rows(sketches.approx_risk_index(slots_df), "expected", "approx_index")
    ).T
    assert (np.diff(approx_index) >= 0).all()
    assert 0 <= approx_index[0]
    assert approx_index[-1] <= 100
    assert (
        approx_index >= 100 * np.searchsorted(pred, pred, "left") / (slots - 1) - 1
    ).all()
    assert (
        approx_index
        <= 100 * (np.searchsorted(pred, pred, "right") - 1) / (slots - 1) + 1
    ).all()


def test_approx_risk_index_covers_every_slot_in_sample_data(spark, data_dir):
    exact_pdf = run_reference_sql("risk_index", data_dir).to_pandas()
    joined_pdf = exact_pdf.merge(planning.approx_risk_index(spark, data_dir).toPandas())
    tie_groups = joined_pdf.groupby("expected")["risk_index"]
    assert len(joined_pdf) == len(exact_pdf)
    assert (
        joined_pdf["approx_index"]
        .between(tie_groups.transform("min") - 1, tie_groups.transform("max") + 1)
        .all()
    )


def test_approx_p95_cap_is_within_rank_tolerance(spark, data_dir):
    scaled_pdf = run_reference_sql("scale_by_category", data_dir).to_pandas()
    scaled_pdf["value"] = scaled_pdf["expected_per_km2"].fillna(scaled_pdf["expected"])
    values_by_group = (
        scaled_pdf.groupby(["level", "category", "dow", "band"])["value"]
        .apply(sorted)
        .to_dict()
    )
    estimates = rows(planning.approx_p95_cap(spark, data_dir))
    assert len(estimates) == len(values_by_group)
    for *group_key, unit_count, cap in estimates:
        exact_rank, tolerance = 95 * unit_count // 100, math.ceil(1 + unit_count / 100)
        assert unit_count == len(values_by_group[tuple(group_key)])
        assert cap in [
            pytest.approx(value or 1)
            for value in values_by_group[tuple(group_key)][
                max(exact_rank - tolerance, 0) : exact_rank + tolerance + 1
            ]
        ]


def test_delay_quantiles_are_within_half_a_percent_in_rank(spark, data_dir):
    clean_pdf = (
        run_reference_sql("clean_reports", data_dir)
        .to_pandas()
        .query("origin == 'original'")
    )
    received_at_local = (
        clean_pdf["received_at"]
        .dt.tz_localize("UTC")
        .dt.tz_convert("America/Argentina/Buenos_Aires")
    )
    elapsed = received_at_local.dt.tz_localize(None) - pd.to_datetime(
        clean_pdf["event_date"]
    )
    delay_hours = elapsed.dt.total_seconds() / 3600 - clean_pdf["event_hour"]
    estimates = rows(reports.approx_reporting_delay(spark, data_dir))
    assert len(estimates) == clean_pdf["zone_name"].nunique() + 1
    for level, unit, count, *quantiles in estimates:
        delays = np.sort(
            delay_hours
            if level == "city"
            else delay_hours[clean_pdf["zone_name"] == unit]
        )
        assert count == len(delays)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank, max_rank = np.clip(
                [
                    math.floor((probability - 0.005) * count),
                    math.ceil((probability + 0.005) * count),
                ],
                1,
                count,
            )
            assert (
                delays[min_rank - 1] - 1e-6 <= estimate <= delays[max_rank - 1] + 1e-6
            )


def test_distinct_locations_are_within_five_percent(spark, data_dir):
    located_pdf = (
        run_reference_sql("clean_incidents", data_dir)
        .to_pandas()
        .query("abs(lat) <= 90 and abs(lon) <= 180")
    )
    groups = {("city", "ALL"): located_pdf}
    groups |= {
        ("zone", name): group for name, group in located_pdf.groupby("zone_name")
    }
    groups |= {
        ("district", str(int(district))): group
        for district, group in located_pdf.groupby("district")
    }
    estimates = rows(geography.approx_distinct_locations(spark, data_dir))
    assert len(estimates) == len(groups)
    for level, unit, located_rows, estimate in estimates:
        assert located_rows == len(groups[level, unit])
        assert estimate == pytest.approx(
            len(groups[level, unit].drop_duplicates(["lat", "lon"])), rel=0.05
        )


def test_distinct_estimate_is_unaffected_by_duplicates_and_repartitioning(spark):
    locations_df = spark.range(200_000).selectExpr(
        "'A' AS zone_name", "int(id % 2) AS district", "id / 1e4 AS lat", "1D AS lon"
    )
    expected_df, actual_df = (
        sketches.approx_distinct_locations(df)
        for df in (locations_df, locations_df.union(locations_df).repartition(5))
    )
    assert rows(expected_df, "unit", "approx_locations") == rows(
        actual_df, "unit", "approx_locations"
    )
