"""End-to-end tests for the jobs and the CLI on a small synthetic dataset."""

from datetime import date
from functools import partial

import pytest

from tests.builders import (
    DISTRICTS_GEOJSON,
    ZONES_GEOJSON,
    aliases,
    day,
    holidays,
    generate_dirty_reports,
    make_report_csv,
    reports,
    rows,
    write_input_tables,
)
from tests.comparison import run_reference_sql
from tests.plans import checking_every_step
from zonecast import cli
from zonecast.models.trees import TreeSettings
from zonecast.operators import features, series
from zonecast.operators.span import DateSpan
from zonecast.plans import prepare
from zonecast.queries import forecasts
from zonecast.sources import datasets
from zonecast.sources.store import Store
from zonecast.sources.tables import read_table

FAST_TREE_SETTINGS = TreeSettings(
    trees=20, learning_rate=0.07, max_leaves=4, min_leaf_rows=5
)
RUN_DATE = date(2026, 1, 5)


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("city"), generate_dirty_reports(4000, 300), []
    )


@pytest.fixture(scope="module")
def prepared(spark, city, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    assert cli.main(["prepare", "--data", city, "--output", output_dir]) == 0
    return prepare.prepare_tables(spark, city, output_dir)


@pytest.mark.parametrize(
    "job, scans",
    [
        (
            partial(
                forecasts.metrics_report,
                slot_settings=FAST_TREE_SETTINGS,
                daily_settings=FAST_TREE_SETTINGS,
            ),
            1,
        ),
    ],
)
def test_jobs_avoid_redundant_scans_of_raw_reports(
    spark, city, monkeypatch, job, scans
):
    original_span_of = DateSpan.of
    monkeypatch.setattr(
        DateSpan, "of", lambda df, *args: original_span_of(df.checkpoint(), *args)
    )
    with checking_every_step() as plans:
        job(spark, city)
    assert (
        sum(
            "FileScan" in line and "fecha#" in line
            for line in "\n".join(plans).splitlines()
        )
        == scans
    )


def write_input_files(root, num_days: int) -> list[str]:
    contents = {
        "reports": make_report_csv(generate_dirty_reports(1500, num_days)),
        "zones": ZONES_GEOJSON,
        "districts": DISTRICTS_GEOJSON,
    }
    for name, text in contents.items():
        (root / name).mkdir(exist_ok=True)
        (root / name / f"{name}_2024_{num_days}.txt").write_bytes(text.encode())
    return [str(root / name) for name in contents]


def test_prepare_files_builds_datasets_without_training(spark, tmp_path):
    input_options = dict(
        zip(("--reports", "--zones", "--districts"), write_input_files(tmp_path, 220))
    )
    assert (
        cli.main(
            [
                "prepare-files",
                *sum(input_options.items(), ()),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    summary = {
        row[0]: row[1:]
        for row in rows(
            prepare.summarize_prepared_datasets(Store(spark, f"{tmp_path}/out"))
        )
    }
    expected = run_reference_sql(
        "clean_incidents",
        write_input_tables(tmp_path, generate_dirty_reports(1500, 220), []),
    )
    total_qty = sum(expected["qty"].to_pylist())
    assert summary["clean_incidents"][:5] == (
        expected.num_rows,
        total_qty,
        day(0),
        day(219),
        1520,
    )
    assert summary["daily_totals"][1] == summary["zone_profile"][1] == total_qty
    assert (summary["zone_layer"][:2], summary["district_layer"][:2]) == (
        (4, 20),
        (2, 10),
    )
