"""Tests for boundary files, areas and map layers. The geometries and malformed files are synthetic."""

import json
from dataclasses import replace

import pytest

from tests.builders import (
    make_boundary_files_df,
    make_feature_collection,
    feature,
    incidents,
    make_report,
    rows,
    make_square_ring,
)
from zonecast.operators import boundaries
from zonecast.sources.datasets import ZONE_LAYER
from zonecast.sources.geojson import district_features, zone_features


def zones(spark, *contents):
    return zone_features(make_boundary_files_df(spark, *contents))


def test_name_property_is_inferred_from_first_feature(spark):
    content = make_feature_collection(
        feature({"Nombre": "Río", "barrio": "x"}),
        feature({"barrio": "y", "Nombre": "sd"}),
        feature({"barrio": "z"}),
    )
    assert rows(zones(spark, content), "feature_no", "unit", "problem") == [
        (1, "RIO", None),
        (2, "SD", None),
        (3, None, "no_name"),
    ]


def test_invalid_files_and_features_are_reported_without_failing(spark):
    valid = make_feature_collection(feature({"name": "a"}))
    mixed = make_feature_collection(
        feature({"name": 7}),
        None,
        5,
        feature({"name": "b"}) | {"geometry": None},
        feature({"name": "c"}, [1, 2], "Point"),
        feature({"name": "d"}),
    )
    unreadable = [
        valid[:-3],
        valid + " junk",
        valid + "}",
        f"[{valid}]",
        '{"features": {}}',
        "",
        valid.replace('"', "'"),
    ]
    features = zones(
        spark,
        mixed,
        make_feature_collection(),
        make_feature_collection(feature(None)),
        *unreadable,
    )
    assert rows(
        boundaries.filter_valid_features(features), "file_id", "feature_no", "unit"
    ) == [(1, 6, "D")]
    assert rows(
        boundaries.list_rejected_features(features), "file_id", "feature_no", "problem"
    ) == [
        (1, 1, "no_name"),
        *((1, feature_no, "no_polygon") for feature_no in range(2, 6)),
        (2, None, "no_features"),
        (3, None, "no_name_property"),
        *((4 + index, None, "unreadable_file") for index in range(len(unreadable))),
    ]


def test_blank_uppercase_district_property_falls_back_to_lowercase(spark):
    values = [None, "", 0, 0.0, "0", "3.0", "x"]
    content = make_feature_collection(
        *(feature({"name": "a", "COMUNA": value, "comuna": 9}) for value in values)
    )
    districts = [
        district
        for _, district in rows(zones(spark, content), "feature_no", "district")
    ]
    assert districts == [9, 9, 9, 9, 0, 3, None]


def test_polygon_areas_and_part_counts(spark):
    hole = make_square_ring(0.002, -58.396, -34.596)
    content = make_feature_collection(
        feature({"name": "plain"}),
        feature({"name": "holed"}, [make_square_ring(), hole]),
        feature(
            {"name": "reversed"},
            [[[*position, 25] for position in make_square_ring()[::-1]]],
        ),
        feature(
            {"name": "parts"},
            [[make_square_ring()], [make_square_ring(west=-58.3)]],
            "MultiPolygon",
        ),
        feature({"name": "declared", "AREA": "2125000"}),
        feature({"name": "too small", "area": 1000}),
        feature({"name": "empty"}, []),
    )
    areas_df = boundaries.count_parts(boundaries.polygon_area(zones(spark, content)))
    columns = [
        "feature_no",
        "area_source",
        "area_km2",
        "rings_closed",
        "polygons",
        "rings",
        "points",
    ]
    assert rows(areas_df, *columns) == [
        (1, "computed", 1.01, True, 1, 1, 5),
        (2, "computed", 1.01, True, 1, 2, 10),
        (3, "computed", 1.01, True, 1, 1, 5),
        (4, "computed", 2.03, True, 2, 2, 10),
        (5, "declared", 2.12, True, 1, 1, 5),
        (6, "computed", 1.01, True, 1, 1, 5),
        (7, "computed", 0, True, 1, 0, 0),
    ]


def test_open_ring_is_flagged_and_not_repaired(spark):
    row = boundaries.polygon_area(
        zones(
            spark,
            make_feature_collection(feature({"name": "a"}, [make_square_ring()[:-1]])),
        )
    ).first()
    assert not row.rings_closed
    assert row.computed_km2 == pytest.approx(2957.1, abs=1)


def test_latest_feature_is_written_with_geometry_unchanged(spark, tmp_path):
    latest = feature(
        {"name": "PEÑA"},
        [[[[-58.123456789012, -34, 7.5], [-58.1, -34.5], [1e-7, 2]]]],
        "MultiPolygon",
    )
    features = zones(
        spark,
        make_feature_collection(feature({"name": "peña"})),
        make_feature_collection(feature({"name": " Peña"}), latest),
    )
    ZONE_LAYER.write(boundaries.zone_layer(features), str(tmp_path / "layer"))
    lines = [
        line
        for file in (tmp_path / "layer").glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    (collection,) = map(json.loads, lines)
    (written,) = collection["features"]
    assert (collection["type"], written["type"]) == ("FeatureCollection", "Feature")
    assert written["geometry"] == latest["geometry"]
    assert list(written["properties"]) == ["name", "comuna", "area_km2"]
    assert written["properties"]["name"] == "PEÑA"


def test_district_numbers_are_parsed_from_numbers_and_strings(spark):
    content = make_feature_collection(
        feature({"comuna": 3, "barrios": "old"}),
        feature({"comuna": "3.0", "barrios": 5, "AREA": 9e6}),
        feature({"comuna": 4.0, "barrios": "A - B", "area": 9e6}),
        feature({"comuna": "s/n"}),
    )
    layer = boundaries.district_layer(
        district_features(make_boundary_files_df(spark, content))
    )
    assert rows(layer.drop("geometry")) == [(3, "", 1.01), (4, "A - B", 9)]


def test_reconciliation_reports_unmatched_names(spark):
    layer = boundaries.zone_layer(
        zones(
            spark,
            make_feature_collection(feature({"name": "a"}), feature({"name": "b"})),
        )
    )
    incidents_df = incidents(
        spark,
        [
            make_report(barrio="A"),
            make_report(barrio="B ★"),
            make_report(barrio="B ★", cantidad=5),
        ],
    )
    assert rows(boundaries.reconcile_names(incidents_df, layer)) == [
        ("B", "only_in_geometry", 0),
        ("B ", "only_in_incidents", 2),
    ]
