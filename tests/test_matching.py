"""Tests for spatial and fuzzy name matching of reports to zones, checked against brute force."""

import json
import math
import random

import duckdb

from tests.builders import (
    aliases,
    make_df,
    make_report,
    reports,
    rows,
    make_square_ring,
)
from tests.plans import get_physical_plan
from zonecast.operators.locations import locate_reports, with_map_zone
from zonecast.operators.spelling import candidate_pairs, suggest_aliases


def make_zones_df(spark, shapes: dict[str, list]):
    records = [
        (name, json.dumps({"type": "MultiPolygon", "coordinates": shape}))
        for name, shape in shapes.items()
    ]
    return make_df(spark, "zone_name string, geometry string", records)


def ring_contains_point(ring: list, x: float, y: float) -> bool:
    edges = zip(ring, ring[1:] + ring[:1])
    return (
        sum(
            (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
            for (x1, y1), (x2, y2) in edges
        )
        % 2
        == 1
    )


def test_points_are_assigned_to_first_containing_zone(spark):
    rng = random.Random(0)

    def make_open_star_ring(x: float, y: float, radius: float) -> list:
        polar_vertices = [
            (radius * rng.uniform(0.4, 1), math.tau * step / 25) for step in range(25)
        ]
        return [
            [x + r * math.cos(angle), y + r * math.sin(angle)]
            for r, angle in polar_vertices
        ][:: rng.choice([1, -1])]

    def make_polygon(radius: float) -> list:
        x, y = rng.uniform(-1, 1), rng.uniform(-1, 1)
        return [
            make_open_star_ring(x, y, radius),
            make_open_star_ring(x, y, radius / 2),
            make_open_star_ring(x, y, radius / 2),
        ]

    shapes = {
        f"Z{i:02}": [make_polygon(0.05 * 1.2**i) for _ in range(2)] for i in range(20)
    }
    shapes["ODD"] = [[], [[]], [[[0, 0], [1, 1]]]]
    points = [(rng.uniform(-1.5, 1.5), rng.uniform(-1.5, 1.5)) for _ in range(1500)]

    def find_expected_zone(x: float, y: float) -> str | None:
        containment = [
            (name, [ring_contains_point(ring, x, y) for ring in rings])
            for name in shapes
            for rings in shapes[name]
        ]
        return min(
            (
                name
                for name, in_rings in containment
                if in_rings == [True, False, False]
            ),
            default=None,
        )

    located_df = with_map_zone(
        make_df(spark, "lon double, lat double", points), make_zones_df(spark, shapes)
    )
    assert rows(located_df) == sorted(
        (x, y, find_expected_zone(x, y)) for x, y in points
    )


def test_shuffle_join_salts_null_coordinates_and_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    coord_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1.5D ELSE id / 2000D END"
    points_df = session.range(6000).selectExpr(
        "id", f"{coord_expr} AS lat", f"{coord_expr} AS lon"
    )
    zones_df = make_zones_df(session, {"A": [[make_square_ring(1, 1, 1)]]})
    located_df = with_map_zone(points_df, zones_df, max_bytes=0)
    assert "salt" in get_physical_plan(located_df)
    assert rows(located_df) == rows(with_map_zone(points_df, zones_df))
    assert max(located_df.rdd.glom().map(len).collect()) < 1500


def test_common_prefix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(0)
    zone_names = [
        "BARRIO " + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=14))
        for _ in range(400)
    ]
    misspelled_rows, zone_rows = (
        [(name[:end],) for name in zone_names] for end in (-1, None)
    )
    pairs = rows(
        candidate_pairs(
            *(
                make_df(spark, "zone_name string", records)
                for records in (misspelled_rows, zone_rows)
            )
        )
    )
    assert {(name[:-1], name) for name in zone_names} <= set(pairs)
    assert len(pairs) < 10 * len(zone_names)


def test_each_report_gets_first_matching_status(spark):
    cases = [
        ("a", 0, 1.5),
        ("a", 91, 1.5),
        (None, 3, 3),
        ("S/D", 1.5, 1.5),
        ("old", 1.5, 1.5),
        ("b", 1.5, 1.5),
    ]
    records = [
        make_report(report_id=i, barrio=zone, latitud=lat, longitud=lon)
        for i, (zone, lat, lon) in enumerate(cases)
    ]
    zones_df = make_zones_df(spark, {"A": [[make_square_ring(1, 1, 1)]]})
    located_df = locate_reports(
        reports(spark, records), aliases(spark, ("OLD", "A")), zones_df
    )
    assert [status for _, status in rows(located_df, "report_id", "status")] == [
        "unlocated",
        "unlocated",
        "off_map",
        "recovered",
        "match",
        "conflict",
    ]


def test_alias_suggestions_match_brute_force_levenshtein(spark):
    rng = random.Random(0)
    names = sorted(
        {"".join(rng.choices("ABN ", k=rng.randrange(13))) for _ in range(900)}
    )
    zone_names = names[::6]
    unmatched_names = sorted(set(names) - set(names[::6]))
    pairs = duckdb.execute(
        "SELECT a, levenshtein(a, b), b FROM unnest(?) x(a), unnest(?) y(b) WHERE levenshtein(a, b) <= 3",
        [unmatched_names, zone_names],
    ).fetchall()

    def find_closest_match(name: str) -> tuple:
        matches = sorted(pair[1:] for pair in pairs if pair[0] == name)
        return (
            (name, *matches[0], sum(pair[0] == matches[0][0] for pair in matches))
            if matches
            else (name, None, None, 0)
        )

    unmatched_rows = [(name, "only_in_incidents", 1) for name in unmatched_names]
    suggestions_df = suggest_aliases(
        make_df(
            spark, "zone_name string, side string, incident_rows bigint", unmatched_rows
        ),
        make_df(spark, "zone_name string", [(name,) for name in zone_names]),
    )
    assert rows(
        suggestions_df, "zone_name", "distance", "suggestion", "equally_near"
    ) == list(map(find_closest_match, unmatched_names))
