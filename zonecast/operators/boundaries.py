"""Build map layers and areas from parsed boundary features and reconcile them with incident data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.geometry import (
    CITY_LATITUDE,
    outer_area_km2,
    outer_rings_closed,
    part_counts,
)
from zonecast.functions.rounding import round_half_even, rounded_ratio
from zonecast.operators.ranking import top_n_per_group

# Declared areas above this threshold are assumed to be in square metres. Smaller values use another unit.
MIN_DECLARED_AREA = 1000


def filter_valid_features(features: DataFrame) -> DataFrame:
    """Return features that have both a unit and a polygon."""
    return features.filter("problem IS NULL")


def list_rejected_features(features: DataFrame) -> DataFrame:
    """Return rejected files and skipped features with their rejection reasons."""
    return features.filter("problem IS NOT NULL")


def with_shape(features: DataFrame) -> DataFrame:
    """Parse ``geometry`` into ``shape``, normalizing each Polygon to a single-part MultiPolygon."""
    polygon_type = "array<array<array<double>>>"
    polygon_expr = (
        f"array(from_json(geometry, 'coordinates {polygon_type}').coordinates)"
    )
    multipolygon_expr = (
        f"from_json(geometry, 'coordinates array<{polygon_type}>').coordinates"
    )
    return features.withColumn(
        "geometry_type", F.expr("get_json_object(geometry, '$.type')")
    ).withColumn(
        "shape",
        F.expr(
            f"if(geometry_type = 'Polygon', {polygon_expr}, coalesce({multipolygon_expr}, array()))"
        ),
    )


def count_parts(features: DataFrame) -> DataFrame:
    """Add ``geometry_type`` and counts of ``polygons``, ``rings`` and ``points``."""
    return with_shape(features).withColumns(part_counts("shape")).drop("shape")


def polygon_area(features: DataFrame, latitude: float = CITY_LATITUDE) -> DataFrame:
    """Add ``computed_km2`` and ``area_km2`` (the declared area if plausible, otherwise the computed area)."""
    use_declared = F.expr(f"declared_area > {MIN_DECLARED_AREA}")
    with_computed_area = with_shape(features).withColumns(
        {
            "computed_km2": outer_area_km2("shape", latitude),
            "rings_closed": outer_rings_closed("shape"),
        }
    )
    area = F.when(use_declared, rounded_ratio("declared_area", "1e6", 2)).otherwise(
        round_half_even("computed_km2", 2)
    )
    return with_computed_area.drop("shape").withColumns(
        {
            "area_source": F.when(use_declared, "declared").otherwise("computed"),
            "area_km2": area,
        }
    )


def _latest_features(features: DataFrame) -> DataFrame:
    """Return the latest valid feature per unit, deduplicating before coordinates are parsed."""
    newest_first = [F.desc("file_id"), F.desc("file_name"), F.desc("feature_no")]
    return polygon_area(
        top_n_per_group(
            filter_valid_features(features), ["unit"], newest_first, 1, "edition"
        )
    )


def zone_layer(features: DataFrame) -> DataFrame:
    """Build the zone map layer from the latest boundaries."""
    zones = _latest_features(features.filter("layer = 'zone'"))
    return zones.selectExpr("unit AS zone_name", "district", "area_km2", "geometry")


def district_layer(features: DataFrame) -> DataFrame:
    """Build the district map layer from the latest boundaries."""
    districts = _latest_features(features.filter("layer = 'district'"))
    return districts.select("district", "zone_list", "area_km2", "geometry")


def reconcile_names(
    incidents: DataFrame, zones: DataFrame, weight: str = "1"
) -> DataFrame:
    """Return zone names found only in the incidents or only in the map, as candidates for new aliases.

    For pre-aggregated input, ``weight`` is a SQL expression for the number of incident rows per input row.
    """
    incident_counts = incidents.groupBy("zone_name").agg(
        F.expr(f"sum({weight}) AS incident_rows")
    )
    return (
        incident_counts.join(
            zones.selectExpr("zone_name", "true AS mapped"), "zone_name", "full"
        )
        .filter("incident_rows IS NULL OR mapped IS NULL")
        .selectExpr(
            "zone_name",
            "if(mapped, 'only_in_geometry', 'only_in_incidents') AS side",
            "coalesce(incident_rows, 0) AS incident_rows",
        )
    )


def check_districts(modal_districts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each zone's district on the map with the district inferred from incidents."""
    map_districts = zones.selectExpr("zone_name", "district AS map_district")
    return modal_districts.join(map_districts, "zone_name", "left").selectExpr(
        "*", "district = map_district AS agrees"
    )
