"""Geospatial queries: boundary files, map layers and hotspots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import boundaries, hotspots, locations, sketches, spelling
from zonecast.plans.city import City
from zonecast.plans.concurrency import together
from zonecast.sources import datasets, geojson
from zonecast.sources.deliveries import unpack_files
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import (
    materialize,
    new_scratch_path,
    repartition_if_small,
)

_BOUNDARY_TABLES = ("zone_boundary_files", "district_boundary_files")
_FEATURE_KEY_COLUMNS = ["layer", "file_id", "feature_no", "unit"]


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return geojson.parse_all_features(
        *(read_table(spark, data_dir, name) for name in _BOUNDARY_TABLES)
    )


def _report_problems(features: DataFrame) -> DataFrame:
    features = materialize(features)
    datasets.BOUNDARY_PROBLEMS.stage(boundaries.list_rejected_features(features))
    return features


def read_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived boundary files to scratch directories and parse them into one row per feature."""

    def extract_and_read(name: str) -> DataFrame:
        extract_dir = unpack_files(
            read_table(spark, data_dir, name), new_scratch_path(spark, name)
        )
        return geojson.read_boundary_files(spark, extract_dir)

    files = together(
        spark, *(partial(extract_and_read, name) for name in _BOUNDARY_TABLES)
    )
    features = _report_problems(geojson.parse_all_features(*files))
    return boundaries.count_parts(boundaries.filter_valid_features(features)).select(
        *_FEATURE_KEY_COLUMNS,
        "declared_area",
        "geometry_type",
        "polygons",
        "rings",
        "points"
    )


def boundary_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid boundary files and features with their rejection reasons."""
    return boundaries.list_rejected_features(_features(spark, data_dir)).select(
        *datasets.BOUNDARY_PROBLEMS.columns
    )


def polygon_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid feature's area and select either the computed or the declared value."""
    return boundaries.polygon_area(
        boundaries.filter_valid_features(_features(spark, data_dir))
    ).select(
        *_FEATURE_KEY_COLUMNS, "computed_km2", "rings_closed", "area_source", "area_km2"
    )


def _publish_layer(layer: datasets.FeatureLayer, df: DataFrame) -> DataFrame:
    return boundaries.count_parts(layer.stage(df)).drop("geometry", "polygons", "rings")


def write_zone_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current zone layer as GeoJSON, with normalized names, districts and areas."""
    features = _report_problems(
        geojson.zone_features(read_table(spark, data_dir, "zone_boundary_files"))
    )
    return _publish_layer(datasets.ZONE_LAYER, boundaries.zone_layer(features))


def write_district_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current district layer as GeoJSON, with zone lists and areas."""
    files = read_table(spark, data_dir, "district_boundary_files")
    features = _report_problems(geojson.district_features(files))
    return _publish_layer(datasets.DISTRICT_LAYER, boundaries.district_layer(features))


def reconcile_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zone names that appear in either the incidents or the zone layer, but not both."""
    city = City(spark, data_dir)
    return city.unmatched_names(city.zone_layer)


def suggest_aliases(
    spark: SparkSession, data_dir: str, max_distance: int = spelling.MAX_DISTANCE
) -> DataFrame:
    """Suggest the closest name in the zone layer for each unmatched zone name in the incidents."""
    city = City(spark, data_dir)
    zones = materialize(city.zone_layer.select("zone_name"))
    return spelling.suggest_aliases(
        materialize(city.unmatched_names(zones)), zones, max_distance
    )


def locate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match report coordinates to zone boundaries to validate reported zones and fill in missing ones."""
    city = City(spark, data_dir)
    return locations.locate_reports(
        repartition_if_small(city.reports, "report_id"), city.aliases, city.zone_layer
    )


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct incident locations per zone, per district and citywide."""
    return sketches.approx_distinct_locations(City(spark, data_dir).incidents)


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hotspots within each zone using density-based clustering."""
    return hotspots.cluster_hotspots(
        hotspots.aggregate_by_location(City(spark, data_dir).incidents)
    )


def hotspot_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hotspots as GeoJSON points, with their size, share and top category."""
    location_counts = materialize(
        hotspots.aggregate_by_location(City(spark, data_dir).incidents, "category")
    )
    layer = hotspots.hotspot_layer(
        materialize(hotspots.cluster_hotspots(location_counts)), location_counts
    )
    return datasets.HOTSPOT_LAYER.stage(layer).drop("geometry")
