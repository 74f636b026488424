"""Detect hotspots within each zone using exact density-based clustering (DBSCAN) of incident coordinates."""

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.geometry import (
    CITY_LATITUDE,
    KM_PER_DEGREE_LATITUDE,
    km_per_degree_longitude,
)
from zonecast.operators.cleaning import filter_valid_coordinates
from zonecast.operators.proximity import grid_cell, filter_by_neighbour_weight
from zonecast.sources.workspace import (
    broadcast_if_small,
    materialize,
    ship_package,
    spread,
)

RADIUS_KM = 0.1
MIN_ROWS = 5
MIN_ZONE_PCT = 2

LOCATION_KEYS = ["zone_name", "lat", "lon"]

_NEIGHBOUR_CELL_KEYS = ["reached_x", "reached_y"]


def aggregate_by_location(incidents: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows and sum ``qty`` by location and ``group_cols``, collapsing repeated coordinates."""
    return (
        filter_valid_coordinates(incidents)
        .groupBy(*LOCATION_KEYS, *group_cols)
        .agg(F.expr("count(*) AS incident_rows"), F.expr("sum(qty) AS n"))
    )


def cluster_hotspots(
    location_counts: DataFrame,
    radius_km: float = RADIUS_KM,
    min_rows: int = MIN_ROWS,
    min_zone_pct: float = MIN_ZONE_PCT,
    latitude: float = CITY_LATITUDE,
) -> DataFrame:
    """Assign each location a DBSCAN ``role`` and, unless it is noise, a ``cluster_no`` within its zone.

    A *core* point has at least ``min_rows`` rows, and at least ``min_zone_pct`` percent of its zone's
    rows, within the radius. Connected core points form a cluster. A *border* point is assigned to the
    lowest-numbered cluster with a core point within the radius.
    """
    if radius_km <= 0 or min_zone_pct <= 0:
        raise ValueError("radius_km and min_zone_pct must be positive")
    locations = materialize(
        location_counts.groupBy(*LOCATION_KEYS).agg(
            F.expr("sum(incident_rows) AS weight")
        )
    )
    thresholds = locations.groupBy("zone_name").agg(
        F.expr(
            f"greatest({min_rows}, ceil(sum(weight) * {min_zone_pct}D / 100)) AS needed"
        )
    )
    points = locations.selectExpr(
        "*",
        f"lon * {km_per_degree_longitude(latitude)!r}D AS x",
        f"lat * {KM_PER_DEGREE_LATITUDE!r}D AS y",
    )
    point_cols = [*LOCATION_KEYS, "x", "y"]
    query_points = points.join(broadcast_if_small(thresholds), "zone_name").select(
        *point_cols, "needed"
    )
    core_points = filter_by_neighbour_weight(
        query_points, points, radius_km
    ).withColumn("is_core", F.lit(True))
    flagged = materialize(
        points.join(core_points.drop("x", "y"), LOCATION_KEYS, "left")
    )

    query_points = flagged.selectExpr(*point_cols, "is_core", "1L AS needed")
    links = filter_by_neighbour_weight(
        query_points, flagged.where("is_core").drop("is_core"), radius_km, per_cell=True
    )
    cell_clusters = broadcast_if_small(
        _cluster_core_cells(links.where("is_core"), radius_km)
    )
    assignments = (
        links.join(cell_clusters, ["zone_name", *_NEIGHBOUR_CELL_KEYS])
        .groupBy(*LOCATION_KEYS)
        .agg(F.expr("min(cluster_no) AS cluster_no"))
    )
    role_expr = "CASE WHEN is_core THEN 'core' WHEN cluster_no IS NULL THEN 'noise' ELSE 'border' END"
    return flagged.join(assignments, LOCATION_KEYS, "left").selectExpr(
        *LOCATION_KEYS, "weight AS incident_rows", f"{role_expr} AS role", "cluster_no"
    )


def _cluster_core_cells(core_links: DataFrame, radius_km: float) -> DataFrame:
    """Assign a cluster to each grid cell that contains a core point.

    Core points in the same cell are neighbours, so clusters are connected components of the cell graph.
    The graph stays small regardless of zone size: the 25 cells around a core point contain at least a
    fixed percentage of the zone's rows, which at 2% allows at most 1,250 core cells.
    """
    ship_package(core_links.sparkSession)
    source_cell = grid_cell(radius_km, "home")
    edges = core_links.groupBy("zone_name", *source_cell, *_NEIGHBOUR_CELL_KEYS).agg(
        F.expr("min(struct(lat, lon)) AS smallest")
    )
    return (
        spread(edges.select("*", "smallest.*").drop("smallest"), "zone_name")
        .groupBy("zone_name")
        .applyInPandas(
            _label_components,
            "zone_name string, reached_x bigint, reached_y bigint, cluster_no int",
        )
    )


def _label_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label the connected components of one zone's cell graph, ordered by minimum core point (lat, lon)."""
    neighbours = defaultdict(list)
    for edge in edges.sort_values(["lat", "lon"]).itertuples():
        neighbours[edge.home_x, edge.home_y].append((edge.reached_x, edge.reached_y))
    labels, num_clusters = {}, 0
    for start_cell in list(neighbours):
        if start_cell in labels:
            continue
        num_clusters += 1
        stack = [start_cell]
        while stack:
            cell = stack.pop()
            if cell not in labels:
                labels[cell] = num_clusters
                stack.extend(neighbours[cell])
    zone = edges["zone_name"].iloc[0]
    rows = [(zone, *cell, cluster_no) for cell, cluster_no in labels.items()]
    return pd.DataFrame(
        rows, columns=["zone_name", *_NEIGHBOUR_CELL_KEYS, "cluster_no"]
    )


def hotspot_layer(clusters: DataFrame, location_counts: DataFrame) -> DataFrame:
    """Return one row per hotspot with its size, centroid, zone share, top category and GeoJSON point."""
    cluster_keys = ["zone_name", "cluster_no"]
    cluster_stats = (
        clusters.groupBy(*cluster_keys)
        .agg(
            F.expr("count(*) AS locations"),
            F.expr("sum(incident_rows) AS incident_rows"),
            *(
                F.expr(
                    f"sum({axis} * incident_rows) / sum(incident_rows) AS centre_{axis}"
                )
                for axis in ("lat", "lon")
            ),
        )
        .selectExpr(
            "*",
            "incident_rows / sum(incident_rows) OVER (PARTITION BY zone_name) AS zone_share",
        )
    )
    category_stats = (
        location_counts.join(
            clusters.where("cluster_no IS NOT NULL").select(
                *LOCATION_KEYS, "cluster_no"
            ),
            LOCATION_KEYS,
        )
        .groupBy(*cluster_keys, "category")
        .agg(F.expr("sum(n) AS category_n"))
        .groupBy(*cluster_keys)
        .agg(
            F.expr("sum(category_n) AS n"),
            F.expr(
                "min_by(category, struct(-category_n, category))"
                " FILTER (WHERE category IS NOT NULL) AS top_category"
            ),
        )
    )
    point_geojson = (
        "to_json(struct('Point' AS type, array(centre_lon, centre_lat) AS coordinates))"
    )
    return cluster_stats.join(category_stats, cluster_keys).withColumn(
        "geometry", F.expr(point_geojson)
    )
