"""Point-in-polygon join that assigns each report to a map zone by its coordinates.

Polygons are indexed in a grid. Each cell lists the polygons whose bounding box intersects it, keeping only
the edges in its latitude range. Each report is joined to its cell and tested by ray casting, which avoids
grouping by report. The grid ``scale`` depends on polygon size, so each polygon covers only a few cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.operators.boundaries import with_shape
from zonecast.operators.cleaning import (
    HAS_VALID_COORDINATES,
    coerce_types,
    resolve_report_zones,
)
from zonecast.operators.skew import join_salted
from zonecast.sources.workspace import (
    MAX_BROADCAST_BYTES,
    materialize,
    estimate_size_bytes,
)

_SCALE_STEP = 4
_FINEST_SCALE = -10
# Ray casting: a ring contains a point if an eastward ray crosses an odd number of its edges.
_RING_CONTAINS_POINT = (
    "size(filter({ring}, edge -> (edge.y0 > lat) != (edge.y1 > lat)"
    " AND lon < edge.x0 + (edge.x1 - edge.x0) * try_divide(lat - edge.y0, edge.y1 - edge.y0))) % 2 = 1"
)
_POLYGON_CONTAINS_POINT = f"{_RING_CONTAINS_POINT.format(ring='part.outer')} AND NOT exists(part.holes, hole -> {_RING_CONTAINS_POINT.format(ring='hole')})"


def locate_reports(
    reports: DataFrame, aliases: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return each report's named zone, the zone containing its coordinates, and a match ``status``."""
    resolved_reports = resolve_report_zones(
        coerce_types(reports, carry=["report_id"]), aliases
    )
    status_expr = (
        f"CASE WHEN ({HAS_VALID_COORDINATES}) IS NOT TRUE THEN 'unlocated' WHEN map_zone IS NULL THEN 'off_map'"
        " WHEN named_zone IS NULL THEN 'recovered' WHEN named_zone = map_zone THEN 'match' ELSE 'conflict' END"
    )
    points = resolved_reports.selectExpr(
        "report_id", "lat", "lon", "zone_name AS named_zone"
    )
    return with_map_zone(points, zones).withColumn("status", F.expr(status_expr))


def with_map_zone(
    points: DataFrame, zones: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add ``map_zone``, the first zone by name that contains ``lat`` and ``lon``, or null if none does.

    Open rings are closed, holes are excluded, and winding order is ignored. A grid index of up to
    ``max_bytes`` is broadcast. Larger indexes use a salted join based on point counts per cell, which spreads
    hot cells, and points with no cell, across as many tasks as needed.
    """
    polygons = materialize(_prepare_polygons(zones))
    located_points = points.withColumn("map_zone", F.lit(None).cast("string"))
    for (scale,) in polygons.select("scale").distinct().collect():
        cell_size = float(_SCALE_STEP) ** scale
        x, y = (
            f"if({HAS_VALID_COORDINATES}, floor({coord} / {cell_size}D), NULL)"
            for coord in ("lon", "lat")
        )
        cell = F.expr(f"struct({x} AS x, {y} AS y) AS cell")
        matched_zone = F.expr(
            f"least(map_zone, array_min(filter(parts, part -> {_POLYGON_CONTAINS_POINT}).zone_name))"
        )
        grid = materialize(
            _build_grid_index(polygons.filter(F.col("scale") == scale), cell_size)
        )
        if estimate_size_bytes(grid) <= max_bytes:
            joined = located_points.select("*", cell).join(
                F.broadcast(grid), "cell", "left"
            )
        else:
            cell_counts = materialize(
                points.groupBy(cell).agg(F.count("*").alias("n_rows"))
            )
            joined = join_salted(
                located_points.select("*", cell),
                grid,
                "cell",
                F.struct(*points.columns),
                "left",
                cell_counts,
            )
        located_points = joined.select(*points.columns, matched_zone.alias("map_zone"))
    return located_points


def _prepare_polygons(zones: DataFrame) -> DataFrame:
    """Return each polygon's ring edges, bounding box clipped to valid coordinates, and grid ``scale``."""
    next_point = "ring[(at + 1) % size(ring)]"
    edge = f"struct(get(point, 0) AS x0, get(point, 1) AS y0, get({next_point}, 0) AS x1, get({next_point}, 1) AS y1)"
    extent = "greatest(east - west, north - south)"
    return (
        with_shape(zones)
        .selectExpr("zone_name", "explode(shape) AS polygon")
        .selectExpr(
            "zone_name",
            f"transform(polygon, ring -> transform(ring, (point, at) -> {edge})) AS rings",
        )
        .selectExpr(
            "*",
            "greatest(array_min(get(rings, 0).x0), -180) AS west",
            "least(array_max(get(rings, 0).x0), 180) AS east",
            "greatest(array_min(get(rings, 0).y0), -90) AS south",
            "least(array_max(get(rings, 0).y0), 90) AS north",
        )
        .filter("size(get(rings, 0)) > 2 AND west < east AND south < north")
        .withColumn(
            "scale",
            F.expr(
                f"greatest(floor(log({_SCALE_STEP}, {extent})) - 1, {_FINEST_SCALE})"
            ),
        )
    )


def _build_grid_index(polygons: DataFrame, cell_size: float) -> DataFrame:
    """Map each grid ``cell`` to the polygon ``parts`` that may contain a point in that cell."""
    overlaps_row = f"y BETWEEN floor(least(edge.y0, edge.y1) / {cell_size}D) AND floor(greatest(edge.y0, edge.y1) / {cell_size}D)"
    return (
        polygons.withColumn(
            "y",
            F.expr(
                f"explode(sequence(floor(south / {cell_size}D), floor(north / {cell_size}D)))"
            ),
        )
        .withColumn(
            "rings",
            F.expr(
                f"transform(rings, ring -> filter(coalesce(ring, array()), edge -> {overlaps_row}))"
            ),
        )
        .withColumn(
            "x",
            F.expr(
                f"explode(sequence(floor(west / {cell_size}D), floor(east / {cell_size}D)))"
            ),
        )
        .groupBy(F.struct("x", "y").alias("cell"))
        .agg(
            F.expr(
                "collect_list(struct(zone_name, rings[0] AS outer, slice(rings, 2, size(rings)) AS holes))"
            )
        )
        .toDF("cell", "parts")
    )
