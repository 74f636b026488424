"""Planar geometry approximations, accurate enough at city scale.

A geometry is an array of polygons, each an array of rings, each an array of [longitude, latitude].
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree, and the reference latitude of the planar projection.
KM_PER_DEGREE_LATITUDE = 110.57
KM_PER_DEGREE_LONGITUDE_AT_EQUATOR = 111.32
CITY_LATITUDE = -34.61


def km_per_degree_longitude(latitude: float = CITY_LATITUDE) -> float:
    """Return the length in kilometres of one degree of longitude at the given latitude."""
    return KM_PER_DEGREE_LONGITUDE_AT_EQUATOR * math.cos(math.radians(latitude))


def outer_area_km2(geometry_col: str, latitude: float = CITY_LATITUDE) -> Column:
    """Sum the areas of the polygons' exterior rings using the shoelace formula.

    Holes are not subtracted and open rings are not closed; use ``outer_rings_closed`` to detect open rings.
    """
    x_scale = f"{km_per_degree_longitude(latitude)!r}D"
    y_scale = f"{KM_PER_DEGREE_LATITUDE!r}D"
    cross_product = (
        f"(get(a, 0) * {x_scale}) * (get(b, 1) * {y_scale})"
        f" - (get(b, 0) * {x_scale}) * (get(a, 1) * {y_scale})"
    )
    ring = "get(polygon, 0)"
    edge_terms = f"zip_with({ring}, slice({ring}, 2, array_size({ring})), (a, b) -> {cross_product})"
    shoelace_sum = (
        f"aggregate({edge_terms}, 0D, (total, edge) -> total + coalesce(edge, 0D))"
    )
    return F.expr(
        f"aggregate({geometry_col}, 0D, (area, polygon) -> area + coalesce(abs({shoelace_sum}) / 2, 0D))"
    )


def outer_rings_closed(geometry_col: str) -> Column:
    """Check whether every polygon's exterior ring is closed, ignoring elevation."""
    first, last = (
        f"slice(try_element_at(get(polygon, 0), {index}), 1, 2)" for index in (1, -1)
    )
    return F.expr(f"forall({geometry_col}, polygon -> {first} <=> {last})")


def part_counts(geometry_col: str) -> dict[str, Column]:
    """Count the polygons, rings (including holes) and points in a geometry."""
    rings = f"flatten(array_compact({geometry_col}))"
    return {
        "polygons": F.expr(f"size({geometry_col})"),
        "rings": F.expr(f"size({rings})"),
        "points": F.expr(f"size(flatten(array_compact({rings})))"),
    }
