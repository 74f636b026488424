"""Exact fixed-radius queries against a weight threshold, without enumerating point pairs.

Points are aggregated by grid cell into a total weight and a bounding box. Each box is inside a probe's
search circle, outside it, or on its boundary. Inside boxes give a lower bound on the weight and adding
boundary boxes gives an upper bound, which resolves most probes. Unresolved probes are re-evaluated
against only their boundary cells, on a grid four times finer. The cost per point is therefore
about the same in dense and sparse areas.

Points have ``zone_name``, planar coordinates ``x`` and ``y``, and a ``weight``. Zones are processed independently.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.sources.workspace import materialize

# Cell side as a fraction of the radius. The diagonal is just under one radius, so points in the same
# cell are neighbours, and a search circle extends at most two cells in each direction.
_CELL_SIDE = 0.7
_NEIGHBOUR_CELL_RANGE = 2
# Probes are joined to boxes on square tiles of 2^3 cells per side. Each box is replicated to the
# roughly two tiles in range, rather than to all 25 cells in range.
_TILE_BITS = 3
_MAX_DEPTH = 10
# Points are checked individually once no boundary cell contains more than this many.
_MAX_LEAF_POINTS = 64

_MIN_BOX_OFFSETS = [
    f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)" for axis in "xy"
]
_MAX_BOX_OFFSETS = [
    f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in "xy"
]


def grid_cell(radius: float, prefix: str, depth: int = 0) -> list[Column]:
    """Return a point's cell as ``<prefix>_x`` and ``<prefix>_y``. Scaling by 4 is exact, so grid levels nest."""
    cell_size = f"{radius * _CELL_SIDE!r}D"
    return [
        F.expr(f"floor({axis} / {cell_size} * {4**depth}) AS {prefix}_{axis}")
        for axis in "xy"
    ]


def _within_radius(offsets: Sequence[str], radius: float) -> Column:
    squared_distance = " + ".join(f"{offset} * {offset}" for offset in offsets)
    return F.expr(f"{squared_distance} <= {radius * radius!r}D")


def _bounding_boxes(points: DataFrame, cell_cols: Sequence[Column]) -> DataFrame:
    return points.groupBy("zone_name", *cell_cols).agg(
        F.expr("sum(weight) AS box_weight"),
        F.expr("count(*) AS box_points"),
        *(
            F.expr(f"{bound}({axis}) AS {bound}_{axis}")
            for bound in ("min", "max")
            for axis in "xy"
        ),
    )


def _prune_candidates(
    candidates: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Return the remaining weight needed and boundary cells for each probe that can still meet its threshold."""
    probe_bounds = (
        candidates.filter(_within_radius(_MIN_BOX_OFFSETS, radius))
        .withColumn("inside", _within_radius(_MAX_BOX_OFFSETS, radius))
        .groupBy(*keys)
        .agg(
            F.expr("max(needed) - sum(if(inside, box_weight, 0)) AS needed"),
            F.expr("sum(if(inside, 0, box_weight)) AS rim_weight"),
            F.expr("max(if(inside, 0, box_points)) AS fullest"),
            F.expr(
                "collect_list(struct(cell_x, cell_y)) FILTER (WHERE NOT inside) AS rim"
            ),
        )
        .filter("rim_weight >= needed")
    )
    return materialize(
        probe_bounds.withColumn("rim", F.expr("if(needed > 0, rim, NULL)"))
    )


def filter_by_neighbour_weight(
    probes: DataFrame, points: DataFrame, radius: float, per_cell: bool = False
) -> DataFrame:
    """Return the probes whose total point weight within ``radius`` is at least ``needed``.

    Probes must be distinct rows with ``zone_name``, ``x``, ``y`` and a positive ``needed``. With
    ``per_cell``, the threshold applies separately to each coarse cell, identified in the result
    by ``reached_x`` and ``reached_y``.
    """
    keys = [column for column in probes.columns if column != "needed"]
    keys += ["reached_x", "reached_y"] if per_cell else []
    tiled_boxes = _bounding_boxes(points, grid_cell(radius, "cell"))
    tiled_probes = probes.select("*", *grid_cell(radius, "from"))
    for axis in "xy":
        tile_bounds = ", ".join(
            f"shiftright(cell_{axis} {sign} {_NEIGHBOUR_CELL_RANGE}, {_TILE_BITS})"
            for sign in "-+"
        )
        tiled_boxes = tiled_boxes.selectExpr(
            "*",
            f"cell_{axis} AS reached_{axis}",
            f"explode(sequence({tile_bounds})) AS tile_{axis}",
        )
        tiled_probes = tiled_probes.withColumn(
            f"tile_{axis}", F.shiftright(f"from_{axis}", _TILE_BITS)
        )
    join_keys = ["zone_name", "from_x", "from_y"]
    candidates = tiled_probes.join(tiled_boxes, ["zone_name", "tile_x", "tile_y"])

    matches_by_depth = []
    for depth in range(_MAX_DEPTH + 2):
        probe_bounds = _prune_candidates(candidates, keys, radius)
        matches_by_depth.append(probe_bounds.filter("needed <= 0").select(*keys))
        unresolved = probe_bounds.filter("needed > 0")
        max_cell_points = unresolved.selectExpr("max(fullest)").first()[0]
        if max_cell_points is None:
            break
        cell_cols = grid_cell(radius, "from", depth) + grid_cell(
            radius, "cell", depth + 1
        )
        if max_cell_points <= _MAX_LEAF_POINTS or depth == _MAX_DEPTH:
            cell_cols += [F.expr("x AS point_x"), F.expr("y AS point_y")]
        boundary_cells = unresolved.selectExpr(
            *keys, "needed", "inline(rim) AS (from_x, from_y)"
        )
        candidates = boundary_cells.join(_bounding_boxes(points, cell_cols), join_keys)
    return reduce(DataFrame.unionByName, matches_by_depth)
