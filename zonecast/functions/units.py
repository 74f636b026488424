"""Keys, labels and sort order for tables that combine zones and districts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_KEYS = ["level", "unit"]
SLOT_KEYS = ["zone_name", "dow", "band"]

LEVELS = ("city", "district", "zone")
CITY_UNIT = "ALL"
# Placeholder district unit for all zones whose district is unknown.
NO_DISTRICT = "None"


def city_unit() -> list[Column]:
    """Return the ``level`` and ``unit`` columns for city-level rows."""
    return [F.expr("'city' AS level"), F.expr(f"'{CITY_UNIT}' AS unit")]


def zone_unit() -> list[Column]:
    """Return the ``level`` and ``unit`` columns for rows keyed by ``zone_name``."""
    return [F.expr("'zone' AS level"), F.expr("zone_name AS unit")]


def district_unit() -> list[Column]:
    """Return the ``level`` and ``unit`` columns for rows keyed by ``district``."""
    unit_expr = f"coalesce(string(district), '{NO_DISTRICT}')"
    return [F.expr("'district' AS level"), F.expr(f"{unit_expr} AS unit")]


def explode_units(*levels: str) -> Column:
    """Explode each row into one row per given level, with ``level`` and ``unit`` columns.

    The district unit is null for rows without a district, so callers must filter those out.
    """
    unit_exprs = {
        "city": f"'{CITY_UNIT}'",
        "district": "string(district)",
        "zone": "zone_name",
    }
    stack_args = ", ".join(f"'{level}', {unit_exprs[level]}" for level in levels)
    return F.expr(f"stack({len(levels)}, {stack_args}) AS (level, unit)")


def unit_label() -> Column:
    """Return the display name of a unit."""
    return F.expr("if(level = 'district', concat('Comuna ', unit), unit)")


def display_order() -> list[Column]:
    """Return sort keys within a level: zones by name, districts by number with the unknown district last."""
    district_number = F.expr(
        "CASE WHEN level = 'district' THEN try_cast(unit AS INT) END"
    )
    return [district_number.asc_nulls_last(), F.asc("unit")]
