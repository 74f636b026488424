"""Map and shift-planning queries over a weekly forecast.

These operate on *unit slots*: one row per level, unit, dow and band, with ``expected``,
``area_km2`` and, where it is displayed, ``risk_index``. A *view* is a single map, identified by
level, category, weekday and band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import (
    BANDS_PER_DAY,
    DAYS_PER_WEEK,
    SHORT_DAY_NAMES,
    slot_labels,
)
from zonecast.functions.rounding import round_half_up
from zonecast.functions.units import (
    UNIT_KEYS,
    display_order,
    district_unit,
    unit_label,
    zone_unit,
)
from zonecast.operators.ranking import (
    top_n_per_group,
    with_group_position,
    with_position,
)
from zonecast.sources.workspace import broadcast_if_small, materialize

# Sentinel category meaning "no category filter".
ALL_CATEGORIES = "Todos"
VIEW_KEYS = ["level", "category", "dow", "band"]
CAP_PERCENT = 95
TOP_PEAKS = 10


def union_levels(zones: DataFrame, districts: DataFrame, *columns: str) -> DataFrame:
    """Union the given columns of a zone table and a district table, keyed by level and unit."""
    return zones.select(*zone_unit(), *columns).unionByName(
        districts.select(*district_unit(), *columns)
    )


def list_units(slots: DataFrame) -> DataFrame:
    """Return the forecast units with labels and areas, numbered in display order within each level."""
    units = slots.filter("dow = 0 AND band = 0").select(*UNIT_KEYS, "area_km2")
    return with_group_position(units, ["level"], display_order()).select(
        *UNIT_KEYS,
        unit_label().alias("zone_label"),
        F.expr("int(position + 1) AS list_order"),
        "area_km2",
    )


def scale_within_unit(slots: DataFrame) -> DataFrame:
    """Return each slot's ``heat``, normalized to 0-1 against its unit's peak slot."""
    return slots.select(*UNIT_KEYS, "dow", "band", "expected", _heat())


def _heat() -> Column:
    return F.expr(
        "sqrt(expected / greatest(max(expected) OVER (PARTITION BY level, unit), 0.001D)) AS heat"
    )


def with_density(slots: DataFrame) -> DataFrame:
    """Add ``expected_per_km2``, which is null where the area is unknown or 0."""
    return slots.withColumn(
        "expected_per_km2", F.expr("try_divide(expected, area_km2)")
    )


def map_value(per_km2: bool = True) -> Column:
    """Return the value to display: the density if requested and not null, else the count, else 0."""
    return F.expr(
        f"coalesce({'expected_per_km2, ' * per_km2}expected, 0D) AS map_value"
    )


def colour_intensity(value_col: str, cap_col: str) -> Column:
    """Map a value to a 0-1 square-root colour scale, clipped at ``cap_col``."""
    return F.expr(f"sqrt(least(greatest({value_col} / {cap_col}, 0), 1)) + 0.0")


def _apply_share(slots: DataFrame) -> DataFrame:
    """Scale ``expected`` by the category share, using fixed-point arithmetic so equal products compare equal."""
    share_expr = f"if(category = '{ALL_CATEGORIES}', 1, coalesce(share, 0))"
    scaled_expected = F.expr(
        f"rint(expected * 1e2) * rint({share_expr} * 1e4) / 1e6 + 0.0"
    )
    return with_density(slots.withColumn("expected", scaled_expected).drop("share"))


def scale_by_category(
    slots: DataFrame, shares: DataFrame, categories: DataFrame
) -> DataFrame:
    """Expand each slot into one row per category, scaled by its unit's share, plus one unscaled row.

    The breakdown is descriptive: nothing is refitted or re-ranked. ``categories`` is the output of
    ``category_volume``. Units are joined to categories before being joined to their 42 slots, which
    avoids shuffling the large result.
    """
    unit_shares = (
        slots.filter("dow = 0 AND band = 0")
        .selectExpr(
            *UNIT_KEYS, f"explode(sequence(0, {categories.count()})) AS category_rank"
        )
        .join(broadcast_if_small(categories), "category_rank", "left")
        .filter(f"category IS DISTINCT FROM '{ALL_CATEGORIES}'")
        .selectExpr(*UNIT_KEYS, f"coalesce(category, '{ALL_CATEGORIES}') AS category")
        .join(
            shares.select(*UNIT_KEYS, "category", "share"),
            [*UNIT_KEYS, "category"],
            "left",
        )
    )
    return _apply_share(slots.join(unit_shares, UNIT_KEYS))


def drop_all_categories_rows(scaled_slots: DataFrame) -> DataFrame:
    """Filter out the unscaled ``ALL_CATEGORIES`` rows."""
    return scaled_slots.filter(f"category != '{ALL_CATEGORIES}'")


def slot_snapshot(
    slots: DataFrame,
    shares: DataFrame,
    mapped_units: DataFrame,
    dow: int,
    band: int,
    category: str = ALL_CATEGORIES,
    per_km2: bool = True,
) -> DataFrame:
    """Return the forecast at one weekday and band for every unit that has a forecast or is on the map."""
    if dow not in range(DAYS_PER_WEEK) or band not in range(BANDS_PER_DAY):
        raise ValueError(
            f"dow must be 0 to {DAYS_PER_WEEK - 1} and band 0 to {BANDS_PER_DAY - 1}"
        )
    selected_slots = slots.filter(f"dow = {dow} AND band = {band}").withColumn(
        "category", F.lit(category)
    )
    scaled_slots = _apply_share(
        selected_slots.join(shares, [*UNIT_KEYS, "category"], "left")
    )
    return scaled_slots.join(
        mapped_units.selectExpr(*UNIT_KEYS, "true AS mapped"), UNIT_KEYS, "full"
    ).select(
        *UNIT_KEYS,
        F.expr("expected IS NOT NULL AS has_forecast"),
        F.expr("mapped IS NOT NULL AS on_map"),
        "expected",
        map_value(per_km2),
        round_half_up("risk_index").cast("int").alias("risk"),
    )


def p95_cap(
    scaled_slots: DataFrame, percentile: int = CAP_PERCENT, per_km2: bool = True
) -> DataFrame:
    """Compute the upper bound of each view's colour scale, so a single outlier cannot dominate it.

    The cap is the map value at ``percentile`` among the view's units, or 1 if that value is 0.
    The output column is ``cap_per_km2`` for densities, or ``cap`` for counts.
    """
    values = scaled_slots.select(*VIEW_KEYS, "unit", map_value(per_km2))
    cap_col = "cap_per_km2" if per_km2 else "cap"
    return (
        with_group_position(values, VIEW_KEYS, ["map_value", "unit"])
        .filter(f"position = least({percentile} * population DIV 100, population - 1)")
        .selectExpr(
            *VIEW_KEYS,
            "population AS units",
            f"if(map_value = 0, 1, map_value) AS {cap_col}",
        )
    )


def capped_intensity(
    scaled_slots: DataFrame, mapped_units: DataFrame, per_km2: bool = True
) -> DataFrame:
    """Compute the 0-1 colour intensity of every mapped unit in every view.

    Units without a forecast get 0. They are exploded over the view positions, so their join key also
    identifies a single view rather than just a level.
    """
    caps = with_position(
        p95_cap(scaled_slots, per_km2=per_km2).withColumnRenamed("cap_per_km2", "cap"),
        VIEW_KEYS,
    )
    view_positions = F.explode(F.sequence(F.lit(0), F.lit(caps.count()))).alias(
        "position"
    )
    caps = broadcast_if_small(caps.select(*VIEW_KEYS, "cap", "position"))
    matched = (
        scaled_slots.join(mapped_units, UNIT_KEYS, "left_semi")
        .select(*VIEW_KEYS, "unit", map_value(per_km2))
        .join(caps, VIEW_KEYS)
    )
    forecast_units = scaled_slots.select(*UNIT_KEYS).distinct()
    unmatched = mapped_units.join(forecast_units, UNIT_KEYS, "left_anti").select(
        *UNIT_KEYS, F.expr("0D AS map_value"), view_positions
    )
    return matched.unionByName(unmatched.join(caps, ["level", "position"])).select(
        *UNIT_KEYS,
        "category",
        "dow",
        "band",
        "map_value",
        "cap",
        colour_intensity("map_value", "cap").alias("intensity"),
    )


def map_views(
    slots: DataFrame, shares: DataFrame, categories: DataFrame, mapped_units: DataFrame
) -> DataFrame:
    """Build all views for every forecast or mapped unit, with counts, densities, caps, shades and ``heat``.

    Units without a forecast get 0 and are excluded from the caps. Unmapped units have null shades.
    """
    mapped_units = mapped_units.selectExpr(*UNIT_KEYS, "true AS on_map")
    missing_slots = (
        mapped_units.join(slots.filter("dow = 0 AND band = 0"), UNIT_KEYS, "left_anti")
        .withColumn("dow", F.expr(f"explode(sequence(0, {DAYS_PER_WEEK - 1}))"))
        .withColumn("band", F.expr(f"explode(sequence(0, {BANDS_PER_DAY - 1}))"))
    )
    all_slots = (
        slots.select(
            *UNIT_KEYS,
            "dow",
            "band",
            "expected",
            "area_km2",
            _heat(),
            F.expr("true AS has_forecast"),
        )
        .join(mapped_units, UNIT_KEYS, "left")
        .unionByName(missing_slots, allowMissingColumns=True)
        .fillna({"expected": 0.0, "has_forecast": False, "on_map": False})
    )
    scaled_slots = materialize(
        scale_by_category(materialize(all_slots), shares, categories)
    )
    result = scaled_slots.withColumn("density", map_value())
    for metric, value_col in (("count", "expected"), ("density", "density")):
        cap_col = f"{metric}_cap"
        caps = (
            p95_cap(scaled_slots.filter("has_forecast"), per_km2=metric == "density")
            .drop("units")
            .toDF(*VIEW_KEYS, cap_col)
        )
        result = result.join(broadcast_if_small(caps), VIEW_KEYS, "left").fillna(
            1.0, [cap_col]
        )
        result = result.withColumn(
            f"{metric}_shade",
            F.when(F.col("on_map"), colour_intensity(value_col, cap_col)),
        )
    return result


def peak_slots(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the slot with the highest ``expected`` per key, breaking ties by earliest weekday and band."""
    return top_n_per_group(
        slots, keys, [F.desc("expected"), "dow", "band"], 1, "rank"
    ).drop("rank")


def top_peaks(
    slots: DataFrame, group_cols: Sequence[str] = (), count: int = TOP_PEAKS
) -> DataFrame:
    """Return the units with the highest peaks per level and ``group_cols``, with their ``peak_rank``.

    Only one slot per unit is ranked, so the busiest zone cannot fill the whole list.
    """
    order_by = [F.desc("expected"), *display_order()]
    return top_n_per_group(
        peak_slots(slots, [*UNIT_KEYS, *group_cols]),
        ["level", *group_cols],
        order_by,
        count,
        "peak_rank",
    )


def planning_report(scaled_slots: DataFrame, count: int = TOP_PEAKS) -> DataFrame:
    """Return the labelled top peaks per level and category. ``risk`` is set only for ``ALL_CATEGORIES``."""
    risk = round_half_up(
        f"CASE WHEN category = '{ALL_CATEGORIES}' THEN risk_index END"
    ).cast("int")
    return (
        top_peaks(scaled_slots, ["category"], count)
        .withColumns(
            {"zone_label": unit_label(), **slot_labels(SHORT_DAY_NAMES), "risk": risk}
        )
        .select(
            "level",
            "category",
            "peak_rank",
            "unit",
            "zone_label",
            "day_label",
            "band_label",
            "expected",
            "expected_per_km2",
            "risk",
        )
    )
