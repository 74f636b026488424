"""Risk rankings, map views, records and exports derived from next week's baseline forecast."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.units import SLOT_KEYS, UNIT_KEYS, zone_unit
from zonecast.operators import profiles, records, sketches, views
from zonecast.plans.city import City
from zonecast.plans.concurrency import together
from zonecast.sources import datasets, spreadsheets
from zonecast.sources.workspace import materialize, new_scratch_path

FRIDAY = 4
NIGHT_BAND = 5


def risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's expected count, citywide 0-100 risk index and risk tier."""
    return City(spark, data_dir).zone_risk.drop("pred")


def approx_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each slot's risk index to within one point, avoiding an exact ranking."""
    return sketches.approx_risk_index(City(spark, data_dir).baseline)


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up zone forecasts to districts and compute a separate district-level risk index."""
    return City(spark, data_dir).district_risk.drop("week_start")


def enrich_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per zone with its profile, area and weekly count and risk matrices."""
    city = City(spark, data_dir)
    slots, zone_profiles = together(
        spark, lambda: city.zone_risk, lambda: city.zone_profiles
    )
    return datasets.ZONES.stage(
        records.enrich_zones(slots, zone_profiles, city.zone_layer)
    )


def enrich_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per district with its member zones, profile, area and weekly count and risk matrices."""
    city = City(spark, data_dir)
    slots = city.district_risk
    members = records.district_members(
        city.baseline, profiles.modal_district(city.tallies)
    )
    district_profiles = profiles.district_profile(city.tallies)
    enriched = records.enrich_districts(
        slots, members, district_profiles, city.district_layer
    )
    return datasets.DISTRICTS.stage(enriched)


def list_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones and districts that have a forecast, in display order, with labels and areas."""
    return views.list_units(City(spark, data_dir).unit_slots)


def scale_within_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the weekly slot forecasts of each zone and district by its own peak slot."""
    city = City(spark, data_dir)
    districts = city.district_baseline
    slots = views.union_levels(city.baseline, districts, "dow", "band", "expected")
    return views.scale_within_unit(slots)


def scale_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each slot's forecast by category, as a count and as a density."""
    return City(spark, data_dir).category_slots.select(
        *UNIT_KEYS, "category", "dow", "band", "expected", "expected_per_km2"
    )


def slot_snapshot(
    spark: SparkSession,
    data_dir: str,
    dow: int = FRIDAY,
    band: int = NIGHT_BAND,
    category: str = views.ALL_CATEGORIES,
    per_km2: bool = True,
) -> DataFrame:
    """Return the forecast for every zone and district in a single slot (Friday night by default)."""
    city = City(spark, data_dir)
    slots = city.ranked_unit_slots
    shares = profiles.category_shares(city.tallies)
    return views.slot_snapshot(slots, shares, city.areas, dow, band, category, per_km2)


def p95_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p95 cap of the density colour scale for every map view."""
    return views.p95_cap(City(spark, data_dir).category_slots)


def approx_p95_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p95 cap of the density colour scale for every map view."""
    return sketches.approx_p95_cap(City(spark, data_dir).category_slots)


def capped_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the 0-1 colour intensity of each mapped zone and district in every map view."""
    city = City(spark, data_dir)
    return views.capped_intensity(materialize(city.category_slots), city.areas)


def peak_slot_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's slot with the highest expected count next week."""
    peaks = views.peak_slots(City(spark, data_dir).zone_risk, ["zone_name"])
    return peaks.select(*SLOT_KEYS, "week_start", "expected", "risk_index")


def top_peak_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by next week's peak slot, with risk index and density."""
    city = City(spark, data_dir)
    top_peaks = views.top_peaks(city.zone_risk.select(*zone_unit(), "*"))
    return views.with_density(
        top_peaks.join(city.zone_layer, "zone_name", "left")
    ).select("peak_rank", *SLOT_KEYS, "expected", "risk_index", "expected_per_km2")


def export_slot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every zone and district slot as spreadsheet-ready CSV, one export per level."""
    city = City(spark, data_dir)
    output_dir = new_scratch_path(spark, "slot_csv")
    spreadsheets.write_slot_csv(
        city.ranked_unit_slots, city.span.forecast_week, output_dir
    )
    return spreadsheets.read_slot_csv(spark, output_dir)


def export_category_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the slots as spreadsheet-ready CSV, one export per level and category."""
    city = City(spark, data_dir)
    output_dir = new_scratch_path(spark, "category_csv")
    slots = views.drop_all_categories_rows(city.category_slots)
    spreadsheets.write_slot_csv(
        slots, city.span.forecast_week, output_dir, by_category=True
    )
    return spreadsheets.read_slot_csv(spark, output_dir, by_category=True)
