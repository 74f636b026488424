"""Approximate metrics from fixed-size, mergeable sketches, for datasets too large to sort or enumerate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import LOCAL_TIME_ZONE
from zonecast.functions.units import SLOT_KEYS, UNIT_KEYS, explode_units
from zonecast.operators.cleaning import filter_valid_coordinates, timestamp_to_slot
from zonecast.operators.views import CAP_PERCENT, VIEW_KEYS, map_value

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
# Number of quantile buckets for the risk index, giving a maximum error of about 0.25 points.
INDEX_STEPS = 200
# A sketch of 2**14 hashes counts distinct values with a standard error below 1%.
DISTINCT_SKETCH_BITS = 14
DELAY_PERCENTILES = (50, 90, 99)


def approx_risk_index(predictions: DataFrame) -> DataFrame:
    """Estimate the risk index to within one point without sorting. Tied slots share their lowest index."""
    quantiles = ", ".join(
        f"{(step + 0.5) / INDEX_STEPS}D" for step in range(INDEX_STEPS)
    )
    cut_points = f"percentile_approx(pred, array({quantiles}), {QUANTILE_ACCURACY})"
    distribution = predictions.selectExpr(
        f"struct({cut_points} AS cuts, count(*) AS slots)"
    ).scalar()
    approx_rank = (
        f"scale.slots * size(filter(scale.cuts, cut -> cut < pred)) / {INDEX_STEPS}"
    )
    return predictions.select("*", distribution.alias("scale")).selectExpr(
        *SLOT_KEYS,
        "expected",
        f"least(100 * {approx_rank} / greatest(scale.slots - 1, 1), 100D) AS approx_index",
    )


def approx_p95_cap(
    scaled: DataFrame, percentile: int = CAP_PERCENT, per_km2: bool = True
) -> DataFrame:
    """Estimate the upper limit of each view's colour scale without sorting the view's units."""
    cap_expr = f"percentile_approx(map_value, {percentile / 100}D, {QUANTILE_ACCURACY})"
    return (
        scaled.select(*VIEW_KEYS, map_value(per_km2))
        .groupBy(*VIEW_KEYS)
        .agg(
            F.expr("count(*) AS units"),
            F.expr(f"coalesce(nullif({cap_expr}, 0D), 1D) AS approx_cap"),
        )
    )


def approx_reporting_delay(
    incidents: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Estimate percentiles of the delay in hours from incident to ``received_at``, per zone and citywide."""
    received_hour = "local_hour + minute(local_time) / 60 + double(extract(SECOND FROM local_time)) / 3600"
    delay_hours = (
        f"24 * datediff(local_date, event_date) + {received_hour} - event_hour"
    )
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in DELAY_PERCENTILES)
    return (
        timestamp_to_slot(incidents, "received_at", time_zone)
        .selectExpr("zone_name", f"{delay_hours} AS delay")
        .select(explode_units("city", "zone"), "delay")
        .groupBy(*UNIT_KEYS)
        .agg(
            F.expr("count(*) AS reports"),
            F.expr(
                f"percentile_approx(delay, array({quantiles}), {QUANTILE_ACCURACY}) AS hours"
            ),
        )
        .selectExpr(
            *UNIT_KEYS,
            "reports",
            *(
                f"hours[{index}] AS p{percentile}_hours"
                for index, percentile in enumerate(DELAY_PERCENTILES)
            ),
        )
    )


def approx_distinct_locations(incidents: DataFrame) -> DataFrame:
    """Estimate the number of distinct incident coordinates in each unit.

    Rows are sketched once, and the sketches are merged for each level. A theta sketch keeps the smallest
    hashes, so its estimate is unaffected by row order or duplicates.
    """
    merged_sketch = f"theta_union_agg(sketch, {DISTINCT_SKETCH_BITS})"
    return (
        filter_valid_coordinates(incidents)
        .groupBy("zone_name", "district")
        .agg(
            F.expr("count(*) AS located_rows"),
            F.expr(
                f"theta_sketch_agg(xxhash64(lat, lon), {DISTINCT_SKETCH_BITS}) AS sketch"
            ),
        )
        .select(explode_units("city", "district", "zone"), "located_rows", "sketch")
        .filter("unit IS NOT NULL")
        .groupBy(*UNIT_KEYS)
        .agg(
            F.expr("sum(located_rows) AS located_rows"),
            F.expr(f"theta_sketch_estimate({merged_sketch}) AS approx_locations"),
        )
    )
