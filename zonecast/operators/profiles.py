"""Incident profiles for each zone and district over the last twelve months.

``aggregate_recent_incidents`` reduces the incidents to a few rows per zone in one pass. The other
functions re-aggregate that result, so its keys need not be unique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import BANDS_PER_DAY
from zonecast.functions.rounding import round_half_up, rounded_ratio
from zonecast.functions.units import UNIT_KEYS, explode_units
from zonecast.operators.ranking import with_position
from zonecast.operators.series import last_days
from zonecast.operators.span import DateSpan

# The latest date plus the preceding 365 days.
PROFILE_DAYS = 366
TOP_CATEGORIES = 4
# The only value treated as true in the weapon and motorbike columns.
YES = "SI"

PROFILE_COLUMNS = [
    "total_12m",
    "top_categories",
    "category_share",
    "weapon_pct",
    "motorbike_pct",
    "band_counts",
]

_FLAGS = ("weapon", "motorbike")
_BAND_SUMS = [f"band_{band}" for band in range(BANDS_PER_DAY)]
_SUM_COLUMNS = ["n", *(f"{flag}_n" for flag in _FLAGS), *_BAND_SUMS]
_BAND_COUNTS = (
    f"array({', '.join(f'sum({name})' for name in _BAND_SUMS)}) AS band_counts"
)


def aggregate_recent_incidents(
    incidents: DataFrame,
    span: DateSpan,
    days: int = PROFILE_DAYS,
    zone: str = "zone_name",
) -> DataFrame:
    """Sum recent incidents by zone, district and category: overall, per flag and per band."""
    return (
        last_days(incidents, span, days)
        .groupBy(zone, "district", "category")
        .agg(
            F.expr("count(*) AS incident_rows"),
            F.expr("sum(qty) AS n"),
            *(
                F.expr(f"sum(if({flag} = '{YES}', qty, 0)) AS {flag}_n")
                for flag in _FLAGS
            ),
            *(
                F.expr(f"sum(if(band = {band}, qty, 0)) AS band_{band}")
                for band in range(BANDS_PER_DAY)
            ),
        )
    )


def _sum_by_category(aggregates: DataFrame, keys: list[str]) -> DataFrame:
    """Sum counts by key and category, and add each key's ``total``, including the null category."""
    return (
        aggregates.groupBy(*keys, "category")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS))
        .selectExpr("*", f"sum(n) OVER (PARTITION BY {', '.join(keys)}) AS total")
    )


def _explode_units(aggregates: DataFrame) -> DataFrame:
    return aggregates.select("*", explode_units("zone", "district")).filter(
        "unit IS NOT NULL"
    )


def _build_profile(aggregates: DataFrame, key: str) -> DataFrame:
    non_null_filter = "FILTER (WHERE category IS NOT NULL)"
    sorted_categories = (
        f"sort_array(collect_list(struct(-n, category, pct)) {non_null_filter})"
    )
    top_categories = f"slice({sorted_categories}, 1, {TOP_CATEGORIES})"
    return (
        _sum_by_category(aggregates, [key])
        .withColumns(
            {
                "share": rounded_ratio("n", "total", 4),
                "pct": rounded_ratio("100 * n", "total", 1),
            }
        )
        .groupBy(key)
        .agg(
            F.expr("sum(n) AS total_12m"),
            F.expr(
                f"transform({top_categories}, c -> struct(c.category, c.pct)) AS top_categories"
            ),
            F.expr(
                f"sort_array(collect_list(struct(category, share)) {non_null_filter}) AS category_share"
            ),
            *(
                rounded_ratio(f"100 * sum({flag}_n)", "sum(n)", 1).alias(f"{flag}_pct")
                for flag in _FLAGS
            ),
            F.expr(_BAND_COUNTS),
        )
    )


def modal_district(aggregates: DataFrame) -> DataFrame:
    """Return each zone's most frequent district by incident row count, breaking ties by lowest district."""
    return (
        aggregates.groupBy("zone_name", "district")
        .agg(F.expr("sum(if(district IS NULL, 0, incident_rows)) AS ballots"))
        .groupBy("zone_name")
        .agg(
            F.expr("min_by(district, struct(-ballots, district)) AS district"),
            F.expr("max(ballots) AS votes"),
            F.expr("sum(ballots) AS total_votes"),
        )
    )


def zone_profile(aggregates: DataFrame) -> DataFrame:
    """Return each zone's district, total, category mix, weapon and motorbike rates, and band counts."""
    districts = modal_district(aggregates).select("zone_name", "district")
    return districts.join(_build_profile(aggregates, "zone_name"), "zone_name")


def district_profile(aggregates: DataFrame) -> DataFrame:
    """Return the profile metrics per district, using the district recorded on each report."""
    return _build_profile(aggregates.filter("district IS NOT NULL"), "district")


def category_shares(aggregates: DataFrame) -> DataFrame:
    """Return each category's count, share and rank in every zone and district.

    Incidents without a category count in the total only, so shares can sum to less than 1.
    """
    rank_expr = "row_number() OVER (PARTITION BY level, unit ORDER BY n DESC, category)"
    return (
        _sum_by_category(_explode_units(aggregates), UNIT_KEYS)
        .filter("category IS NOT NULL")
        .selectExpr(*UNIT_KEYS, "category", "n", "total AS total_12m")
        .withColumns(
            {
                "share": rounded_ratio("n", "total_12m", 4),
                "category_rank": F.expr(rank_expr),
            }
        )
    )


def flag_rates(aggregates: DataFrame) -> DataFrame:
    """Return weapon and motorbike usage rates per zone and category."""
    return (
        _sum_by_category(aggregates.filter("category IS NOT NULL"), ["zone_name"])
        .select("zone_name", "category", "n", *(f"{flag}_n" for flag in _FLAGS))
        .withColumns(
            {f"{flag}_pct": rounded_ratio(f"100 * {flag}_n", "n", 1) for flag in _FLAGS}
        )
    )


def band_distribution(aggregates: DataFrame) -> DataFrame:
    """Return the six band counts per zone and district, each also as a percentage of the peak band."""
    return (
        _explode_units(aggregates)
        .groupBy(*UNIT_KEYS)
        .agg(F.expr(_BAND_COUNTS))
        .selectExpr("*", "posexplode(band_counts) AS (band, n)")
        .withColumn(
            "pct_of_peak",
            round_half_up("100 * n / greatest(array_max(band_counts), 1)"),
        )
        .drop("band_counts")
    )


def category_volume(shares: DataFrame) -> DataFrame:
    """Rank categories by citywide volume, derived from the rounded zone-level shares."""
    volumes = (
        shares.filter("level = 'zone'")
        .groupBy("category")
        .agg(
            F.expr(
                "sum(bigint(rint(coalesce(share, 0) * 1e4)) * total_12m) AS ten_thousandths"
            )
        )
    )
    return with_position(volumes, [F.desc("ten_thousandths"), "category"]).selectExpr(
        "category",
        "ten_thousandths / 1e4 AS volume",
        "int(position + 1) AS category_rank",
    )
