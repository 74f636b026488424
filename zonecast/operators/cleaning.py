"""Parse raw reports into clean incidents and compute data quality metrics for dropped rows.

Reports have no unique key, so they are not deduplicated. The row-level transformations are stateless
and work on both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions import calendar
from zonecast.functions.names import fold_name
from zonecast.functions.parsing import (
    parse_iso_date,
    number,
    unless_missing,
    whole_number,
)
from zonecast.functions.rounding import rounded_ratio
from zonecast.operators.skew import join_salted
from zonecast.sources.workspace import (
    MAX_BROADCAST_BYTES,
    materialize,
    estimate_size_bytes,
)

INCIDENT_COLUMNS = [
    "event_date",
    "event_hour",
    "band",
    "dow",
    "week_start",
    "category",
    "subcategory",
    "weapon",
    "motorbike",
    "zone_name",
    "district",
    "lat",
    "lon",
    "qty",
]

# Failure conditions for typed reports. A report can fail more than one check.
_QUALITY_CHECKS = {
    "no_date": "event_date IS NULL",
    "no_zone": "raw_zone IS NULL",
    "bad_hour": "(event_hour BETWEEN 0 AND 23) IS NOT TRUE",
}
_INVALID_CONDITION = " OR ".join(_QUALITY_CHECKS.values())
_VALID_HOUR = f"if({_QUALITY_CHECKS['bad_hour']}, NULL, event_hour)"
_STREAM_SALTS = 16

QUALITY_COUNTERS = ["total_rows", *_QUALITY_CHECKS, "kept_rows"]
HAS_VALID_COORDINATES = "abs(lat) <= 90 AND abs(lon) <= 180"


def coerce_types(reports: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse raw fields into typed columns without dropping rows. ``carry`` columns pass through unchanged.

    A missing or unparseable quantity defaults to 1. A coordinate of 0 means unknown and becomes null.
    """
    zero = F.lit(0.0)
    # Emit the date and hour through a generator so they are parsed once. With plain columns, Spark
    # would inline the parsing expressions into every filter that references them.
    date_and_hour = F.struct(
        parse_iso_date("fecha").alias("event_date"),
        number("franja").alias("event_hour"),
    )
    return reports.select(
        *carry,
        F.inline(F.array(date_and_hour)),
        unless_missing("barrio").alias("raw_zone"),
        whole_number("comuna").alias("district"),
        unless_missing("tipo").alias("category"),
        unless_missing("subtipo").alias("subcategory"),
        unless_missing("uso_arma").alias("weapon"),
        unless_missing("uso_moto").alias("motorbike"),
        F.nullif(number("latitud"), zero).alias("lat"),
        F.nullif(number("longitud"), zero).alias("lon"),
        F.coalesce(whole_number("cantidad"), F.expr("1L")).alias("qty"),
    )


def filter_valid(typed_reports: DataFrame) -> DataFrame:
    """Keep typed reports that have a date, a zone and an hour from 0 to 23."""
    return typed_reports.filter(f"NOT ({_INVALID_CONDITION})")


def add_time_slots(typed_reports: DataFrame) -> DataFrame:
    """Add the day of week, time band and week start date to each report."""
    return typed_reports.withColumns(
        {
            "dow": F.expr("weekday(event_date)"),
            "band": calendar.band("event_hour"),
            "week_start": calendar.week_start("event_date"),
        }
    )


def apply_aliases(
    typed_reports: DataFrame, aliases: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Normalize ``raw_zone`` into ``folded`` and resolve it to ``zone_name`` with a single alias lookup.

    This join does not handle skew and is intended for data aggregated by ``raw_zone``. Use
    ``resolve_report_zones`` for individual reports.
    """
    alias_lookup = aliases.selectExpr("alias_name AS folded", "zone_name", *also_on)
    return (
        typed_reports.withColumn("folded", fold_name("raw_zone"))
        .join(alias_lookup, ["folded", *also_on], "left")
        .withColumn("zone_name", F.expr("coalesce(zone_name, folded)"))
    )


def resolve_report_zones(
    reports: DataFrame, aliases: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Apply zone aliases to individual typed reports, which may be heavily skewed by zone.

    An alias table of up to ``max_bytes`` is broadcast to avoid shuffling the reports. Otherwise, each
    distinct ``raw_zone`` is counted and resolved once, then joined back with salting based on its row
    count. Streams cannot be counted in advance, so they use a fixed number of salts.
    """
    if estimate_size_bytes(aliases) <= max_bytes:
        return apply_aliases(reports, F.broadcast(aliases))
    row_struct = F.struct(*reports.columns)
    if reports.isStreaming:
        salted_reports = reports.withColumn(
            "salt", F.pmod(F.hash(row_struct), F.lit(_STREAM_SALTS))
        )
        replicated_aliases = aliases.withColumn(
            "salt", F.explode(F.lit(list(range(_STREAM_SALTS))))
        )
        return apply_aliases(
            salted_reports, replicated_aliases.hint("merge"), also_on=["salt"]
        ).drop("salt")
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("raw_zone").alias("spelling")
    raw_zone_counts = apply_aliases(
        reports.groupBy("raw_zone").agg(F.count("*").alias("n_rows")), aliases
    )
    zone_lookup = materialize(
        raw_zone_counts.select(join_key, "folded", "zone_name", "n_rows")
    )
    return join_salted(
        reports.select("*", join_key), zone_lookup, "spelling", row_struct
    ).drop("spelling", "n_rows")


def usable_reports(reports: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return valid, typed reports with time slot columns, leaving ``raw_zone`` unresolved.

    Aggregating by ``raw_zone`` before ``apply_aliases`` normalizes fewer names and avoids a skewed join.
    """
    return add_time_slots(filter_valid(coerce_types(reports, carry)))


def clean_incidents(
    reports: DataFrame, aliases: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return valid reports with canonical zone names."""
    return resolve_report_zones(usable_reports(reports, carry), aliases).select(
        *carry, *INCIDENT_COLUMNS
    )


def to_typed_incidents(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Convert all reports to the incident schema. Invalid reports have a null date, hour or zone."""
    typed_reports = add_time_slots(
        coerce_types(reports).withColumn("event_hour", F.expr(_VALID_HOUR))
    )
    return resolve_report_zones(typed_reports, aliases).select(*INCIDENT_COLUMNS)


def aggregate_reports(reports: DataFrame) -> DataFrame:
    """Sum ``qty`` and count reports, including invalid ones, by raw zone, date and band start hour.

    The result supports the same filtering, time slot assignment and quality checks as typed reports.
    """
    band_start_hour = (calendar.band(_VALID_HOUR) * calendar.BAND_HOURS).alias(
        "event_hour"
    )
    by_band = coerce_types(reports).groupBy("raw_zone", "event_date", band_start_hour)
    return by_band.agg(F.expr("sum(qty) AS qty"), F.expr("count(*) AS reports"))


def apply_download(reports: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Merge in a newer download, replacing existing reports for every ``source_year`` it contains."""
    replaced_years = new_reports.selectExpr("collect_set(source_year)").scalar()
    return reports.filter(
        ~F.array_contains(replaced_years, F.col("source_year"))
    ).unionByName(new_reports)


def filter_valid_coordinates(incidents: DataFrame) -> DataFrame:
    """Keep incidents whose latitude and longitude are both non-null and in range."""
    return incidents.filter(HAS_VALID_COORDINATES)


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Return invalid reports with their original columns and a ``reasons`` array of failed checks."""
    reason_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _QUALITY_CHECKS.items()
    )
    return (
        coerce_types(reports, carry=reports.columns)
        .filter(_INVALID_CONDITION)
        .select(
            *reports.columns, F.expr(f"array_compact(array({reason_exprs})) AS reasons")
        )
    )


def dropped_pct() -> Column:
    """Compute the percentage of dropped reports from ``total_rows`` and ``kept_rows``."""
    return rounded_ratio("100 * (total_rows - kept_rows)", "total_rows", 2)


def quality_report(reports: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count total reports, failures per check and valid reports, optionally grouped by ``group_cols``."""
    return count_quality_issues(coerce_types(reports, carry=group_cols), group_cols)


def count_quality_issues(
    df: DataFrame, group_cols: Sequence[str] = (), also_kept: int = 0, weight: str = "1"
) -> DataFrame:
    """Compute the ``quality_report`` counters for typed reports.

    ``also_kept`` is the number of valid reports outside ``df`` to add to ``total_rows`` and ``kept_rows``.
    For pre-aggregated input, ``weight`` is a SQL expression for the number of reports per row.
    """

    def count_where(condition: str) -> str:
        return f"coalesce(sum(if({condition}, {weight}, 0)), 0)"

    return (
        df.groupBy(*group_cols)
        .agg(
            F.expr(f"{count_where('true')} + {also_kept} AS total_rows"),
            *(
                F.expr(f"{count_where(check)} AS {name}")
                for name, check in _QUALITY_CHECKS.items()
            ),
            F.expr(
                f"{count_where(f'NOT ({_INVALID_CONDITION})')} + {also_kept} AS kept_rows"
            ),
        )
        .withColumn("dropped_pct", dropped_pct())
    )


def normalize_names(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each distinct raw zone name with its canonical name and report count."""
    raw_zone_counts = (
        coerce_types(reports)
        .filter("raw_zone IS NOT NULL")
        .groupBy("raw_zone")
        .agg(F.expr("count(*) AS reports"))
    )
    return apply_aliases(raw_zone_counts, aliases).selectExpr(
        "raw_zone", "folded", "zone_name", "zone_name != folded AS aliased", "reports"
    )


def timestamp_to_slot(
    table: DataFrame, timestamp_col: str, time_zone: str = calendar.LOCAL_TIME_ZONE
) -> DataFrame:
    """Add the local time, date, hour, day of week, band and labels for a timezone-naive UTC timestamp."""
    return (
        table.withColumn(
            "local_time",
            F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp_col),
        )
        .selectExpr(
            "*", "date(local_time) AS local_date", "hour(local_time) AS local_hour"
        )
        .withColumns(
            {"dow": F.expr("weekday(local_date)"), "band": calendar.band("local_hour")}
        )
        .withColumns(calendar.slot_labels())
    )
