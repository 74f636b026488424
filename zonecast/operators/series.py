"""Weekly and daily count series. The count ``n`` is always a sum of ``qty``, not a row count.

Counts are computed first, with partial aggregation before the shuffle. Each zone then has at most
one row per period regardless of its volume, so downstream steps have no hot keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import BANDS_PER_DAY, SLOTS_PER_WEEK, date_literal
from zonecast.functions.units import LEVELS, SLOT_KEYS, UNIT_KEYS, explode_units
from zonecast.operators.span import DateSpan
from zonecast.sources.workspace import spread

# SQL expression for the calendar date of a weekly slot count.
SLOT_DATE = "date_add(week_start, dow)"


def trim_partial_week(table: DataFrame, span: DateSpan) -> DataFrame:
    """Drop the trailing partial week, whose low counts would look like a decline."""
    return table.filter(f"week_start <= {date_literal(span.last_complete_week)}")


def total_by(incidents: DataFrame, *keys: str) -> DataFrame:
    """Sum ``qty`` as ``n`` for each combination of ``keys`` that has incidents."""
    return incidents.groupBy(*keys).agg(F.expr("sum(qty) AS n"))


def weekly_slot_counts(incidents: DataFrame, span: DateSpan) -> DataFrame:
    """Return incident counts per complete week and slot."""
    return total_by(trim_partial_week(incidents, span), "week_start", *SLOT_KEYS)


def zone_weekly_totals(counts: DataFrame) -> DataFrame:
    """Roll up finer-grained counts by zone and week."""
    return counts.groupBy("zone_name", "week_start").agg(F.expr("sum(n) AS n"))


def daily_totals(incidents: DataFrame) -> DataFrame:
    """Return citywide daily counts, including the trailing partial week."""
    return total_by(incidents, "event_date")


def unit_daily_totals(
    incidents: DataFrame, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Return daily counts per unit, using the district recorded on each report."""
    unit_incidents = incidents.select(
        explode_units(*levels), "event_date", "qty"
    ).filter("unit IS NOT NULL")
    return total_by(unit_incidents, *UNIT_KEYS, "event_date")


def fill_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    step_expr: str,
    length: int,
    series_count: int = 0,
) -> DataFrame:
    """Zero-fill each series so it has a count ``n`` at every ``step`` from 0 to ``length`` - 1.

    ``step_expr`` must give each row of a series a unique index in that range. ``reported`` flags
    the input rows in the result, and each of them generates the zero rows up to the next one.
    Only the sparse rows are shuffled, and the result stays partitioned by ``keys``, so windows
    over it need no further shuffle. Passing ``series_count`` scales the number of partitions with
    the number of series, which bounds the rows those windows sort per task.
    """
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY own_step)"
    return (
        spread(
            counts.selectExpr(*keys, f"int({step_expr}) AS own_step", "n"),
            *keys,
            rows=series_count * length,
        )
        .selectExpr(
            "*",
            f"if(row_number() OVER {window} = 1, 0, own_step) AS first_step",
            f"lead(own_step, 1, {length}) OVER {window} - 1 AS last_step",
        )
        .selectExpr("*", "explode(sequence(first_step, last_step, 1)) AS step")
        .selectExpr(
            *keys,
            "step",
            "if(step = own_step, n, 0) AS n",
            "step = own_step AS reported",
        )
    )


def densify_slots(
    slot_counts: DataFrame, first_week: date | None, weeks: int
) -> DataFrame:
    """Build a dense panel of ``weeks`` weeks from ``first_week`` for every slot of every input zone.

    ``slot_counts`` is read twice.
    """
    start_date = date_literal(first_week)
    zone_count = slot_counts.select("zone_name").distinct().count()
    step_expr = f"(datediff(week_start, {start_date}) + dow) * {BANDS_PER_DAY} + band"
    return fill_gaps(
        slot_counts, ["zone_name"], step_expr, weeks * SLOTS_PER_WEEK, zone_count
    ).selectExpr(
        f"date_add({start_date}, 7 * int(step DIV {SLOTS_PER_WEEK})) AS week_start",
        "zone_name",
        f"int(step % {SLOTS_PER_WEEK} DIV {BANDS_PER_DAY}) AS dow",
        f"step % {BANDS_PER_DAY} AS band",
        "n",
    )


def densify_daily(unit_totals: DataFrame, span: DateSpan) -> DataFrame:
    """Zero-fill each unit's daily series over the whole span. ``unit_totals`` is read twice."""
    first_date = date_literal(span.first_date)
    unit_count = unit_totals.select(*UNIT_KEYS).distinct().count()
    return fill_gaps(
        unit_totals,
        UNIT_KEYS,
        f"datediff(event_date, {first_date})",
        span.days,
        unit_count,
    ).selectExpr(*UNIT_KEYS, f"date_add({first_date}, step) AS event_date", "n")


def last_days(table: DataFrame, span: DateSpan, days: int) -> DataFrame:
    """Filter to rows in the last ``days`` days of the span."""
    return table.filter(
        f"event_date > date_sub({date_literal(span.last_date)}, {days})"
    )
