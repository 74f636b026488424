"""Convert slot predictions to a 0-100 risk index for zones and districts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import BANDS_PER_DAY, SLOTS_PER_WEEK, date_literal
from zonecast.functions.rounding import round_half_up, rounded_ratio
from zonecast.functions.units import SLOT_KEYS
from zonecast.operators.ranking import with_group_position, with_position
from zonecast.operators.series import fill_gaps
from zonecast.operators.span import DateSpan

# Inclusive lower bounds of the high and mid tiers, applied to the index rounded to an integer.
HIGH_RISK_THRESHOLD = 75
MID_RISK_THRESHOLD = 40


def historical_mean(counts: DataFrame, span: DateSpan) -> DataFrame:
    """Compute the baseline forecast: each slot's mean over all weeks of the span, floored at 0.

    ``counts`` contains the complete weeks at slot grain or finer. Weeks without incidents are
    counted in the denominator, so the dense panel is never built.
    """
    totals = counts.groupBy(*SLOT_KEYS).agg(F.expr("greatest(sum(n), 0) AS n"))
    return (
        fill_gaps(
            totals, ["zone_name"], f"dow * {BANDS_PER_DAY} + band", SLOTS_PER_WEEK
        )
        .selectExpr(
            "zone_name",
            f"int(step DIV {BANDS_PER_DAY}) AS dow",
            f"step % {BANDS_PER_DAY} AS band",
            f"{date_literal(span.forecast_week)} AS week_start",
            f"try_divide(n, {span.weeks}) AS pred",
            "n",
        )
        .withColumn("expected", rounded_ratio("n", str(span.weeks), 2))
        .drop("n")
    )


def _percentile_rank() -> Column:
    return rounded_ratio("100 * position", "population - 1", 1)


def _risk_tier() -> Column:
    risk = round_half_up("risk_index")
    return (
        F.when(risk >= HIGH_RISK_THRESHOLD, "high")
        .when(risk >= MID_RISK_THRESHOLD, "mid")
        .otherwise("low")
    )


def _with_risk_index(slots: DataFrame, order_by: list[str | Column]) -> DataFrame:
    return (
        with_position(slots, order_by)
        .withColumn("risk_index", _percentile_rank())
        .withColumnRenamed("position", "slot_order")
        .drop("population")
    )


def risk_index(predictions: DataFrame) -> DataFrame:
    """Add each slot's ``slot_order`` by ascending ``pred``, its ``risk_index`` and its ``risk_tier``.

    The index is the position scaled to 0-100. Equal predictions get different positions.
    """
    return _with_risk_index(predictions, ["pred", *SLOT_KEYS]).withColumn(
        "risk_tier", _risk_tier()
    )


def risk_tier_backtest(scored: DataFrame) -> DataFrame:
    """Sum actual incidents per holdout week and risk tier under the baseline and model rankings.

    ``scored`` has ``n``, ``baseline`` and ``pred`` per week and slot, and is read several times.
    """
    rankings = scored.selectExpr(
        "week_start",
        *SLOT_KEYS,
        "n",
        "stack(2, 'baseline', greatest(baseline, 0D), 'model', pred) AS (ranking, pred)",
    )
    totals = (
        with_group_position(rankings, ["ranking", "week_start"], ["pred", *SLOT_KEYS])
        .withColumn("risk_index", _percentile_rank())
        .groupBy("week_start", _risk_tier().alias("risk_tier"))
        .agg(
            F.expr("count_if(ranking = 'model') AS slots"),
            *(
                F.expr(f"sum(n) FILTER (WHERE ranking = '{name}') AS {name}_n")
                for name in ("baseline", "model")
            ),
        )
    )
    week_total = "sum(model_n) OVER (PARTITION BY week_start)"
    return totals.selectExpr(
        "*",
        *(
            f"try_divide({name}_n, {week_total}) AS {name}_share"
            for name in ("baseline", "model")
        ),
    )


def district_sums(zone_slots: DataFrame, zone_districts: DataFrame) -> DataFrame:
    """Sum the zones' rounded ``expected`` values per district slot without accumulating floating-point error.

    Zones with no district in ``zone_districts`` are grouped under a null district key.
    """
    return (
        zone_slots.join(
            zone_districts.select("zone_name", "district"), "zone_name", "left"
        )
        .groupBy("district", "dow", "band", "week_start")
        .agg(
            F.expr("count(*) AS zone_count"),
            F.expr("sum(bigint(rint(expected * 100))) / 100 AS expected"),
        )
    )


def district_risk_index(district_slots: DataFrame) -> DataFrame:
    """Add a risk index by ranking district slots against each other, independently of zone indexes."""
    order_by = ["expected", F.asc_nulls_last("district"), "dow", "band"]
    return _with_risk_index(district_slots, order_by).drop("slot_order")


def district_rollup(zone_slots: DataFrame, zone_districts: DataFrame) -> DataFrame:
    """Aggregate zone slots to districts and add the district-level risk index."""
    return district_risk_index(district_sums(zone_slots, zone_districts))
