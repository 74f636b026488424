"""Unsupervised anomaly detection for zone-weeks.

Change alerts only use four-week totals. This module compares each individual week with a per-zone baseline
estimated from the data, using three signals: volume, category mix and time of day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.rounding import round_half_even
from zonecast.operators import alerts
from zonecast.operators.series import fill_gaps, zone_weekly_totals
from zonecast.operators.span import DateSpan
from zonecast.sources.workspace import materialize, spread

ANOMALY_THRESHOLD = 4.0
# Number of weeks on either side used to estimate a zone's baseline volume.
CONTEXT_WEEKS = 13
SIGNALS = ("volume", "category_mix", "time_of_day")

# Prior strength for each signal's scale estimate, in pseudo-observations (weeks) of pure Poisson noise.
_PRIOR_WEEKS = 50
# Values are clipped to this magnitude so that outliers do not inflate the estimated scale.
_LEARNING_LIMIT = 5

_ZONE_WEEK_KEYS = ["zone_name", "week_start"]


def score_zone_week_anomalies(
    counts: DataFrame, span: DateSpan, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute an anomaly score for every zone and observed week.

    ``counts`` has ``zone_name``, ``week_start``, ``category``, ``band`` and ``n`` for complete weeks.
    The result has a z-score per signal, the combined ``anomaly_score``, the ``main_signal``, and flags for
    whether the score reaches the threshold and whether a change alert would have fired that week.
    """
    unpivot_expr = "stack(2, 'category_mix', category, 'time_of_day', string(band)) AS (signal, bucket)"
    bucket_counts = materialize(
        counts.selectExpr(*_ZONE_WEEK_KEYS, "n", unpivot_expr)
        .groupBy(*_ZONE_WEEK_KEYS, "signal", "bucket")
        .agg(F.expr("sum(n) AS n"))
    )
    totals = materialize(
        zone_weekly_totals(bucket_counts.filter("signal = 'time_of_day'"))
    )
    raw_scores = _volume_z_scores(totals, span).join(
        _mix_z_scores(bucket_counts.filter("n > 0")), _ZONE_WEEK_KEYS, "left"
    )
    directions = alerts.replay_scores(totals, span).select(
        "zone_name",
        F.expr("as_of_week AS week_start"),
        alerts.DEFAULT_RULES.direction().alias("direction"),
    )
    return (
        _combine_signals(_standardise(materialize(raw_scores)))
        .join(directions, _ZONE_WEEK_KEYS, "left")
        .select(
            *_ZONE_WEEK_KEYS,
            "n",
            round_half_even("expected", 1).alias("expected"),
            *(f"{name}_z" for name in SIGNALS),
            "anomaly_score",
            "main_signal",
            F.expr(f"anomaly_score >= {threshold} AS is_anomaly"),
            F.expr("(direction != 'steady') IS TRUE AS alerted"),
        )
    )


def _volume_z_scores(totals: DataFrame, span: DateSpan) -> DataFrame:
    """Score each week's volume against the zone's surrounding weeks, scaled by the volume in other zones.

    The scaling prevents citywide drops, such as holiday weeks, from being flagged. The square-root transform
    stabilises Poisson variance across large and small zones (Anscombe, 1948). Both broadcast tables have one
    row per week.
    """
    steps = F.broadcast(alerts.week_steps(totals.sparkSession, span.observed_weeks))
    city_totals = (
        totals.groupBy("week_start")
        .agg(F.expr("sum(greatest(n, 0)) AS city_n"))
        .join(steps, "week_start")
    )
    frame = f"ROWS BETWEEN {CONTEXT_WEEKS} PRECEDING AND {CONTEXT_WEEKS} FOLLOWING"

    def sum_neighbours(column: str) -> str:
        return f"(sum({column}) OVER (PARTITION BY zone_name ORDER BY step {frame}) - {column})"

    return (
        fill_gaps(
            totals.join(steps, "week_start"),
            ["zone_name"],
            "step",
            len(span.observed_weeks),
        )
        .join(F.broadcast(city_totals), "step")
        .selectExpr(
            "*", "greatest(n, 0) AS own", "city_n - greatest(n, 0) + 1 AS others"
        )
        .withColumn(
            "expected",
            F.expr(
                f"coalesce(try_divide(others * {sum_neighbours('own')}, {sum_neighbours('others')}), own)"
            ),
        )
        .selectExpr(
            *_ZONE_WEEK_KEYS,
            "n",
            "expected",
            "2 * (sqrt(own + 0.375) - sqrt(expected + 0.375)) AS volume",
        )
    )


def _mix_z_scores(bucket_counts: DataFrame) -> DataFrame:
    """Score each week's distribution against the zone's overall distribution with a likelihood-ratio test (G-test).

    The statistic is converted to a z-score with the cube-root transform (Wilson and Hilferty, 1931).
    """
    partition_clause = "PARTITION BY zone_name, signal"
    variance = "(2 / (9 * freedom))"
    z = f"CASE WHEN freedom > 0 THEN (cbrt(greatest(g, 0) / freedom) - 1 + {variance}) / sqrt({variance}) END"
    return (
        spread(bucket_counts, "zone_name")
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause}) AS zone_n",
            f"sum(n) OVER ({partition_clause}, bucket) AS bucket_n",
            f"dense_rank() OVER ({partition_clause} ORDER BY bucket) AS bucket_no",
            f"sum(n) OVER ({partition_clause}, week_start) AS week_n",
        )
        .selectExpr("*", f"max(bucket_no) OVER ({partition_clause}) - 1 AS freedom")
        .groupBy(*_ZONE_WEEK_KEYS, "signal", "freedom")
        .agg(F.expr("2 * sum(n * ln(n / week_n * zone_n / bucket_n)) AS g"))
        .groupBy(*_ZONE_WEEK_KEYS)
        .agg(
            *(
                F.expr(f"max(if(signal = '{name}', {z}, NULL)) AS {name}")
                for name in SIGNALS[1:]
            )
        )
    )


def _standardise(raw_scores: DataFrame) -> DataFrame:
    """Standardise each signal using the mean and standard deviation of weeks with similar expected volume.

    Real counts are overdispersed, while sparse counts are underdispersed. Size classes are log2 buckets,
    so the broadcast table has at most 64 rows.
    """
    bucketed = raw_scores.withColumn("size_class", F.expr("floor(log2(1 + expected))"))
    moments, scores = [], {}
    for name in SIGNALS:
        clipped = f"if(abs({name}) > {_LEARNING_LIMIT}, sign({name}) * {_LEARNING_LIMIT}, {name})"
        n_weeks = f"(count({name}) + {_PRIOR_WEEKS})"
        moments.append(F.expr(f"sum({clipped}) / {n_weeks} AS {name}_mean"))
        moments.append(
            F.expr(
                f"(sum(pow({clipped}, 2)) + {_PRIOR_WEEKS}) / {n_weeks} AS {name}_square"
            )
        )
        scale = f"sqrt(greatest({name}_square - pow({name}_mean, 2), 1))"
        scores[f"{name}_z"] = round_half_even(
            f"coalesce(({name} - {name}_mean) / {scale}, 0)", 2
        )
    class_stats = bucketed.groupBy("size_class").agg(*moments)
    return bucketed.join(F.broadcast(class_stats), "size_class").withColumns(scores)


def _combine_signals(scored: DataFrame) -> DataFrame:
    """Combine the z-scores using their Euclidean norm. Volume is two-sided, and the mix signals are one-sided."""
    magnitudes = {name: F.expr(f"greatest({name}_z, 0D)") for name in SIGNALS} | {
        "volume": F.abs("volume_z")
    }
    signal_structs = [
        F.struct(value.alias("value"), F.lit(name).alias("name"))
        for name, value in magnitudes.items()
    ]
    norm = F.sqrt(sum(value * value for value in magnitudes.values()))
    return scored.withColumns(
        {
            "anomaly_score": F.round(norm, 2),
            "main_signal": F.greatest(*signal_structs)["name"],
        }
    )
