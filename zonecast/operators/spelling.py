"""Fuzzy matching of misspelled zone names to map names.

If a map name is split into ``k + 1`` segments, ``k`` edits leave at least one intact and near its original
position (Li et al., 2011). Segments serve as blocking keys, so edit distance is computed only for candidate pairs.

Many names share a first or last word, and segments within that word would match them all. Segments need not
cover the whole name, so each map name may skip a prefix or suffix and uses the split with the fewest matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.operators.skew import join_salted
from zonecast.sources.workspace import materialize

MAX_DISTANCE = 3

# The (start, end) ranges that a name's segments may cover, in sixths of its length.
_SEGMENT_RANGES = ((0, 6), (2, 6), (3, 6), (0, 4), (0, 3))


def suggest_aliases(
    unmatched: DataFrame, zones: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Suggest the closest map name within ``max_distance`` edits for each name found only in the incidents.

    Ties are broken by name order, and ``equally_near`` is the number of tied names.
    """
    names = unmatched.filter("side = 'only_in_incidents'").select(
        "zone_name", "incident_rows"
    )
    best_matches = (
        candidate_pairs(names, zones, max_distance)
        .select(
            "zone_name",
            "suggestion",
            F.levenshtein("zone_name", "suggestion", max_distance).alias("distance"),
        )
        .filter("distance >= 0")
        .groupBy("zone_name", "distance")
        .agg(
            F.expr("min(suggestion) AS suggestion"),
            F.expr("count(DISTINCT suggestion) AS equally_near"),
        )
        .groupBy("zone_name")
        .agg(F.expr("min(struct(distance, suggestion, equally_near)) AS best"))
    )
    return names.join(best_matches, "zone_name", "left").selectExpr(
        *names.columns,
        "best.suggestion",
        "best.distance",
        "coalesce(best.equally_near, 0) AS equally_near",
    )


def candidate_pairs(
    names: DataFrame, zones: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return candidate (``zone_name``, ``suggestion``) pairs, a superset of those within ``max_distance`` edits."""
    segment_count = max_distance + 1
    offsets = range(-max_distance, max_distance + 1)
    segment_bounds = ", ".join(
        f"({range_id}, {start * segment_count + (end - start) * index}, {start * segment_count + (end - start) * (index + 1)})"
        for range_id, (start, end) in enumerate(_SEGMENT_RANGES)
        for index in range(segment_count)
    )
    # Edits before an intact segment shift its position; edits after it account for the remaining length difference.
    alignments = ", ".join(
        f"({length_diff}, {shift})"
        for length_diff in offsets
        for shift in offsets
        if abs(shift) + abs(length_diff - shift) < segment_count
    )

    def explode_segments(df: DataFrame, name_col: str) -> DataFrame:
        start, stop = (
            f"int(size * {bound} DIV {6 * segment_count})" for bound in ("low", "high")
        )
        segment = f"struct(size, {start} AS start, substring({name_col}, {start} + shift + 1, {stop} - {start}) AS text)"
        exploded = df.selectExpr(
            "*", f"inline(array({segment_bounds})) AS (stretch, low, high)"
        )
        return exploded.filter(f"size >= 0 AND {start} + shift >= 0").selectExpr(
            name_col, "stretch", f"{segment} AS segment"
        )

    map_names = zones.selectExpr(
        "zone_name AS suggestion", "length(zone_name) AS size", "0 AS shift"
    )
    aligned_names = names.selectExpr(
        "zone_name", f"inline(array({alignments})) AS (growth, shift)"
    )
    map_segments = explode_segments(map_names, "suggestion")
    probes = explode_segments(
        aligned_names.withColumn("size", F.expr("length(zone_name) - growth")),
        "zone_name",
    )
    probes = materialize(probes.drop("stretch").distinct())

    all_segments = probes.selectExpr("segment", "true AS asks").union(
        map_segments.selectExpr("segment", "false")
    )
    segment_stats = materialize(
        all_segments.groupBy("segment").agg(
            F.expr("count_if(asks) AS asked"), F.expr("count(*) AS n_rows")
        )
    )
    selected_segments = (
        join_salted(map_segments, segment_stats, "segment", spread_by="suggestion")
        .groupBy("suggestion", "stretch")
        .agg(
            F.expr(
                "struct(sum(asked) AS meetings, sort_array(collect_set(segment)) AS segments) AS cut"
            )
        )
        .groupBy("suggestion")
        .agg(F.expr("min(cut).segments AS segments"))
        .selectExpr("suggestion", "explode(segments) AS segment")
    )
    return join_salted(
        probes, selected_segments, "segment", spread_by="zone_name", sizes=segment_stats
    ).drop("segment")
