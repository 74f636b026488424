"""Lazily evaluated standard analyses of one city's input tables."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.units import LEVELS, SLOT_KEYS, UNIT_KEYS
from zonecast.operators import (
    boundaries,
    cleaning,
    features,
    profiles,
    risk,
    series,
    views,
)
from zonecast.operators.span import DateSpan
from zonecast.plans.concurrency import once, together
from zonecast.sources import geojson
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import materialize


class City:
    """Datasets derived from the tables in ``data_dir`` that do not require a fitted model.

    Raw reports are never cached: each scan reads only the columns it needs and aggregates immediately.
    Coarse aggregates are grouped by raw zone name, so name normalization and the alias join run on
    the small result. Aggregates reused by several steps are materialized.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, report_table: str = "incident_reports"
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.report_table = report_table
        self._span = None
        self._measuring = threading.Lock()

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    @once
    def reports(self) -> DataFrame:
        """The raw reports."""
        return self.table(self.report_table)

    @once
    def aliases(self) -> DataFrame:
        """The lookup table of zone name corrections."""
        return self.table("zone_aliases")

    @once
    def holidays(self) -> DataFrame:
        """The holiday calendar."""
        return self.table("holidays")

    @once
    def incidents(self) -> DataFrame:
        """The cleaned incidents."""
        return cleaning.clean_incidents(self.reports, self.aliases)

    @once
    def usable_reports(self) -> DataFrame:
        """The rows of ``incidents`` before ``raw_zone`` is resolved to a canonical name."""
        return cleaning.usable_reports(self.reports)

    @property
    def span(self) -> DateSpan:
        """The date range of the cleaned incidents."""
        return self._measure_span(self.usable_reports)

    def _measure_span(
        self, table: DataFrame, date_expr: str = "event_date"
    ) -> DateSpan:
        """Compute and cache the date span. Passing an aggregate that retains the dates avoids a report scan."""
        with self._measuring:
            self._span = self._span or DateSpan.of(table, date_expr)
        return self._span

    def weekly_counts(self, *keys: str) -> DataFrame:
        """Return counts by ``zone_name``, complete week and ``keys``, with one row per raw zone name."""
        totals = materialize(
            self.usable_reports.groupBy("raw_zone", "week_start", *keys).agg(
                F.expr("sum(qty) AS n"),
                F.expr("array(min(event_date), max(event_date)) AS ends"),
            )
        )
        span = self._measure_span(totals.selectExpr("explode(ends) AS event_date"))
        return cleaning.apply_aliases(
            series.trim_partial_week(totals, span), self.aliases
        )

    @once
    def spelled_counts(self) -> DataFrame:
        """Counts by raw zone name, complete week, weekday and band. The same scan provides the date span."""
        totals = materialize(
            series.total_by(
                self.usable_reports, "raw_zone", "week_start", "dow", "band"
            )
        )
        return series.trim_partial_week(
            totals, self._measure_span(totals, series.SLOT_DATE)
        )

    def _by_zone_name(self, raw_zone_counts: DataFrame) -> DataFrame:
        """Resolve zone names and rename ``n`` to ``qty``, so the counts can be re-aggregated like incidents."""
        return cleaning.apply_aliases(raw_zone_counts, self.aliases).withColumnRenamed(
            "n", "qty"
        )

    @once
    def slot_counts(self) -> DataFrame:
        """Counts per complete week and slot."""
        return materialize(
            series.total_by(
                self._by_zone_name(self.spelled_counts), "week_start", *SLOT_KEYS
            )
        )

    def daily_series(self, levels: Sequence[str] = LEVELS) -> DataFrame:
        """Return gap-filled daily series for the units of the given levels."""
        source_df = self.usable_reports
        if "zone" in levels:
            source_df = self._by_zone_name(
                series.total_by(source_df, "raw_zone", "district", "event_date")
            )
        totals = materialize(series.unit_daily_totals(source_df, levels))
        covers_all_dates = "city" in levels or "zone" in levels
        return series.densify_daily(
            totals, self._measure_span(totals) if covers_all_dates else self.span
        )

    @once
    def daily_lags(self) -> DataFrame:
        """Every daily series with its lags, trailing means and split."""
        return features.daily_lags(self.daily_series(), self.span)

    @once
    def tallies(self) -> DataFrame:
        """The trailing twelve-month aggregates used to build all profiles."""
        raw_zone_counts = profiles.aggregate_recent_incidents(
            self.usable_reports, self.span, zone="raw_zone"
        )
        return materialize(cleaning.apply_aliases(raw_zone_counts, self.aliases))

    @once
    def zone_profiles(self) -> DataFrame:
        """One profile per zone."""
        return profiles.zone_profile(self.tallies)

    @once
    def shares(self) -> DataFrame:
        """The category shares of every zone and district."""
        return materialize(profiles.category_shares(self.tallies))

    @once
    def zone_layer(self) -> DataFrame:
        """The current zone map layer."""
        return boundaries.zone_layer(
            geojson.zone_features(self.table("zone_boundary_files"))
        )

    @once
    def district_layer(self) -> DataFrame:
        """The current district map layer."""
        return boundaries.district_layer(
            geojson.district_features(self.table("district_boundary_files"))
        )

    def unmatched_names(self, zones: DataFrame) -> DataFrame:
        """Return zone names found in either the incidents or the given map layer, but not both."""
        name_counts = cleaning.apply_aliases(
            self.usable_reports.groupBy("raw_zone").count(), self.aliases
        )
        return boundaries.reconcile_names(name_counts, zones, weight="count")

    @once
    def areas(self) -> DataFrame:
        """The area of every unit in the zone and district layers."""
        return materialize(
            views.union_levels(self.zone_layer, self.district_layer, "area_km2")
        )

    @once
    def baseline(self) -> DataFrame:
        """Next week's historical-mean forecast for every zone slot."""
        raw_zone_counts = self.spelled_counts.groupBy("raw_zone", "dow", "band").agg(
            F.expr("sum(n) AS n")
        )
        counts = cleaning.apply_aliases(raw_zone_counts, self.aliases)
        return materialize(risk.historical_mean(counts, self.span))

    @once
    def district_baseline(self) -> DataFrame:
        """The baseline forecast aggregated by district."""
        return risk.district_sums(self.baseline, profiles.modal_district(self.tallies))

    @once
    def zone_risk(self) -> DataFrame:
        """The zone baseline forecast with its risk index."""
        return risk.risk_index(self.baseline)

    @once
    def district_risk(self) -> DataFrame:
        """The district baseline forecast with a separate, district-level risk index."""
        return risk.district_risk_index(self.district_baseline)

    @once
    def unit_slots(self) -> DataFrame:
        """The zone and district baseline forecasts with areas. Ranking is skipped to avoid two sorts."""
        districts, areas = together(
            self.spark, lambda: self.district_baseline, lambda: self.areas
        )
        slots = views.union_levels(self.baseline, districts, "dow", "band", "expected")
        return materialize(slots.join(areas, UNIT_KEYS, "left"))

    @once
    def ranked_unit_slots(self) -> DataFrame:
        """The rows of ``unit_slots`` with their risk index."""
        zones, districts, areas = together(
            self.spark,
            lambda: self.zone_risk,
            lambda: self.district_risk,
            lambda: self.areas,
        )
        slots = views.union_levels(
            zones, districts, "dow", "band", "expected", "risk_index"
        )
        return slots.join(areas, UNIT_KEYS, "left")

    @once
    def category_slots(self) -> DataFrame:
        """The unit slots broken down by category."""
        slots, categories = together(
            self.spark,
            lambda: self.unit_slots,
            lambda: profiles.category_volume(self.shares),
        )
        return views.scale_by_category(slots, self.shares, categories)
