"""Preparation job that transforms raw reports and boundary files into analysis-ready datasets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.units import SLOT_KEYS
from zonecast.operators import audit, boundaries, cleaning, profiles, series
from zonecast.operators.span import DateSpan
from zonecast.plans.concurrency import together
from zonecast.sources import datasets, geojson
from zonecast.sources.report_csv import read_incident_csv
from zonecast.sources.store import Snapshot, Store, Transaction
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import materialize, repartition_if_small
from zonecast.sources.writing import small_tasks

_VALID_REPORT_CONDITION = (
    "event_date IS NOT NULL AND event_hour IS NOT NULL AND zone_name IS NOT NULL"
)


def prepare_dataset(
    reports: DataFrame,
    aliases: DataFrame,
    zone_files: DataFrame,
    district_files: DataFrame,
    output_dir: str,
    commit_metadata: dict | None = None,
) -> Store:
    """Write cleaned incidents, count series, profiles, map layers and metadata to a store.

    All outputs are committed atomically with ``commit_metadata``, so a rerun replaces all of them and
    an interrupted run leaves the previous outputs intact.
    """
    spark = reports.sparkSession
    store = Store(spark, output_dir)
    with store.update() as txn:
        (counts, span), zones = together(
            spark,
            lambda: _write_incident_datasets(
                txn, cleaning.to_typed_incidents(reports, aliases)
            ),
            lambda: _write_map_layers(txn, zone_files, district_files),
        )
        invalid_reports = txn.read(datasets.UNUSABLE_REPORTS).withColumnRenamed(
            "zone_name", "raw_zone"
        )
        valid_count = counts.selectExpr("coalesce(sum(incident_rows), 0)").first()[0]
        unmatched = boundaries.reconcile_names(counts, zones, weight="incident_rows")
        unmatched = txn.replace(datasets.UNMATCHED_NAMES, unmatched)
        summary = audit.dataset_summary(
            counts,
            cleaning.count_quality_issues(invalid_reports, also_kept=valid_count),
            unmatched,
            span,
        )
        txn.replace(datasets.METADATA, summary)
        txn.notes = commit_metadata or {}
    return store


def prepare_tables(spark: SparkSession, data_dir: str, output_dir: str) -> Store:
    """Run ``prepare_dataset`` on the input tables in ``data_dir``."""
    reports = repartition_if_small(
        read_table(spark, data_dir, "incident_reports"), "report_id"
    )
    reference_tables = (
        "zone_aliases",
        "zone_boundary_files",
        "district_boundary_files",
    )
    return prepare_dataset(
        reports,
        *(read_table(spark, data_dir, name) for name in reference_tables),
        output_dir,
    )


def prepare_folders(
    report_dir: str,
    zone_dir: str,
    district_dir: str,
    aliases: DataFrame,
    output_dir: str,
    commit_metadata: dict | None = None,
) -> Store:
    """Run ``prepare_dataset`` on directories of raw CSV and GeoJSON files."""
    spark = aliases.sparkSession
    reports, zones, districts = together(
        spark,
        lambda: read_incident_csv(spark, report_dir),
        lambda: geojson.read_boundary_files(spark, zone_dir),
        lambda: geojson.read_boundary_files(spark, district_dir),
    )
    return prepare_dataset(
        reports, aliases, zones, districts, output_dir, commit_metadata
    )


def summarize_prepared_datasets(snapshot: Snapshot) -> DataFrame:
    """Read back each prepared dataset's row count and control total. Layers are parsed as boundary files."""

    def read_layer(dataset: datasets.FeatureLayer, parse) -> DataFrame:
        boundary_files = geojson.read_boundary_files(
            snapshot.spark, *snapshot.paths(dataset)
        )
        return boundaries.count_parts(
            boundaries.filter_valid_features(parse(boundary_files))
        )

    snapshot.require(datasets.METADATA)
    total_sources = {
        "clean_incidents": (snapshot.read(datasets.INCIDENTS), "qty"),
        "weekly_slot_counts": (snapshot.read(datasets.SLOT_COUNTS), "n"),
        "daily_totals": (snapshot.read(datasets.DAILY_TOTALS), "n"),
        "zone_profile": (snapshot.read(datasets.ZONE_PROFILES), "total_12m"),
        "district_profile": (snapshot.read(datasets.DISTRICT_PROFILES), "total_12m"),
        "zone_layer": (
            read_layer(datasets.ZONE_LAYER, geojson.zone_features),
            "points",
        ),
        "district_layer": (
            read_layer(datasets.DISTRICT_LAYER, geojson.district_features),
            "points",
        ),
    }
    summaries = (
        df.selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"coalesce(sum({column}), 0) AS total",
        )
        for name, (df, column) in total_sources.items()
    )
    metadata = snapshot.read(datasets.METADATA).select(
        F.struct("date_min", "date_max", "total_rows", "dropped_pct")
    )
    return (
        reduce(DataFrame.union, summaries)
        .withColumn("facts", metadata.scalar())
        .select("dataset", "row_count", "total", "facts.*")
    )


def write_count_series(txn: Transaction, incidents: DataFrame) -> DateSpan:
    """Overwrite the daily totals and weekly slot counts, and return their date span."""
    span = DateSpan.of(
        txn.replace(datasets.DAILY_TOTALS, series.daily_totals(incidents))
    )
    with small_tasks(incidents):
        txn.replace(datasets.SLOT_COUNTS, series.weekly_slot_counts(incidents, span))
    return span


def _write_incident_datasets(
    txn: Transaction, typed_reports: DataFrame
) -> tuple[DataFrame, DateSpan]:
    """Write the incident datasets and return counts by zone, date and band, with their date span.

    Reports are parsed once, and the same write quarantines the invalid ones. Observed metrics would be
    simpler, but they double-count tasks that are retried after executor loss.
    """
    txn.replace_either(
        typed_reports,
        _VALID_REPORT_CONDITION,
        datasets.INCIDENTS,
        datasets.UNUSABLE_REPORTS,
    )
    incidents = txn.read(datasets.INCIDENTS)
    aggs = F.expr("sum(qty) AS qty"), F.expr("count(*) AS incident_rows")
    with small_tasks(incidents):
        counts = materialize(
            incidents.groupBy("event_date", "week_start", *SLOT_KEYS).agg(*aggs)
        )
    span = write_count_series(txn, counts)
    recent_incidents = txn.read_dates(
        datasets.INCIDENTS, span.first_of_last(profiles.PROFILE_DAYS), span.last_date
    )
    recent_totals = materialize(
        profiles.aggregate_recent_incidents(recent_incidents, span)
    )
    together(
        txn.spark,
        lambda: txn.replace(
            datasets.ZONE_PROFILES, profiles.zone_profile(recent_totals)
        ),
        lambda: txn.replace(
            datasets.DISTRICT_PROFILES, profiles.district_profile(recent_totals)
        ),
    )
    return counts, span


def _write_map_layers(
    txn: Transaction, zone_files: DataFrame, district_files: DataFrame
) -> DataFrame:
    features = materialize(geojson.parse_all_features(zone_files, district_files))
    txn.replace(datasets.BOUNDARY_PROBLEMS, boundaries.list_rejected_features(features))
    txn.replace(datasets.DISTRICT_LAYER, boundaries.district_layer(features))
    return txn.replace(datasets.ZONE_LAYER, boundaries.zone_layer(features))
