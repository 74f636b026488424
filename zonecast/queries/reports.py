"""Incident report ingestion, type casting, validation and cleaning."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import audit, boundaries, cleaning, sketches
from zonecast.plans.city import City
from zonecast.sources import datasets, report_csv
from zonecast.sources.deliveries import unpack_files
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import materialize, new_scratch_path


def read_incident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived report files to a scratch directory and load them as one DataFrame of raw strings."""
    extract_dir = unpack_files(
        read_table(spark, data_dir, "incident_csv_files"),
        new_scratch_path(spark, "report_files"),
    )
    return report_csv.read_incident_csv(spark, extract_dir).drop("file_name")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report file's missing columns, unknown columns and valid record count."""
    return audit.csv_file_audit(read_table(spark, data_dir, "incident_csv_files"))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast report columns to their target types without dropping any rows."""
    return cleaning.coerce_types(City(spark, data_dir).reports, carry=["report_id"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid reports by rejection reason and quarantine them for correction."""
    reports = City(spark, data_dir).reports
    datasets.REJECTED_REPORTS.stage(cleaning.rejected_reports(reports))
    return cleaning.quality_report(reports)


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid reports with their raw values and rejection reasons."""
    return cleaning.rejected_reports(City(spark, data_dir).reports)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw zone name to its canonical name by normalizing it and applying aliases."""
    city = City(spark, data_dir)
    return cleaning.normalize_names(city.reports, city.aliases)


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean incident table."""
    return datasets.INCIDENTS.stage(City(spark, data_dir).incidents)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the preparation job's metadata so a download can be validated before the job runs."""
    city = City(spark, data_dir)
    raw_names = city.usable_reports.select("raw_zone").distinct()
    canonical_names = materialize(cleaning.apply_aliases(raw_names, city.aliases))
    unmatched = boundaries.reconcile_names(canonical_names, city.zone_layer)
    summary = audit.dataset_summary(
        canonical_names, cleaning.quality_report(city.reports), unmatched, city.span
    )
    return summary.select(*datasets.METADATA.columns)


def timestamp_to_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report's arrival timestamp to its local day of week and time band."""
    return cleaning.timestamp_to_slot(
        City(spark, data_dir).reports, "received_at"
    ).select(
        "report_id",
        "local_date",
        "local_hour",
        "dow",
        "band",
        "day_label",
        "band_label",
    )


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reporting delay, which indicates when a week's counts become reliable."""
    city = City(spark, data_dir)
    incidents = cleaning.clean_incidents(
        city.reports, city.aliases, carry=["received_at"]
    )
    return sketches.approx_reporting_delay(incidents)


def reissue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which weekly zone counts would change if a newer download were applied."""
    city = City(spark, data_dir)
    return audit.reissue_revisions(
        city.reports, city.table("incident_reissues"), city.aliases
    )
