"""Queries that backfill the streaming jobs from the stored tables.

Rows are replayed into an input directory in a few batches, in arrival order. After each batch, the job
restarts from its checkpoint, processes the new data and stops.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources import datasets
from zonecast.sources.store import Store
from zonecast.sources.tables import INPUT_SCHEMAS, read_table
from zonecast.sources.workspace import new_scratch_path
from zonecast.streaming import jobs
from zonecast.streaming.inbox import read_inbox, replay

BACKFILL_BATCHES = 3


def _backfill(
    spark: SparkSession, data_dir: str, table: str, order_by: str, job: Callable
) -> str:
    """Run a streaming job over an entire input table and return its output directory."""
    root = new_scratch_path(spark, "stream")
    input_dir = f"{root}/inbox"
    output_dir = f"{root}/output"
    for _ in replay(
        read_table(spark, data_dir, table), order_by, input_dir, BACKFILL_BATCHES
    ):
        jobs.await_queries(
            job(read_inbox(spark, input_dir, INPUT_SCHEMAS[table]), folder=output_dir)
        )
    return output_dir


def _backfill_reports(spark: SparkSession, data_dir: str, job: Callable) -> str:
    aliases = read_table(spark, data_dir, "zone_aliases")
    return _backfill(
        spark,
        data_dir,
        "incident_reports",
        "received_at",
        partial(job, aliases=aliases),
    )


def stream_clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports as they arrive and append them to the clean incident table."""
    return jobs.read_current_incidents(
        spark, _backfill_reports(spark, data_dir, jobs.clean_reports)
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily city, district and zone counts, including late-arriving reports."""
    store = Store(spark, _backfill_reports(spark, data_dir, jobs.daily_totals))
    return store.read(datasets.RUNNING_DAILY_TOTALS)


def stream_weekly_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update weekly slot counts and flag complete weeks."""
    return jobs.read_current_slot_counts(
        Store(spark, _backfill_reports(spark, data_dir, jobs.weekly_slot_counts))
    )


def stream_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each zone's change score and alert status as weeks complete."""
    return Store(spark, _backfill_reports(spark, data_dir, jobs.change_alerts)).read(
        datasets.CHANGE_SCORES
    )


def stream_csv_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the data quality counts for each source year as report files arrive."""
    store = Store(
        spark,
        _backfill(spark, data_dir, "incident_csv_files", "file_id", jobs.csv_quality),
    )
    return store.read(datasets.YEARLY_QUALITY)
