"""Test that slot aggregation scales to more incidents by adding tasks rather than increasing task size."""

import pytest
from pyspark.sql import functions as F

from tests.builders import MONDAY, aliases, make_df, reports, rows
from zonecast.operators import series
from zonecast.plans.incremental import replace_years
from zonecast.plans.prepare import prepare_dataset
from zonecast.sources import datasets, tables, writing
from zonecast.sources.store import Store

NUM_ZONES = 250
NUM_SLOTS = NUM_ZONES * 120 * 7 * 6


def one_report_per_slot(spark):
    """Generate one synthetic report per slot, regular enough to compress to a few bytes per row."""
    slots_df = spark.range(NUM_SLOTS, numPartitions=1).selectExpr(
        "2024 AS source_year",
        f"concat('ZONE ', id % {NUM_ZONES}) AS barrio",
        f"string(id DIV {NUM_ZONES} % 6 * 4) AS franja",
        f"string(date_add('{MONDAY}', int(id DIV {NUM_ZONES * 6}))) AS fecha",
        "string(-34 - pmod(hash(id), 1000) / 1000) AS latitud",
    )
    return reports(spark, []).unionByName(slots_df, allowMissingColumns=True)


def refreshed(download, folder):
    store = Store(download.sparkSession, folder)
    replace_years(store, download, aliases(store.spark), "original")
    return store


def prepared(download, folder):
    empty_boundaries = make_df(download.sparkSession, tables.BOUNDARY_FILE_SCHEMA, [])
    return prepare_dataset(
        download,
        aliases(download.sparkSession),
        empty_boundaries,
        empty_boundaries,
        folder,
    )


def max_partition_rows(table, partition_col):
    return (
        table.select(partition_col.alias("place"))
        .groupBy("place")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("job", [refreshed, prepared])
def test_no_single_task_aggregates_most_slots(spark, tmp_path, monkeypatch, job):
    original_slot_counts = series.weekly_slot_counts
    max_partition_sizes = []

    def spy_slot_counts(incidents, span):
        max_partition_sizes.append(
            max_partition_rows(incidents, F.spark_partition_id())
        )
        return original_slot_counts(incidents, span)

    monkeypatch.setattr(series, "weekly_slot_counts", spy_slot_counts)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    counts = job(one_report_per_slot(session), str(tmp_path)).read(datasets.SLOT_COUNTS)
    assert rows(counts.groupBy("n").count()) == [(1, NUM_SLOTS)]
    assert max(max_partition_sizes) < NUM_SLOTS / 2
    assert max_partition_rows(counts, F.input_file_name()) < NUM_SLOTS / 2


def test_session_config_is_restored_after_failed_aggregation(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), writing.small_tasks(spark.range(10**7)):
        raise InterruptedError
    assert spark.conf.getAll == original_conf
