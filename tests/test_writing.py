"""Tests that partitioned tables are written without a sort."""

import time

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import aliases, day, make_report, reports, rows
from zonecast.operators import cleaning
from zonecast.plans.incremental import replace_years
from zonecast.sources import datasets
from zonecast.sources.store import Store
from zonecast.sources.writing import MAX_OPEN_FILES_KEY, write_partitioned
from zonecast.streaming.inbox import replay


@pytest.fixture
def unsorted_writes(spark, monkeypatch):
    """Record the partition columns of each write that enables concurrent file writers and so needs no sort."""
    original_save = DataFrameWriter.save
    partition_columns = []

    def record_partition_columns(writer, *args, **kwargs):
        if int(spark.conf.get(MAX_OPEN_FILES_KEY)):
            partition_columns.append(kwargs["partitionBy"])
        return original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", record_partition_columns)
    return partition_columns


def test_write_starts_before_task_reads_all_rows(spark, tmp_path):
    def append_sentinel_once_partitions_exist(batches):
        for batch in batches:
            yield batch
        for _ in range(600):
            if len(list(tmp_path.glob("**/side=*"))) == 2:
                yield pa.record_batch({"id": [-1]}, schema=batch.schema)
                return
            time.sleep(0.1)

    df = spark.range(200_000, numPartitions=1).mapInArrow(
        append_sentinel_once_partitions_exist, "id bigint"
    )
    write_partitioned(
        df.selectExpr("id", "pmod(id, 2) AS side"), f"{tmp_path}/out", ["side"]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 200_001
    assert spark.conf.get(MAX_OPEN_FILES_KEY) == "0"


def test_no_rows_are_lost_when_partitions_exceed_max_open_files(spark, tmp_path):
    df = spark.range(200, numPartitions=1).selectExpr("id", "id % 40 AS side")
    write_partitioned(df, f"{tmp_path}/out", ["side"])
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(df)


def test_replay_writes_without_sort(spark, tmp_path, unsorted_writes):
    assert len(list(replay(spark.range(30), "id", f"{tmp_path}/inbox", 3))) == 3
    assert rows(spark.read.parquet(f"{tmp_path}/inbox"), "id") == rows(spark.range(30))
    assert unsorted_writes == [["wave"]]


def test_invalid_reports_are_quarantined_without_sort(spark, tmp_path, unsorted_writes):
    typed_df = cleaning.to_typed_incidents(
        reports(spark, [make_report(), make_report(fecha=None)]), aliases(spark)
    )
    targets = datasets.INCIDENTS, datasets.UNUSABLE_REPORTS
    with Store(spark, str(tmp_path)).update() as update:
        update.replace_either(typed_df, "event_date IS NOT NULL", *targets)
    assert [update.read(dataset).count() for dataset in targets] == [1, 1]
    assert unsorted_writes == [["part", "quarter"]]


def test_years_are_replaced_without_sort(spark, tmp_path, unsorted_writes):
    store = Store(spark, str(tmp_path))
    download_df = reports(
        spark, [make_report(source_year=year) for year in (2024, 2023)]
    )
    replace_years(store, download_df, aliases(spark), "original")
    assert rows(store.read(datasets.INCIDENTS_BY_YEAR), "source_year") == [
        (2023,),
        (2024,),
    ]
    assert unsorted_writes == [["part"]]


def test_incidents_are_partitioned_by_quarter_without_sort(spark, unsorted_writes):
    dates = [day(200), day(0), day(201)]
    incidents_df = cleaning.clean_incidents(
        reports(spark, [make_report(fecha=date) for date in dates]), aliases(spark)
    )
    assert rows(datasets.INCIDENTS.stage(incidents_df), "event_date") == [
        (date,) for date in sorted(dates)
    ]
    assert unsorted_writes == [["quarter"]]
