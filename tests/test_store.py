"""Tests for the store, workspace helpers and incremental update jobs."""

from types import SimpleNamespace

import pytest

from tests.builders import (
    aliases,
    day,
    make_df,
    make_report,
    reports,
    rows,
    nth_week_start,
)
from tests.plans import get_physical_plan
from zonecast.plans.incremental import merge_delivery, replace_years
from zonecast.sources import datasets
from zonecast.sources.datasets import Dataset
from zonecast.sources.store import Store
from zonecast.sources.workspace import broadcast_if_small, get_shared_folder

NUMBERS_DATASET = Dataset("numbers", "year int, n bigint", part="year")
WORDS_DATASET = Dataset(
    "words", "word string, parts array<struct<text:string,share:double>>", "json"
)


def test_read_dates_prunes_quarter_partitions(spark, tmp_path):
    dataset = Dataset("days", "event_date date, n bigint", dated_by="event_date")
    with Store(spark, str(tmp_path)).update() as update:
        records = [(None, -1), *((day(i), i) for i in range(1000))]
        assert (
            rows(
                update.replace(
                    dataset, make_df(spark, dataset.schema, records).coalesce(1)
                )
            )
            == records
        )
    # Deliberately corrupt all other quarter partitions so that scanning them would fail.
    for file in tmp_path.glob("**/quarter=*/*.parquet"):
        if file.parent.name not in ("quarter=2024-04-01", "quarter=2024-07-01"):
            file.write_bytes(b"damaged")
    filtered_df = update.read_dates(dataset, day(100), day(200))
    assert "PartitionFilters: [isnotnull(quarter" in get_physical_plan(filtered_df)
    assert rows(filtered_df) == records[101:202]
    assert update.read_dates(dataset, None, None).isEmpty()


def test_failed_update_leaves_store_unchanged(spark, tmp_path):
    words = [("Ñ \n", [("a", None)]), (None, [])]
    with Store(spark, str(tmp_path)).update() as update:
        update.replace(WORDS_DATASET, make_df(spark, WORDS_DATASET.schema, words))
    with pytest.raises(KeyboardInterrupt), Store(
        spark, str(tmp_path)
    ).update() as update:
        update.replace(WORDS_DATASET, make_df(spark, WORDS_DATASET.schema, []))
        update.notes["done"] = True
        raise KeyboardInterrupt
    store = Store(spark, str(tmp_path))
    assert rows(store.read(WORDS_DATASET)) == words[::-1]
    assert store.notes == {}
    assert store.superseded() == [f"{tmp_path}/data/{update.name}"]


def test_replace_parts_overwrites_only_specified_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.update() as update:
        update.replace_parts(
            NUMBERS_DATASET,
            make_df(spark, NUMBERS_DATASET.schema, [(1, 10), (2, 20), (3, 30)]),
            ["1", "2", "3"],
        )
    original_paths = store.paths(NUMBERS_DATASET, ["1"])
    with store.update() as update:
        update.replace_parts(
            NUMBERS_DATASET,
            make_df(spark, NUMBERS_DATASET.schema, [(2, 21)]),
            ["2", "3"],
        )
    assert rows(store.read(NUMBERS_DATASET)) == [(1, 10), (2, 21)]
    assert store.paths(NUMBERS_DATASET, ["1"]) == original_paths
    with pytest.raises(
        ValueError, match="not being replaced"
    ), store.update() as update:
        update.replace_parts(
            NUMBERS_DATASET, make_df(spark, NUMBERS_DATASET.schema, [(1, 11)]), ["2"]
        )


def test_stale_writer_cannot_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    with first_writer.update() as update:
        update.notes["writer"] = 1
    with pytest.raises(FileExistsError), stale_writer.update() as update:
        update.notes["writer"] = 2
    assert Store(spark, str(tmp_path)).notes == {"writer": 1}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize(
    "max_bytes, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, max_bytes, join):
    joined_df = spark.range(10**9).join(
        broadcast_if_small(spark.range(100), max_bytes), "id"
    )
    assert join in get_physical_plan(joined_df)


def test_merge_delivery_is_idempotent_after_interruption(
    spark, tmp_path, stop_before_commit
):
    def merge(delivery_id, records):
        return merge_delivery(
            Store(spark, str(tmp_path)),
            delivery_id,
            reports(spark, records),
            aliases(spark),
        )

    late_records = [make_report(cantidad=-2), make_report(fecha=nth_week_start(9))]
    assert merge(0, [make_report(), make_report()])
    with stop_before_commit():
        merge(1, late_records)
    assert merge(1, late_records)
    assert not merge(1, late_records)
    assert merge(2, [])
    slot_counts_df = Store(spark, str(tmp_path)).read(datasets.DELIVERED_SLOT_COUNTS)
    assert rows(
        slot_counts_df, "week_start", "n", "first_delivery", "last_delivery"
    ) == [
        (nth_week_start(0), 0, 0, 1),
        (nth_week_start(9), 1, 1, 1),
    ]


def test_reissue_overwrites_whole_years_and_rebuilds_series(
    spark, tmp_path, stop_before_commit
):
    def overwrite_years(records, origin="reissue"):
        replace_years(
            Store(spark, str(tmp_path)), reports(spark, records), aliases(spark), origin
        )

    def read_rows(dataset, *columns):
        return rows(Store(spark, str(tmp_path)).read(dataset), *columns)

    overwrite_years(
        [make_report(source_year=year) for year in (2022, 2023, 2024, 2024)], "original"
    )
    reissued_records = [
        make_report(source_year=2023, barrio=None),
        make_report(cantidad=5),
        make_report(source_year=2025, fecha=day(8)),
    ]
    with stop_before_commit():
        overwrite_years(reissued_records)
    assert read_rows(datasets.DAILY_TOTALS) == [(day(0), 4)]
    assert read_rows(datasets.SLOT_COUNTS) == []
    for records in (reissued_records, reissued_records, []):
        overwrite_years(records)
    assert read_rows(datasets.INCIDENTS_BY_YEAR, "source_year", "origin", "qty") == [
        (2022, "original", 1),
        (2024, "reissue", 5),
        (2025, "reissue", 1),
    ]
    assert read_rows(datasets.DAILY_TOTALS) == [(day(0), 6), (day(8), 1)]
    assert read_rows(datasets.SLOT_COUNTS) == [(nth_week_start(0), "A", 0, 0, 6)]
