"""Check that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import time
from pathlib import Path

import pytest

from tests.builders import (
    aliases,
    day,
    make_df,
    generate_dirty_reports,
    make_report,
    reports,
    rows,
    nth_week_start,
)
from zonecast.operators import cleaning, series
from zonecast.sources import datasets
from zonecast.sources.files import HadoopFiles
from zonecast.sources.store import Store
from zonecast.sources.tables import REPORT_FILE_SCHEMA, REPORT_SCHEMA
from zonecast.streaming import jobs
from zonecast.streaming.inbox import read_inbox


class StreamHarness:
    """Run a streaming job against an inbox directory, processing one file per micro-batch."""

    def __init__(self, spark, root: Path, job):
        self.spark, self.job = spark, job
        self.inbox = str(root / "inbox")
        self.output = str(root / "output")

    def run(self, *batches: list[dict]) -> Store:
        for records in batches:
            reports(self.spark, records).coalesce(1).write.mode("append").parquet(
                self.inbox
            )
        stream_df = read_inbox(self.spark, self.inbox, REPORT_SCHEMA, max_batch_bytes=1)
        jobs.await_queries(self.job(stream_df, aliases(self.spark), self.output))
        return Store(self.spark, self.output)


def test_every_report_is_either_cleaned_or_rejected(spark, tmp_path):
    records = generate_dirty_reports(300, 40)
    stream = StreamHarness(spark, tmp_path, jobs.clean_reports)
    stream.run(records[200:], records[:50])
    stream.run(records[50:200])
    expected_df = cleaning.clean_incidents(
        reports(spark, records), aliases(spark), carry=["report_id", "source_year"]
    )
    assert rows(jobs.read_current_incidents(spark, stream.output)) == rows(expected_df)
    assert (
        spark.read.parquet(f"{stream.output}/rejected").count()
        == len(records) - expected_df.count()
    )


def test_batches_are_applied_exactly_once_despite_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, stop_before_commit
):
    records = generate_dirty_reports(300, 90)
    stream = StreamHarness(spark, tmp_path, jobs.daily_totals)
    original_rename = HadoopFiles.rename

    def commit_then_fail(*args):
        original_rename(*args)
        raise InterruptedError("stopped after the commit")

    stream.run(records[:100])
    with stop_before_commit():
        stream.run(records[100:200])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after the commit"
    ):
        patch.setattr(HadoopFiles, "rename", commit_then_fail)
        stream.run()
    store = stream.run(records[200:], [make_report(barrio=None)])
    expected_df = series.unit_daily_totals(
        cleaning.clean_incidents(reports(spark, records), aliases(spark))
    )
    assert rows(store.read(datasets.RUNNING_DAILY_TOTALS)) == rows(expected_df)


def test_resume_fails_when_checkpoint_is_missing(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, jobs.daily_totals)
    with Store(spark, stream.output).update() as update:
        update.notes["batch"] = 3
    with pytest.raises(FileNotFoundError, match="lost its progress"):
        stream.run([make_report()])


def test_week_completes_on_sunday_and_still_accepts_late_reports(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, jobs.weekly_slot_counts)
    columns = ("week_start", "dow", "n", "complete")
    assert rows(
        jobs.read_current_slot_counts(stream.run([make_report()])), *columns
    ) == [(nth_week_start(0), 0, 1, False)]
    updated_df = jobs.read_current_slot_counts(
        stream.run([make_report(fecha=day(6))], [make_report()])
    )
    assert rows(updated_df, *columns) == [
        (nth_week_start(0), 0, 2, True),
        (nth_week_start(0), 6, 1, True),
    ]


def test_stale_scores_are_removed_as_windows_advance(spark, tmp_path):
    def make_sunday_reports(zone, weeks, quantity):
        return [
            make_report(barrio=zone, fecha=day(7 * week + 6), cantidad=quantity)
            for week in weeks
        ]

    def read_scores(store):
        return rows(
            store.read(datasets.CHANGE_SCORES), "zone_name", "as_of_week", "direction"
        )

    stream = StreamHarness(spark, tmp_path, jobs.change_alerts)
    assert read_scores(stream.run([make_report(cantidad=0)])) == []
    store = stream.run(
        make_sunday_reports("A", range(16), 10)
        + make_sunday_reports("B", range(12), 10)
        + make_sunday_reports("B", [15], 90)
    )
    assert read_scores(store) == [
        ("A", nth_week_start(15), "steady"),
        ("B", nth_week_start(15), "rising"),
    ]
    assert read_scores(stream.run(make_sunday_reports("A", range(16, 20), 10))) == [
        ("A", nth_week_start(19), "steady")
    ]


def test_duplicate_files_are_counted_but_not_reprocessed_on_restart(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "output")
    files_df = make_df(
        spark,
        REPORT_FILE_SCHEMA,
        [(1, "a.csv", 2023, "fecha\n2024-01-01"), (2, "b.csv", 2024, "")],
    )
    for has_new_files in (True, True, False):
        if has_new_files:
            files_df.write.mode("append").parquet(inbox)
        jobs.await_queries(
            jobs.csv_quality(read_inbox(spark, inbox, REPORT_FILE_SCHEMA), output)
        )
    assert rows(Store(spark, output).read(datasets.YEARLY_QUALITY)) == [
        (2023, 2, 2, 0, 2, 2, 0, 100),
        (2024, 2, 0, 0, 0, 0, 0, None),
    ]


def test_running_stream_detects_hidden_and_empty_files_without_other_input(
    spark, tmp_path
):
    def read_counts():
        return rows(
            Store(spark, f"{tmp_path}/out").read(datasets.YEARLY_QUALITY),
            "files",
            "total_rows",
        )

    (tmp_path / "inbox").mkdir()
    active_queries = jobs.csv_folder_quality(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/out", "1 second"
    )
    try:
        for name, text in {
            "_north_2024.csv": "barrio\nA\n",
            "empty_2024.csv": "",
        }.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(tmp_path / "inbox" / name)
        deadline = time.monotonic() + 120
        while read_counts() != [(2, 1)] and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        for query in active_queries:
            query.stop()
    assert read_counts() == [(2, 1)]
