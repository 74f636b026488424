"""End-to-end tests for the CLI commands that update stored tables. All inputs are synthetic."""

from tests.builders import day, make_report, reports, rows, nth_week_start
from zonecast import cli
from zonecast.sources import datasets, tables
from zonecast.sources.store import Store


def test_train_requires_complete_prepared_data(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["train", "--prepared", f"{tmp_path}/none", "--output", f"{tmp_path}/out"]
        )
        == 1
    )
    assert "has no finished metadata" in capsys.readouterr().err


def test_lookups_are_read_from_csv_by_column_name(spark, tmp_path):
    (tmp_path / "holidays.csv").write_text("kind,holiday\nfixed,2024-01-02\n")
    assert rows(
        tables.read_lookup(spark, f"{tmp_path}/holidays.csv", tables.HOLIDAY_SCHEMA)
    ) == [(day(1),)]
    assert rows(tables.read_lookup(spark, None, tables.HOLIDAY_SCHEMA)) == []


def test_merge_refresh_and_stream(spark, tmp_path, capsys):
    inbox = f"{tmp_path}/inbox"
    reports(spark, [make_report(barrio="old", fecha=day(6))]).write.parquet(inbox)
    (tmp_path / "aliases.csv").write_text("zone_name,alias_name\nNEW,OLD\n")

    def run(command, *args):
        output = f"{tmp_path}/{command}"
        common_args = ["--aliases", f"{tmp_path}/aliases.csv", "--output", output]
        assert cli.main([command, *args, *common_args]) == 0
        return rows(Store(spark, output).read(datasets.SLOT_COUNTS))

    expected = [(nth_week_start(0), "NEW", 6, 0, 1)]
    for _ in range(2):
        assert run("merge", "--reports", inbox, "--delivery", "7") == expected
    assert capsys.readouterr().out == "Delivery 7 was already merged.\n"
    assert run("refresh", "--reports", inbox) == expected
    assert run("stream", "slot-counts", "--inbox", inbox) == expected


def test_quality_stream_ingests_plain_csv_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for office in ("north", "south"):
        (tmp_path / "inbox" / f"{office}_2024.csv").write_text(
            "barrio,franja,fecha\nA,1,2024-01-01\nA,99\n"
        )
        path_args = ["--inbox", f"{tmp_path}/inbox", "--output", f"{tmp_path}/out"]
        assert cli.main(["stream", "quality", *path_args]) == 0
    assert rows(Store(spark, f"{tmp_path}/out").read(datasets.YEARLY_QUALITY)) == [
        (2024, 2, 4, 2, 0, 2, 2, 50)
    ]


def test_quality_stream_counts_empty_and_hidden_files_once(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, text in {
        "empty_2023.csv": "",
        "_north_2024.csv": "barrio\nA\n",
        "_SUCCESS": "",
    }.items():
        (tmp_path / "inbox" / name).write_text(text)
        assert (
            cli.main(
                [
                    "stream",
                    "quality",
                    "--inbox",
                    f"{tmp_path}/inbox",
                    "--output",
                    f"{tmp_path}/out",
                ]
            )
            == 0
        )
    counters = Store(spark, f"{tmp_path}/out").read(datasets.YEARLY_QUALITY)
    assert rows(counters, "source_year", "files", "total_rows") == [
        (2023, 1, 0),
        (2024, 1, 1),
    ]


def test_query_writes_full_result(spark, data_root, tmp_path):
    args = [
        "query",
        "rejected_reports",
        "--data",
        f"{data_root}/sf0.001",
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main(args) == 0
    quality = cli.available_queries()["quality_report"](
        spark, f"{data_root}/sf0.001"
    ).first()
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == quality.total_rows - quality.kept_rows
    )
