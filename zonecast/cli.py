"""Command-line interface: ``python -m zonecast COMMAND`` or ``spark-submit zonecast/__main__.py COMMAND``."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from zonecast import queries
from zonecast.functions.calendar import (
    BAND_HOURS,
    BANDS_PER_DAY,
    DAYS_PER_WEEK,
    LOCAL_TIME_ZONE,
)
from zonecast.models.trees import NoTrainingRows
from zonecast.operators.views import ALL_CATEGORIES
from zonecast.plans import (
    briefing,
    bundle,
    incremental,
    prepare,
    publish,
    saved_models,
    scorecard,
)
from zonecast.plans.counts import Counts
from zonecast.session import build_session
from zonecast.sources import datasets, tables
from zonecast.sources.store import Store
from zonecast.streaming import jobs
from zonecast.streaming.inbox import read_inbox

_REPORT_STREAMS = {
    "incidents": jobs.clean_reports,
    "daily-totals": jobs.daily_totals,
    "slot-counts": jobs.weekly_slot_counts,
    "alerts": jobs.change_alerts,
}


def available_queries() -> dict[str, Callable]:
    """Return all built-in queries, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module_info.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries_by_name |= {
                name: query
                for name, query in members
                if query.__module__ == module_info.name
            }
    return {
        name: queries_by_name[name]
        for name in sorted(queries_by_name)
        if not name.startswith("_")
    }


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the input tables and write the prepared datasets."""
    prepared_store = prepare.prepare_tables(spark, args.data, args.output)
    prepared_store.read(datasets.METADATA).show(truncate=200, vertical=True)


def _prepare_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the prepared datasets from folders of CSV and GeoJSON files."""
    aliases_df = tables.read_lookup(spark, args.aliases, tables.ALIAS_SCHEMA)
    prepared_store = prepare.prepare_folders(
        args.reports, args.zones, args.districts, aliases_df, args.output
    )
    prepare.summarize_prepared_datasets(prepared_store).show()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the models on prepared datasets and publish forecasts, alerts and metrics."""
    holidays_df = tables.read_lookup(spark, args.holidays, tables.HOLIDAY_SCHEMA)
    published_store = publish.train_and_publish(
        Store(spark, args.prepared), holidays_df, args.output, args.run_date
    )
    published_store.read(datasets.METRICS).drop("data").show(vertical=True)


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the models on prepared datasets and store them, without forecasting."""
    holidays_df = tables.read_lookup(spark, args.holidays, tables.HOLIDAY_SCHEMA)
    saved_models.fit_and_save(
        Counts.prepared(Store(spark, args.prepared)), holidays_df, args.output
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast from newer prepared or refreshed data with stored models, without refitting."""
    holidays_df = tables.read_lookup(spark, args.holidays, tables.HOLIDAY_SCHEMA)
    counts = Counts.prepared(Store(spark, args.prepared))
    saved_models.roll_forward(
        Store(spark, args.models), counts, holidays_df, args.output
    )


def _bundle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline, from folders of CSV and GeoJSON files to published forecasts."""
    aliases_df = tables.read_lookup(spark, args.aliases, tables.ALIAS_SCHEMA)
    holidays_df = tables.read_lookup(spark, args.holidays, tables.HOLIDAY_SCHEMA)
    published_store = bundle.prediction_bundle(
        args.reports,
        args.zones,
        args.districts,
        aliases_df,
        holidays_df,
        args.output,
        args.run_date,
    )
    bundle.list_published(published_store).show()


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the shift-planning report for a published forecast."""
    briefing.planning_report(Store(spark, args.published), args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a published forecast as spreadsheet-ready CSV into a new folder."""
    briefing.export_csv(Store(spark, args.published), args.output)


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a JSON snapshot of all zone and district forecasts for one weekday and band (default: now)."""
    now = datetime.now(ZoneInfo(LOCAL_TIME_ZONE))
    dow = now.weekday() if args.dow is None else args.dow
    band = now.hour // BAND_HOURS if args.band is None else args.band
    stores = Store(spark, args.published), Store(spark, args.prepared)
    snapshot_df = briefing.map_snapshot(
        *stores, dow, band, args.category, per_km2=not args.counts
    )
    snapshot_df.write.json(args.output, ignoreNullFields=False)


def _views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all map views, the weekly footprints and the city timeline for a published forecast."""
    briefing.publish_map_views(
        Store(spark, args.published), Store(spark, args.prepared), args.output
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a published forecast against a newer Parquet download of its source reports."""
    reports_df, download_df = map(
        spark.read.schema(tables.REPORT_SCHEMA).parquet, (args.reports, args.download)
    )
    aliases_df = tables.read_lookup(spark, args.aliases, tables.ALIAS_SCHEMA)
    stores = Store(spark, args.published), Store(spark, args.prepared)
    scorecard_store = scorecard.forecast_scorecard(
        *stores, reports_df, download_df, aliases_df, args.output
    )
    scorecard_store.read(datasets.FORECAST_ERRORS).show()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the stored data for each source year present in a Parquet download."""
    download_df = spark.read.schema(tables.REPORT_SCHEMA).parquet(args.reports)
    aliases_df = tables.read_lookup(spark, args.aliases, tables.ALIAS_SCHEMA)
    incremental.replace_years(
        Store(spark, args.output), download_df, aliases_df, args.origin
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a numbered Parquet delivery into the stored slot counts."""
    reports_df = spark.read.schema(tables.REPORT_SCHEMA).parquet(args.reports)
    aliases_df = tables.read_lookup(spark, args.aliases, tables.ALIAS_SCHEMA)
    if not incremental.merge_delivery(
        Store(spark, args.output), args.delivery, reports_df, aliases_df
    ):
        print(f"Delivery {args.delivery} was already merged.")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table incrementally as Parquet reports, or CSV files for 'quality', arrive in an inbox."""
    if args.table == "quality":
        streaming_queries = jobs.csv_folder_quality(
            spark, args.inbox, args.output, args.interval
        )
    else:
        reports_df = read_inbox(spark, args.inbox, tables.REPORT_SCHEMA)
        aliases_df = tables.read_lookup(spark, args.aliases, tables.ALIAS_SCHEMA)
        streaming_queries = _REPORT_STREAMS[args.table](
            reports_df, aliases_df, args.output, args.interval
        )
    jobs.await_queries(streaming_queries)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query, and show its first rows or write the full result as Parquet."""
    result_df = available_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the paths of the current datasets in an output folder."""
    store = Store(spark, args.output)
    if args.superseded:
        print(*store.superseded(), sep="\n")
        return
    for name, parts in sorted(store.datasets.items()):
        for path in parts.values():
            print(name, f"{store.folder}/{path}", sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "zonecast", description="Incident analytics and forecasting on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = {
        "data": {"required": True, "help": "the folder of input tables"},
        "reports": {"required": True, "help": "where the reports lie"},
        "download": {"required": True, "help": "where the newer reports lie"},
        "zones": {"required": True, "help": "the folder of zone GeoJSON files"},
        "districts": {"required": True, "help": "the folder of district GeoJSON files"},
        "inbox": {"required": True, "help": "the folder into which files arrive"},
        "prepared": {"required": True, "help": "the output folder of 'prepare'"},
        "published": {"required": True, "help": "the output folder of 'train'"},
        "models": {"required": True, "help": "the output folder of 'fit' or 'train'"},
        "output": {"required": True, "help": "the output folder"},
        "aliases": {
            "help": "Parquet or .csv with the columns alias_name and zone_name"
        },
        "holidays": {"help": "Parquet or .csv with the column holiday"},
        "run-date": {
            "type": date.fromisoformat,
            "help": "default: the last date in the data",
        },
        "dow": {
            "type": int,
            "choices": range(DAYS_PER_WEEK),
            "help": "the weekday, Monday being 0",
        },
        "band": {
            "type": int,
            "choices": range(BANDS_PER_DAY),
            "help": "the four-hour block of the day",
        },
        "category": {"default": ALL_CATEGORIES, "help": "default: all incidents"},
        "counts": {"action": "store_true", "help": "show counts instead of densities"},
        "delivery": {
            "required": True,
            "type": int,
            "help": "the delivery's own number",
        },
        "origin": {"default": "reissue", "help": "the label stored with these years"},
        "interval": {
            "help": "keep running, with a batch this often, such as '5 minutes'"
        },
        "superseded": {
            "action": "store_true",
            "help": "list the folders that are no longer used",
        },
    }

    def add_command(
        name: str, handler: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(f"--{flag}", **options[flag])
        return subparser

    add_command("prepare", _prepare, "data", "output")
    add_command(
        "prepare-files",
        _prepare_files,
        "reports",
        "zones",
        "districts",
        "output",
        "aliases",
    )
    add_command("train", _train, "prepared", "output", "holidays", "run-date")
    add_command("fit", _fit, "prepared", "output", "holidays")
    add_command("forecast", _forecast, "models", "prepared", "output", "holidays")
    add_command(
        "bundle",
        _bundle,
        "reports",
        "zones",
        "districts",
        "output",
        "aliases",
        "holidays",
        "run-date",
    )
    add_command("plan", _plan, "published", "output")
    add_command("export", _export, "published", "output")
    add_command(
        "snapshot",
        _snapshot,
        "published",
        "prepared",
        "output",
        "dow",
        "band",
        "category",
        "counts",
    )
    add_command("views", _views, "published", "prepared", "output")
    add_command(
        "score",
        _score,
        "published",
        "prepared",
        "reports",
        "download",
        "output",
        "aliases",
    )
    add_command("refresh", _refresh, "reports", "output", "aliases", "origin")
    add_command("merge", _merge, "reports", "delivery", "output", "aliases")
    add_command("paths", _paths, "output", "superseded")
    stream_parser = add_command(
        "stream", _stream, "inbox", "output", "aliases", "interval"
    )
    stream_parser.add_argument("table", choices=[*_REPORT_STREAMS, "quality"])
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=available_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("--output", help="a new folder for the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(args.master), args)
    except (NoTrainingRows, saved_models.ShortHistory, FileNotFoundError) as error:
        print(f"zonecast: {error}", file=sys.stderr)
        return 1
    return 0
