"""Streaming jobs. Each checkpoints under its own output folder and resumes from there.

Reports can arrive months late and must still be counted, so no watermark could close a window and
the state store would grow without bound. The stored table serves as the state instead: each
micro-batch is aggregated independently and merged into the affected monthly partitions. The batch
ID is committed with the data, so a batch replayed after a restart is detected and skipped.

Without an ``interval``, a job processes the available data and stops, which suits scheduled runs.
With a trigger interval, such as "5 minutes", it keeps running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonecast.functions.calendar import date_literal
from zonecast.functions.units import SLOT_KEYS, UNIT_KEYS
from zonecast.operators import alerts, audit, cleaning, series
from zonecast.operators.span import DateSpan
from zonecast.plans.incremental import upsert_counts
from zonecast.sources import datasets
from zonecast.sources.deliveries import Delivery
from zonecast.sources.files import HadoopFiles
from zonecast.sources.store import Snapshot, Store, Transaction
from zonecast.sources.workspace import materialize
from zonecast.streaming.inbox import record_skipped_files, read_file_inbox


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while queries := [query for query in queries if not query.awaitTermination(1)]:
            continue
    finally:
        for query in queries:
            query.stop()


def _build_stream_writer(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def _start_incremental_merge(
    stream: DataFrame,
    folder: str,
    interval: str | None,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[Transaction, DataFrame], None],
) -> list[StreamingQuery]:
    """Aggregate each micro-batch and merge the result into the store in ``folder`` exactly once.

    Spark does not prune columns across ``foreachBatch``, so ``stream`` should select only those needed.
    """
    spark = stream.sparkSession
    if "batch" in Store(spark, folder).notes and not HadoopFiles(spark, folder).names(
        f"{folder}/progress"
    ):
        raise FileNotFoundError(
            f"{folder} has lost its progress, so reports would count twice"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, folder)
        if batch_id <= store.notes.get("batch", -1):
            return
        with store.update() as update:
            merge(update, materialize(aggregate(batch_df)))
            update.notes["batch"] = batch_id

    return [
        _build_stream_writer(stream, f"{folder}/progress", interval)
        .foreachBatch(commit_batch)
        .start()
    ]


def _start_count_merge(
    reports: DataFrame,
    aliases: DataFrame,
    folder: str,
    interval: str | None,
    group_keys: list[str],
    merge: Callable[[Transaction, DataFrame], None],
) -> list[StreamingQuery]:
    """Call ``merge`` with each batch's counts by ``zone_name`` and ``group_keys``, one row per raw zone spelling."""

    def aggregate_counts(batch_df: DataFrame) -> DataFrame:
        raw_zone_counts = series.total_by(batch_df, "raw_zone", *group_keys)
        return cleaning.apply_aliases(raw_zone_counts, aliases).select(
            "zone_name", *group_keys, "n"
        )

    valid_reports = cleaning.usable_reports(reports).select(
        "raw_zone", *group_keys, "qty"
    )
    return _start_incremental_merge(
        valid_reports, folder, interval, aggregate_counts, merge
    )


def _get_stored_span(snapshot: Snapshot) -> DateSpan:
    return DateSpan.from_text(snapshot.notes.get("span", []))


def _extend_span(
    update: Transaction, df: DataFrame, date_expr: str = "event_date"
) -> DateSpan:
    span = _get_stored_span(update).union(DateSpan.of(df, date_expr))
    update.notes["span"] = span.to_text()
    return span


def clean_reports(
    reports: DataFrame, aliases: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append cleaned incidents to ``folder``/incidents and invalid reports to ``folder``/rejected."""
    outputs = {
        "incidents": cleaning.clean_incidents(
            reports, aliases, carry=["report_id", "source_year"]
        ),
        "rejected": cleaning.rejected_reports(reports),
    }
    return [
        _build_stream_writer(stream, f"{folder}/progress/{name}", interval).start(
            f"{folder}/{name}", "parquet"
        )
        for name, stream in outputs.items()
    ]


def read_current_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the incidents that ``clean_reports`` has committed so far."""
    output_exists = "incidents" in HadoopFiles(spark, folder).names(folder)
    return datasets.STREAMED_INCIDENTS.read(
        spark, *([f"{folder}/incidents"] if output_exists else [])
    )


def daily_totals(
    reports: DataFrame, aliases: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the daily counts at city, district and zone level."""

    def merge(update: Transaction, counts: DataFrame) -> None:
        totals = series.unit_daily_totals(counts.withColumnRenamed("n", "qty"))
        upsert_counts(
            update, datasets.RUNNING_DAILY_TOTALS, totals, [*UNIT_KEYS, "event_date"]
        )

    return _start_count_merge(
        reports, aliases, folder, interval, ["district", "event_date"], merge
    )


def weekly_slot_counts(
    reports: DataFrame, aliases: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the counts per week and slot. Read them with ``read_current_slot_counts``."""

    def merge(update: Transaction, counts: DataFrame) -> None:
        upsert_counts(
            update, datasets.RUNNING_SLOT_COUNTS, counts, ["week_start", *SLOT_KEYS]
        )
        _extend_span(update, counts, series.SLOT_DATE)

    return _start_count_merge(
        reports, aliases, folder, interval, ["week_start", "dow", "band"], merge
    )


def read_current_slot_counts(store: Snapshot) -> DataFrame:
    """Read the streamed slot counts, with a ``complete`` flag for weeks that have ended.

    The flag is derived from the committed date span, so no rows are rewritten when a week ends.
    """
    is_complete = (
        f"week_start <= {date_literal(_get_stored_span(store).last_complete_week)}"
    )
    return store.read(datasets.RUNNING_SLOT_COUNTS).withColumn(
        "complete", F.expr(is_complete)
    )


def change_alerts(
    reports: DataFrame, aliases: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Recompute every zone's change score on each micro-batch, overwriting all previous scores."""
    weekly_dataset = datasets.RUNNING_ZONE_WEEKS

    def merge(update: Transaction, daily_counts: DataFrame) -> None:
        upsert_counts(
            update,
            weekly_dataset,
            daily_counts.drop("event_date"),
            ["zone_name", "week_start"],
        )
        span = _extend_span(update, daily_counts)
        weeks = alerts.DEFAULT_RULES.compared_weeks(span)
        weekly_counts = update.read(
            weekly_dataset,
            weekly_dataset.parts_of(alerts.week_steps(update.spark, weeks)),
        )
        scores = alerts.poisson_change_scores(weekly_counts, span).withColumns(
            {
                "as_of_week": F.expr(date_literal(max(weeks, default=None))),
                "direction": alerts.DEFAULT_RULES.direction(),
            }
        )
        update.replace(datasets.CHANGE_SCORES, scores)

    return _start_count_merge(
        reports, aliases, folder, interval, ["week_start", "event_date"], merge
    )


def csv_quality(
    files: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the data quality counters per source year as whole report files arrive."""
    return _start_incremental_merge(
        files, folder, interval, audit.yearly_quality, _merge_quality_counters
    )


def csv_folder_quality(
    spark: SparkSession, inbox_dir: str, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Run ``csv_quality`` on every file that arrives in ``inbox_dir``, regardless of name or size.

    Spark's file source skips empty and hidden files, so these are discovered separately: at startup and,
    if ``interval`` is set, by a second query on every trigger.
    """
    delivery = Delivery(spark, inbox_dir)
    manifest_dir = f"{folder}/skipped"
    record_skipped_files(delivery, manifest_dir)
    queries = csv_quality(read_file_inbox(delivery, manifest_dir), folder, interval)
    if interval:
        polling_writer = _build_stream_writer(
            spark.readStream.format("rate").load(), f"{folder}/clock", interval
        )
        queries.append(
            polling_writer.foreachBatch(
                lambda *_: record_skipped_files(delivery, manifest_dir)
            ).start()
        )
    return queries


def _merge_quality_counters(update: Transaction, counters: DataFrame) -> None:
    existing_counters = update.read(datasets.YEARLY_QUALITY)
    update.replace(
        datasets.YEARLY_QUALITY, audit.add_quality(existing_counters, counters)
    )
