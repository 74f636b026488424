"""Incremental updates to stored datasets without reprocessing the full history."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.units import SLOT_KEYS
from zonecast.operators.cleaning import clean_incidents
from zonecast.operators.series import total_by
from zonecast.plans.prepare import write_count_series
from zonecast.sources.datasets import DELIVERED_SLOT_COUNTS, INCIDENTS_BY_YEAR, Dataset
from zonecast.sources.store import Store, Transaction
from zonecast.sources.workspace import materialize


def upsert_counts(
    txn: Transaction,
    dataset: Dataset,
    counts: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
) -> None:
    """Upsert counts: add ``n`` to existing keys and insert new ones. ``extra_aggs`` merge additional columns.

    Only the partitions affected by the new counts are read and rewritten. ``counts`` is read twice.
    """
    partitions = dataset.parts_of(counts)
    combined = txn.read(dataset, partitions).unionByName(counts)
    txn.replace_parts(
        dataset,
        combined.groupBy(*keys).agg(F.expr("sum(n) AS n"), *extra_aggs),
        partitions,
    )


def split_deliveries(
    reports: DataFrame, start_dates: Sequence[date]
) -> list[DataFrame]:
    """Split reports by ``received_at``. Each of the ascending ``start_dates`` (UTC) begins a new delivery."""
    start_conditions = [
        F.expr(f"received_at >= TIMESTAMP_NTZ '{start.isoformat()}'")
        for start in start_dates
    ]
    return [
        reports.filter(current_cond & ~next_cond)
        for current_cond, next_cond in pairwise(
            [F.lit(True), *start_conditions, F.lit(False)]
        )
    ]


def merge_delivery(
    store: Store, delivery_id: int, reports: DataFrame, aliases: DataFrame
) -> bool:
    """Idempotently merge a delivery into the stored slot counts; return False if it was already merged.

    The counts and the list of merged deliveries are committed atomically, so a failure at any point
    cannot lose or double-count a delivery.
    """
    merged_ids = store.notes.get("deliveries", [])
    if delivery_id in merged_ids:
        return False
    keys = ["week_start", *SLOT_KEYS]
    counts = materialize(total_by(clean_incidents(reports, aliases), *keys))
    with store.update() as txn:
        upsert_counts(
            txn,
            DELIVERED_SLOT_COUNTS,
            counts.selectExpr(
                "*",
                f"{delivery_id} AS first_delivery",
                f"{delivery_id} AS last_delivery",
            ),
            keys,
            F.expr("min(first_delivery) AS first_delivery"),
            F.expr("max(last_delivery) AS last_delivery"),
        )
        txn.notes["deliveries"] = sorted([*merged_ids, delivery_id])
    return True


def replace_years(
    store: Store, reports: DataFrame, aliases: DataFrame, origin: str
) -> None:
    """Overwrite each source-year partition present in ``reports`` and rebuild the stored count series.

    A year with no valid reports is still overwritten, leaving it empty. Files for other years are not
    rewritten. The partitions and the series are updated in a single commit.
    """
    years = INCIDENTS_BY_YEAR.parts_of(reports)
    if not years:
        return
    incidents = clean_incidents(reports, aliases, carry=["source_year"])
    with store.update() as txn:
        txn.replace_parts(
            INCIDENTS_BY_YEAR, incidents.withColumn("origin", F.lit(origin)), years
        )
        last_week = write_count_series(
            txn, txn.read(INCIDENTS_BY_YEAR)
        ).last_complete_week
        txn.notes["last_complete_week"] = last_week and last_week.isoformat()
