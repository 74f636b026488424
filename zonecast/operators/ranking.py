"""Exact distributed ranking without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.sources.workspace import broadcast_if_small, materialize

# monotonically_increasing_id stores the row number within each partition in the low 33 bits.
_PARTITION_STRIDE = 2**33


def with_position(table: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add each row's zero-based ``position`` in the sort order and the total row count as ``population``.

    Rows are range-partitioned and sorted. A row's position is its index within its partition plus the
    row counts of all earlier partitions. Only those counts are collected. ``order_by`` must have no
    ties, which also lets rows with equal leading sort keys span several partitions.
    """
    numbered = materialize(
        table.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("position", F.monotonically_increasing_id())
    )
    partition_id_expr = f"int(position DIV {_PARTITION_STRIDE})"
    partition_sizes = dict(
        numbered.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    partition_ids = range(max(partition_sizes, default=0) + 1)
    *offsets, total_rows = accumulate(
        (partition_sizes.get(partition_id, 0) for partition_id in partition_ids),
        initial=0,
    )
    offset_expr = f"array({', '.join(map(str, offsets))})[{partition_id_expr}]"
    return numbered.withColumns(
        {
            "position": F.expr(f"{offset_expr} + position % {_PARTITION_STRIDE}"),
            "population": F.expr(f"{total_rows}L"),
        }
    )


def with_group_position(
    table: DataFrame, group_keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``position`` and ``population`` within groups of any size. Group keys must not be null."""
    numbered = with_position(table, [*group_keys, *order_by]).drop("population")
    group_stats = numbered.groupBy(*group_keys).agg(
        F.expr("min(position) AS group_start"), F.expr("count(*) AS population")
    )
    return (
        numbered.join(broadcast_if_small(group_stats), list(group_keys))
        .withColumn("position", F.expr("position - group_start"))
        .drop("group_start")
    )


def top_n_per_group(
    table: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str | Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each partition before the shuffle, so large groups are cheap.
    """
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    return table.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {count}"
    )
