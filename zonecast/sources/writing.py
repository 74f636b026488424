"""Write helpers that temporarily override session-level Spark configuration."""

import math
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.workspace import compute_num_partitions

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_MAX_OPEN_FILES = 32
_ROW_GROUP_BYTES = 16 * 2**20
_ROW_GROUP_ROWS = 2**18
_MIN_SPLIT_BYTES = 2**18
_MERGED_SHUFFLE_BYTES = 8 * 2**20

_CONF_LOCK = threading.Lock()
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_CONF_VALUES: dict[tuple[SparkSession, str], str | None] = {}


def write_partitioned(
    table: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    kind: str = "parquet",
    **options,
) -> None:
    """Write a DataFrame partitioned by ``partition_cols``, using concurrent output writers.

    By default, Spark first sorts each task's rows by partition. Here a task buffers one row group per open file
    instead, and falls back to the sort, which can spill, only if its partitions exceed the open file limit.
    """
    row_group_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
    }
    with held_setting(table.sparkSession, MAX_OPEN_FILES_KEY, str(_MAX_OPEN_FILES)):
        table.write.options(**row_group_options).save(
            path, kind, partitionBy=list(partition_cols), **options
        )


@contextmanager
def small_tasks(stored: DataFrame) -> Iterator[None]:
    """Temporarily limit task size for writing a stored table's aggregates when there are nearly as many groups as rows.

    A task keeps all its groups in memory, on both sides of the shuffle. The table is therefore counted and the task
    count scaled to match: each task reads about one ``write_partitioned`` row group, regardless of compression
    ratio. Unlike a repartition, this preserves map-side aggregation of hot keys before the shuffle.
    """
    spark = stored.sparkSession
    row_count = stored.count()
    num_splits = max(
        math.ceil(row_count / _ROW_GROUP_ROWS), spark.sparkContext.defaultParallelism
    )
    with (
        held_setting(spark, "spark.sql.files.minPartitionNum", str(num_splits)),
        held_setting(spark, "spark.sql.files.openCostInBytes", str(_MIN_SPLIT_BYTES)),
        held_setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(compute_num_partitions(spark, row_count)),
        ),
        held_setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(_MERGED_SHUFFLE_BYTES),
        ),
    ):
        yield


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark configuration value.

    The setting is session-wide, so overrides are reference-counted and the last concurrent writer restores it.
    """
    key = spark, name
    with _CONF_LOCK:
        _ORIGINAL_CONF_VALUES.setdefault(key, spark.conf.get(name, None))
        _CONF_REF_COUNTS[key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            _CONF_REF_COUNTS[key] -= 1
            if not _CONF_REF_COUNTS[key]:
                del _CONF_REF_COUNTS[key]
                if (original_value := _ORIGINAL_CONF_VALUES.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)
