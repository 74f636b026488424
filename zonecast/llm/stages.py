"""Materialise intermediate results in shared storage."""

from pyspark.sql import DataFrame

from zonecast.sources.workspace import (
    MAX_BROADCAST_BYTES,
    estimate_size_bytes,
    new_scratch_path,
)
from zonecast.sources.writing import held_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(table: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates its lineage and survives executor loss, so upstream shuffle files are released immediately.
    Spark also gets the table's actual size, and broadcasts it in a join only if it is small.
    """
    spark = table.sparkSession
    path = new_scratch_path(spark, "corpus")
    with held_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialise the smaller side of a corpus join, and hint a broadcast join if it fits, otherwise sort-merge."""
    stored = store(table)
    return stored.hint(
        "broadcast" if estimate_size_bytes(stored) <= MAX_BROADCAST_BYTES else "merge"
    )
