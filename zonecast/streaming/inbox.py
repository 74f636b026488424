"""Streaming file sources for an inbox, the landing folder for incoming files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.deliveries import Delivery, as_text
from zonecast.sources.files import HadoopFiles
from zonecast.sources.workspace import spread, repartition_if_small
from zonecast.sources.writing import write_partitioned

# A backlog is processed in micro-batches of about this size, so an interruption loses little work.
MAX_BATCH_BYTES = 2**36

_SKIPPED_FILE_SCHEMA = "path string, length bigint"


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    max_batch_bytes: int,
) -> DataFrame:
    # By default Spark ignores a new file whose timestamp is a week older than the newest one seen.
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": max_batch_bytes,
    }
    return spark.readStream.load(folder, file_format, schema, **options)


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the rows of all existing and new Parquet files under a folder."""
    return _read_file_stream(spark, folder, "parquet", schema, max_batch_bytes)


def read_file_inbox(
    inbox: Delivery, manifest_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream text files, one row per file. Files that Spark skips are included once recorded in ``manifest_dir``."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = as_text(
        _read_file_stream(
            inbox.spark, inbox.folder, "binaryFile", schema, max_batch_bytes
        ).filter(~inbox.hidden())
    )
    skipped = _read_file_stream(
        inbox.spark, manifest_dir, "parquet", _SKIPPED_FILE_SCHEMA, max_batch_bytes
    )
    empty = skipped.filter("length = 0").withColumn("content", F.lit(""))
    return files.union(as_text(empty)).union(
        as_text(inbox.with_content(spread(skipped.filter("length > 0"), "path")))
    )


def record_skipped_files(inbox: Delivery, manifest_dir: str) -> None:
    """Record new hidden and empty files, which Spark's file sources skip, in ``manifest_dir``."""
    HadoopFiles(inbox.spark, manifest_dir).make_folder(manifest_dir)
    skipped = (
        inbox.listing()
        .filter(inbox.hidden() | (F.col("length") == 0))
        .select("path", "length")
    )
    new_files = skipped.join(
        inbox.spark.read.schema(_SKIPPED_FILE_SCHEMA).parquet(manifest_dir),
        "path",
        "left_anti",
    )
    if not new_files.isEmpty():
        new_files.write.parquet(manifest_dir, "append")


def replay(
    table: DataFrame, order_col: str, folder: str, num_batches: int
) -> Iterator[str]:
    """Replay a stored table into a new inbox in ``num_batches`` equal ranges of ``order_col``, yielding after each.

    This backfills a streaming job from historical data in arrival order. The table is staged once, and
    each batch is then moved into the inbox as a whole folder.
    """
    spark = table.sparkSession
    min_value, max_value = table.selectExpr(
        f"string(min({order_col}))", f"string(max({order_col}))"
    ).first()
    start, end = (
        F.lit(bound).cast(table.schema[order_col].dataType)
        for bound in (min_value, max_value)
    )
    lower_bounds = (
        start + (end - start) * step / num_batches for step in range(num_batches)
    )
    staging_dir = f"{folder}-waiting"
    batch_number = sum(
        (F.col(order_col) >= lower_bound).cast("int") for lower_bound in lower_bounds
    )
    batched = repartition_if_small(table, order_col).withColumn("wave", batch_number)
    write_partitioned(batched, staging_dir, ["wave"])

    fs = HadoopFiles(spark, folder)
    fs.make_folder(folder)
    for name in fs.names(staging_dir):
        if name.startswith("wave="):
            fs.rename(f"{staging_dir}/{name}", f"{folder}/{name}")
            yield name
