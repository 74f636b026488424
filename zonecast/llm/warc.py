"""Write web pages as a sharded, deduplicated WARC archive, and read it back.

The same pages produce byte-identical files regardless of input partitioning. Records are range-partitioned
and sorted by URL into shards, and each shard rolls over to a new file at a compressed size limit.

Writes are idempotent: each file is written to a temporary path and then renamed to include its digest, so
a retried or speculative task can only rewrite the same file. Renaming the ``manifest`` into place commits
the archive, and readers ignore files it does not list. Tasks access storage through PyArrow, which
supports ``file``, ``hdfs``, ``s3`` and ``gs`` URIs.
"""

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.batches import ddl_to_arrow_schema, slice_by_size
from zonecast.llm.stages import store
from zonecast.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    build_page_record,
    read_pages,
    warcinfo,
)
from zonecast.operators.ranking import with_position
from zonecast.operators.skew import join_salted, shuffle_partitions
from zonecast.sources.files import HadoopFiles, resolve_filesystem
from zonecast.sources.workspace import ship_package

MANIFEST_SCHEMA = "file_name string, shard int, serial int, records bigint, bytes bigint, sha256 string"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint,"
    " payload_digest string, payload_bytes bigint, payload binary, file_name string"
)

_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 32
_RECORDS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and deduplication settings for an archive.

    Each shard holds about ``shard_bytes`` of pages. A compressed file stays within ``file_bytes`` unless a
    single record is larger. Identical payloads of at least ``min_revisit_bytes`` are deduplicated. Pages
    have no capture timestamp, so all records use ``date``.
    """

    shard_bytes: int = 2**32
    min_shards: int = 12
    file_bytes: int = 10**9
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among pages with identical payloads, the one with the largest id becomes the response record and the
    rest become revisit records. Rows that tie for that id are all responses, and null ids rank lowest. Null
    html is written as an empty payload, and a null or empty URL as ``about:blank``. Duplicate rows produce
    identical records. Pages and URLs are never truncated.
    Empty input produces an empty manifest, and extra columns are ignored. Raises ``FileExistsError`` if the
    folder already contains an archive.
    """
    spark = pages.sparkSession
    ship_package(spark)
    files = HadoopFiles(spark, folder)
    if "manifest" in files.names(folder):
        raise FileExistsError(f"{folder} already holds an archive")
    files.make_folder(folder)
    location = files.uri(folder)
    arrow_schema = ddl_to_arrow_schema(MANIFEST_SCHEMA)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(pc.binary_length(batch["payload"]).to_numpy())
        )
        for shard, rows in groupby(
            chain.from_iterable(chunk.to_pylist() for chunk in chunks),
            itemgetter("shard"),
        ):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(location, shard, rows, layout)), arrow_schema
            )

    staging_dir = f"{folder}/manifest-{uuid.uuid4().hex}.tmp"
    _plan_records(pages, layout).mapInArrow(write_shards, MANIFEST_SCHEMA).write.json(
        staging_dir
    )
    files.rename(staging_dir, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read one row per page record. ``payload`` is null for revisits, and for all rows if ``payloads`` is False.

    Record digests, file sizes and record counts are always validated.
    """
    ship_package(spark)
    location = HadoopFiles(spark, folder).uri(folder)
    arrow_schema = ddl_to_arrow_schema(RECORD_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            overrides = {"file_name": entry["file_name"]} | (
                {} if payloads else {"payload": None}
            )
            for records in batched(_read_file(location, entry), _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [record | overrides for record in records], arrow_schema
                )

    manifest = read_manifest(spark, folder).repartitionById(
        shuffle_partitions(spark), F.expr("shard + serial")
    )
    return manifest.mapInArrow(read_files, RECORD_SCHEMA)


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every record, resolving revisits to their original payload."""
    records = store(read_warc(spark, folder))
    payloads = records.groupBy("payload_digest").agg(
        F.first("payload", ignorenulls=True).cast("string").alias("html"),
        F.count("*").alias("n_rows"),
    )
    captures = records.select("page_id", "url", "record_id", "payload_digest")
    resolved = join_salted(
        captures, store(payloads), "payload_digest", spread_by="record_id"
    )
    return resolved.select("page_id", "url", "html")


def _plan_records(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the pages in archive order, each with its ``shard`` and, for revisits, the ``original`` page.

    Duplicates are detected from digests alone and then merged back in, so payloads are shuffled only once.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary").alias("payload")
    keyed_pages = (
        pages.select(
            pages["page_id"].cast("long"), pages["url"].cast("string"), payload
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "sort_key", F.concat_ws(" ", "url", "page_id", "digest").cast("binary")
        )
    )
    page_index = store(
        keyed_pages.withColumn("size", F.length("payload")).drop("payload")
    )
    candidates = page_index.filter(F.col("size") >= layout.min_revisit_bytes)
    originals = candidates.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("n_rows"),
    )
    revisits = join_salted(
        candidates,
        store(originals.filter("n_rows > 1")),
        "digest",
        spread_by="sort_key",
    )
    revisits = revisits.filter("NOT page_id <=> original.page_id").select(
        "sort_key", "original"
    )

    bounds = _shard_bounds(page_index, layout)
    # A revisit marker row has a null payload, so it sorts immediately before its page.
    running_window = (
        Window.partitionBy("shard", "sort_key")
        .orderBy(F.isnotnull("payload"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed_pages.drop("digest")
        .unionByName(revisits, allowMissingColumns=True)
        .withColumn("shard", _bisect_right(bounds, F.col("sort_key")))
        .repartitionById(len(bounds) + 1, "shard")
        .withColumn("original", F.first("original").over(running_window))
        .filter("payload IS NOT NULL")
        .sortWithinPartitions("shard", "sort_key")
        .drop("sort_key")
    )


def _shard_bounds(page_index: DataFrame, layout: ArchiveLayout) -> list[bytes]:
    """Compute the boundary keys that split the pages into shards of roughly equal size.

    Spark's range partitioner samples randomly. Sampling by key hash instead makes the bounds depend only
    on the data. About 32 keys are sampled per shard, and one of them is collected to the driver.
    """
    weight = F.col("size") + _HEADER_BYTES
    total_bytes = page_index.select(F.sum(weight)).first()[0] or 1
    n_shards = max(math.ceil(total_bytes / layout.shard_bytes), layout.min_shards)
    is_sampled = F.pmod(F.xxhash64("sort_key"), F.lit(2**52)) / 2**52 < weight * (
        n_shards * _SAMPLES_PER_SHARD / total_bytes
    )
    candidates = with_position(
        store(page_index.filter(is_sampled).select("sort_key").distinct()), ["sort_key"]
    )
    boundary_keys = candidates.filter(
        f"position > 0 AND position * {n_shards} % population < {n_shards}"
    )
    return sorted(bytes(row.sort_key) for row in boundary_keys.collect())


def _bisect_right(bounds: list[bytes], key: Column) -> Column:
    """Count the sorted bounds that are less than or equal to ``key``, using binary search."""
    hex_bounds = F.split(F.lit(",".join(bound.hex().upper() for bound in bounds)), ",")
    steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length() + 1))])

    def advance(position: Column, step: Column) -> Column:
        can_advance = (position + step <= len(bounds)) & (
            F.get(hex_bounds, position + step - 1) <= F.hex(key)
        )
        return F.when(can_advance, position + step).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)


def _write_shard(
    location: str, shard: int, rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[dict]:
    """Write one shard's files and yield their manifest entries."""
    fs, folder = resolve_filesystem(location)
    for serial, members in groupby(
        _assign_records_to_files(shard, rows, layout), itemgetter(0)
    ):
        temp_path = f"{folder}/pages-{uuid.uuid4().hex}.tmp"
        digest, count, size = hashlib.sha256(), 0, 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for _, member in members:
                file.write(member)
                digest.update(member)
                count, size = count + 1, size + len(member)
        name = f"pages-{shard:05d}-{serial:05d}-{digest.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{folder}/{name}")
        yield {
            "file_name": name,
            "shard": shard,
            "serial": serial,
            "records": count - 1,
            "bytes": size,
            "sha256": digest.hexdigest(),
        }


def _assign_records_to_files(
    shard: int, rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[int, bytes]]:
    """Yield a shard's compressed records, each paired with the serial number of its file."""
    serial, size = -1, math.inf
    for row in rows:
        original = row["original"] and Capture(**row["original"])
        member = build_page_record(
            Capture(row["page_id"], row["url"]), row["payload"], layout.date, original
        )
        if size + len(member) > layout.file_bytes:
            serial += 1
            warcinfo_record = warcinfo(
                f"{shard} {serial} {hashlib.sha256(member).hexdigest()}", layout.date
            )
            size = len(warcinfo_record)
            yield serial, warcinfo_record
        size += len(member)
        yield serial, member


def _read_file(location: str, entry: dict) -> Iterator[dict]:
    fs, folder = resolve_filesystem(location)
    path, count = f"{folder}/{entry['file_name']}", 0
    with fs.open_input_stream(path, compression=None) as file:
        for record in read_pages(file):
            count += 1
            yield record
    if (count, fs.get_file_info(path).size) != (entry["records"], entry["bytes"]):
        raise CorruptArchiveError(f"{entry['file_name']} does not match the manifest")
