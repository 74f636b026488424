"""Write a corpus as entropy-coded token ids in document order, and read it back in full or by token range.

Documents are range-partitioned and sorted once, then tokenised within each partition. Token counts over the
whole corpus form one frequency table, which tasks use to encode independent blocks (see ``rans`` and
``token_blocks``). A Parquet ``manifest`` lists every block, so reads are parallelised by block rather than
by file and skip blocks outside the requested range.

Writes are idempotent: each finished file is renamed to include its digest, so a retry can only rewrite the
same file. Renaming the manifest into place commits the corpus, and readers ignore files it does not list.
"""

import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import rans, token_blocks
from zonecast.llm.batches import map_rows, slice_by_size
from zonecast.llm.corpus import valid_text
from zonecast.llm.rans import CorruptTokensError, FrequencyTable
from zonecast.llm.stages import store
from zonecast.llm.token_ids import load_encoder
from zonecast.sources.files import HadoopFiles, resolve_filesystem
from zonecast.sources.workspace import ship_package

MANIFEST_SCHEMA = "file_name string, offset bigint, bytes bigint, start bigint, n_tokens bigint, n_documents int"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_TABLE_FILE = "frequencies.bin"
_TOKENISED_SCHEMA = f"shard int, {DOCUMENT_SCHEMA}"
_TEXT_BYTES_PER_BATCH = 2**22
_BYTES_PER_READER = 2**26


@dataclass(frozen=True)
class TokenLayout:
    """Block and file layout settings for a token corpus.

    ``end_id`` is appended to every document. A block is closed after the document that brings it to at least
    ``block_tokens``, and a file holds up to ``file_blocks`` blocks. A checkpoint takes 8 bytes per lane and is
    written every ``lanes * checkpoint_steps`` tokens.
    """

    end_id: int = 0
    block_tokens: int = 2**21
    file_blocks: int = 256
    lanes: int = 1024
    checkpoint_steps: int = 512

    def __post_init__(self):
        if (
            self.end_id < 0
            or min(
                self.block_tokens, self.file_blocks, self.lanes, self.checkpoint_steps
            )
            < 1
        ):
            raise ValueError(
                "the end id must not be negative, and all sizes must be at least 1"
            )


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Tokenise every document, write the token ids in ascending ``doc_id`` order, and return the manifest.

    ``tokenizer_path`` is a driver-local path or URI of a ``tokenizers`` library file.
    The only special token added is ``end_id``, so a null or empty text yields just that token. Documents are
    never truncated or split across blocks. Null ``doc_id`` values sort first, ties are broken by text hash,
    and duplicate rows are preserved. Empty input produces an empty manifest, and extra columns are ignored.
    Raises ``FileExistsError`` if the folder already contains a corpus.
    """
    spark = docs.sparkSession
    files = HadoopFiles(spark, folder)
    if files.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token corpus")
    files.make_folder(folder)
    ship_package(spark)
    definition = HadoopFiles(
        spark, tokenizer_path if "://" in tokenizer_path else "file:///"
    ).read(tokenizer_path)
    tokenise = partial(
        _tokenise,
        definition=spark.sparkContext.broadcast(definition.decode()),
        end_id=layout.end_id,
    )
    tokenised = store(_sort_into_shards(docs).mapInArrow(tokenise, _TOKENISED_SCHEMA))

    table = token_blocks.pack_table(_build_frequency_table(tokenised))
    write = partial(
        _write_files,
        location=files.uri(folder),
        table=spark.sparkContext.broadcast(table),
        layout=layout,
    )
    staging_dir = f"{folder}/manifest-{uuid.uuid4().hex}.tmp"
    map_rows(_with_global_offsets(tokenised), write, MANIFEST_SCHEMA).write.parquet(
        f"{staging_dir}/blocks"
    )
    files.create(f"{staging_dir}/{_TABLE_FILE}", table)
    files.rename(staging_dir, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed corpus: one row per block, with its file, byte range and token range."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest/blocks")


def read_tokens(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents that overlap the token range ``[start, stop)``, by default the whole corpus.

    Each row has ``doc_id``, the document's ``start`` offset, ``n_tokens`` and ``ids`` (packed little-endian
    uint32). Both ``n_tokens`` and ``ids`` include the end id. Reading corrupt data raises an error.
    """
    files = HadoopFiles(spark, folder)
    blocks = read_manifest(spark, folder).filter(
        f"start < {stop} AND start + n_tokens > {start} AND {start} < {stop}"
    )
    total_bytes = blocks.select(F.sum("bytes")).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / _BYTES_PER_READER),
        spark.sparkContext.defaultParallelism,
    )
    table = spark.sparkContext.broadcast(files.read(f"{folder}/manifest/{_TABLE_FILE}"))
    read = partial(
        _read_blocks, location=files.uri(folder), table=table, wanted=(start, stop)
    )
    ship_package(spark)
    return blocks.repartition(n_partitions, "start").mapInArrow(read, DOCUMENT_SCHEMA)


def _sort_into_shards(docs: DataFrame) -> DataFrame:
    """Range-partition documents into sorted shards. The source partition id salts duplicate rows to limit skew."""
    texts = docs.select(
        docs["doc_id"].cast("long"),
        valid_text(docs),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = "doc_id", "text_hash", "origin"
    return (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    )


def _tokenise(
    batches: Iterable[pa.RecordBatch], definition: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise one shard. ``start`` is relative to the shard, and ``ids`` uses the smallest dtype that fits."""
    offset = 0
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            ids, ends = load_encoder(definition.value).encode(batch["text"][rows])
            ids = np.insert(
                ids.astype(np.min_scalar_type(ids.max(initial=end_id))), ends, end_id
            )
            documents = _build_document_batch(
                batch["doc_id"][rows], offset, np.diff(ends, prepend=0) + 1, ids
            )
            yield documents.add_column(0, "shard", batch["shard"][rows])
            offset += len(ids)


def _build_document_batch(
    doc_ids: pa.Array, start: int, token_counts: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    offsets = np.r_[0, np.cumsum(token_counts)]
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    packed = pa.Array.from_buffers(pa.large_binary(), len(token_counts), buffers).cast(
        pa.binary()
    )
    columns = [doc_ids, start + offsets[:-1], np.diff(offsets), packed]
    return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _ids(documents: list[dict]) -> np.ndarray:
    return np.concatenate(
        [
            np.frombuffer(doc["ids"], f"u{len(doc['ids']) // doc['n_tokens']}")
            for doc in documents
        ]
    )


def _batch_documents(
    documents: Iterable[dict], target_tokens: int
) -> Iterator[list[dict]]:
    """Yield batches of contiguous documents, closing each at an offset gap or once it reaches ``target_tokens``."""
    batch, end = [], None
    for document in documents:
        if batch and (
            document["start"] != end or end - batch[0]["start"] >= target_tokens
        ):
            yield batch
            batch = []
        batch.append(document)
        end = document["start"] + document["n_tokens"]
    if batch:
        yield batch


def _build_frequency_table(tokenised: DataFrame) -> FrequencyTable:
    """Count token ids, pre-aggregating per partition. The driver collects at most one row per vocabulary id."""

    def count_tokens(documents: Iterable[dict]) -> Iterator[dict]:
        totals = np.zeros(0, np.int64)
        for batch in _batch_documents(documents, TokenLayout.block_tokens):
            counts = np.bincount(_ids(batch), minlength=len(totals))
            totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        yield {"counts": totals}

    partial_counts = (
        map_rows(tokenised, count_tokens, "counts array<bigint>")
        .select(F.posexplode("counts"))
        .filter("col > 0")
    )
    totals = dict(partial_counts.groupBy("pos").agg(F.sum("col")).collect())
    return FrequencyTable.of_counts(
        np.array(
            [totals.get(token_id, 0) for token_id in range(max(totals, default=0) + 1)]
        )
    )


def _with_global_offsets(tokenised: DataFrame) -> DataFrame:
    """Convert ``start`` from a shard-relative to a global offset. Only one total per shard is collected."""
    shard_sizes = dict(tokenised.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_offsets = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    return tokenised.withColumn(
        "start", F.expr(f"start + array({'L, '.join(map(str, shard_offsets))}L)[shard]")
    )


def _write_files(
    documents: Iterable[dict], location: str, table: Broadcast, layout: TokenLayout
) -> Iterator[dict]:
    """Write a partition's blocks and yield their manifest entries."""
    fs, folder = resolve_filesystem(location)
    frequencies = token_blocks.unpack_table(table.value)
    for _, batches in groupby(
        enumerate(_batch_documents(documents, layout.block_tokens)),
        lambda item: item[0] // layout.file_blocks,
    ):
        temp_path, digest, entries = (
            f"{folder}/tokens-{uuid.uuid4().hex}.tmp",
            hashlib.sha256(),
            [],
        )
        with fs.open_output_stream(temp_path, compression=None) as file:
            for _, batch in batches:
                index = [
                    (doc["doc_id"] or 0, doc["n_tokens"], doc["doc_id"] is not None)
                    for doc in batch
                ]
                encoded = rans.encode(
                    _ids(batch), frequencies, layout.lanes, layout.checkpoint_steps
                )
                block = token_blocks.Block(
                    batch[0]["start"],
                    np.array(index, token_blocks.DOCUMENT_DTYPE),
                    encoded,
                )
                content = token_blocks.pack_block(block, table.value)
                entries.append(
                    {
                        "offset": file.tell(),
                        "bytes": len(content),
                        "start": block.start,
                        "n_tokens": encoded.size,
                        "n_documents": len(batch),
                    }
                )
                file.write(content)
                digest.update(content)
        name = f"tokens-{entries[0]['start']:016d}-{digest.hexdigest()[:16]}.rans"
        fs.move(temp_path, f"{folder}/{name}")
        yield from (entry | {"file_name": name} for entry in entries)


def _read_blocks(
    batches: Iterable[pa.RecordBatch],
    location: str,
    table: Broadcast,
    wanted: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(location)
    frequencies = token_blocks.unpack_table(table.value)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{entry['file_name']}") as file:
            content = file.read_at(entry["bytes"], entry["offset"])
        start, documents, encoded = token_blocks.unpack_block(content, table.value)
        if (start, encoded.size) != (entry["start"], entry["n_tokens"]):
            raise CorruptTokensError(
                f"{entry['file_name']} does not match the manifest"
            )
        offsets = np.r_[0, np.cumsum(documents["n_tokens"])]
        first = offsets[1:].searchsorted(wanted[0] - start, "right")
        stop = offsets[:-1].searchsorted(wanted[1] - start)
        selected_docs = documents[first:stop]
        ids = rans.decode(encoded, frequencies, offsets[first], offsets[stop])
        doc_ids = pa.array(
            selected_docs["doc_id"].copy(), mask=~selected_docs["has_id"]
        )
        yield _build_document_batch(
            doc_ids, start + offsets[first], selected_docs["n_tokens"], ids
        )
