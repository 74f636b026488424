"""Detect benchmark contamination in a corpus, including reformatted, edited and partial copies.

Both inputs are normalised (see ``folding``). A *passage* is a sliding window over a benchmark item, with one
starting at every character. A document leaks a passage if it has a substring within the passage's edit budget.
``passages`` implements the search using q-gram counts in diagonal bands and banded alignment.

The benchmark is the query set. Tasks index it in blocks of bounded size and write them to shared storage. The
corpus is then scanned and normalised once, regardless of benchmark size, and each task matches its texts against
one block at a time. Corpus text is never shuffled, broadcast or collected.
"""

import functools
import math
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import ddl_to_arrow_schema, slice_by_size
from zonecast.llm.corpus import (
    DOC_KEY_SCHEMA,
    drop_documents,
    to_keyed_texts,
    valid_text,
)
from zonecast.llm.folding import NormalizedTexts, fold
from zonecast.llm.passages import LeakRules, PassageIndex
from zonecast.llm.stages import store
from zonecast.llm.worker_memory import kept_while_used
from zonecast.sources.files import HadoopFiles, resolve_filesystem
from zonecast.sources.workspace import new_scratch_path, ship_package

_LEAK_FIELDS = ("item_id", "start", "end", "passages", "edits", "short", "decisive")
_LEAKS_SCHEMA = f"{DOC_KEY_SCHEMA}, item_id bigint, start int, end int, passages bigint, edits int, short boolean, decisive boolean"
# A task loads each index block once per chunk of this size.
_TEXT_BYTES_PER_CHUNK = 2**22


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per ``doc_key`` and leaked benchmark item, with its ``item_id``.

    ``passages`` is the number of matched passages, and ``edits`` is their minimum edit distance.
    ``start`` and ``end`` span their best matches, as code point offsets into the original text. ``short``
    flags a short item, and ``decisive`` is false if that item has too few words to count as contamination.
    """
    ship_package(docs.sparkSession)
    search = functools.partial(
        _search_blocks,
        blocks=_build_index_blocks(benchmark, rules),
        fields=ddl_to_arrow_schema(_LEAKS_SCHEMA),
    )
    return store(to_keyed_texts(docs).mapInArrow(search, _LEAKS_SCHEMA).distinct())


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document with ``doc_id``, a ``contaminated`` flag, and ``leaks`` sorted by item.

    Null and empty texts on either side never match, and null ids are preserved. Texts of any length are
    searched in full, in linear time. Duplicate items count once, but distinct items with the same text are
    all reported. Ties go to the first match. Duplicate documents get the same result. An empty benchmark
    flags no documents, an empty corpus returns no rows, and other columns are ignored.
    """
    leaks = (
        find_leaks(docs, benchmark, rules)
        .groupBy("doc_key")
        .agg(F.collect_list(F.struct(*_LEAK_FIELDS)).alias("found"))
    )
    return (
        to_keyed_texts(docs)
        .join(leaks, "doc_key", "left")
        .withColumn("leaks", F.expr("sort_array(coalesce(found, array()))"))
        .selectExpr(
            "doc_key.doc_id",
            "array_contains(leaks.decisive, true) AS contaminated",
            "leaks",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop contaminated rows from ``docs``, preserving all columns."""
    return drop_documents(docs, find_leaks(docs, benchmark, rules).filter("decisive"))


def _build_index_blocks(benchmark: DataFrame, rules: LeakRules) -> list[str]:
    """Index the benchmark items in blocks, write the blocks to scratch storage, and return their URIs."""

    def build_index(items: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": items["block"][:1],
                "index": [pickle.dumps(PassageIndex(items, rules))],
            }
        )

    items = store(
        benchmark.select(
            benchmark["item_id"].cast("long"), valid_text(benchmark)
        ).distinct()
    )
    n_blocks = math.ceil(
        items.selectExpr("coalesce(sum(length(text)), 0) + 1").first()[0]
        / rules.block_chars
    )
    blocks = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    ).groupBy("block")
    index_dir = new_scratch_path(benchmark.sparkSession, "benchmark")
    blocks.applyInArrow(build_index, "block bigint, index binary").write.parquet(
        index_dir, partitionBy="block"
    )
    files = HadoopFiles(benchmark.sparkSession, index_dir)
    return [
        files.uri(f"{index_dir}/{name}")
        for name in files.names(index_dir)
        if name.startswith("block=")
    ]


@kept_while_used
def _load_block(location: str) -> PassageIndex:
    filesystem, path = resolve_filesystem(location)
    return pickle.loads(
        pq.read_table(path, filesystem=filesystem)["index"][0].as_buffer()
    )


def _search_blocks(
    batches: Iterable[pa.RecordBatch], blocks: list[str], fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def split_batch(batch: pa.RecordBatch, *limit: int) -> list[pa.RecordBatch]:
        return [
            batch[row_slice]
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), *limit
            )
        ]

    for chunk in (
        chunk
        for batch in batches
        for chunk in split_batch(batch, _TEXT_BYTES_PER_CHUNK)
    ):
        normalized = [
            (part["doc_key"], fold(part["text"].to_pylist()))
            for part in split_batch(chunk)
        ]
        for index in map(_load_block, blocks):
            yield from (
                pa.RecordBatch.from_pydict(_aggregate_matches(index, *part), fields)
                for part in normalized
            )


def _aggregate_matches(
    index: PassageIndex, doc_keys: pa.Array, texts: NormalizedTexts
) -> dict:
    """Search the index and aggregate the matches by document and benchmark item."""
    doc_indices, passages, edits, starts, ends = index.search(texts)
    item_indices = index.owners[passages // 2]
    group_starts = np.flatnonzero(
        np.diff([doc_indices, item_indices], prepend=-1).any(axis=0)
    )
    doc_indices = doc_indices[group_starts]
    item_indices = item_indices[group_starts]
    return {
        "doc_key": doc_keys.take(doc_indices),
        "item_id": index.item_ids.take(item_indices),
        "start": texts.origins[np.minimum.reduceat(starts, group_starts)]
        - texts.raw_starts[doc_indices],
        "end": texts.origins[np.maximum.reduceat(ends, group_starts) - 1]
        + 1
        - texts.raw_starts[doc_indices],
        "passages": np.diff(group_starts, append=len(passages)),
        "edits": np.minimum.reduceat(edits, group_starts),
        "short": index.short[item_indices],
        "decisive": index.decisive[item_indices],
    }
