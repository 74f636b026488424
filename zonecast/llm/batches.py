"""Helpers for applying vectorised transforms to text in batches bounded by byte size rather than row count."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.llm.worker_memory import release_unused
from zonecast.sources.workspace import ship_package

# Small enough that a slice's per-character arrays fit in the CPU cache.
SLICE_BYTES = 2**18

_ROWS_PER_BATCH = 128


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_texts(
    table: DataFrame,
    transform: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to batches sliced by ``text`` size. It must return the columns of ``schema`` as a dict."""
    ship_package(table.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), slice_bytes
            ):
                yield pa.RecordBatch.from_pydict(
                    transform(batch[row_slice]), arrow_schema
                )
        release_unused()

    return table.mapInArrow(process_partition, schema)


def map_rows(
    table: DataFrame, transform: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as dicts, converting in small batches to limit memory use."""
    ship_package(table.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for rows in batched(
            transform(chain.from_iterable(chunk.to_pylist() for chunk in chunks)),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return table.mapInArrow(process_partition, schema)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices whose ``sizes`` sum to at most ``limit``, excluding each slice's last row."""
    offsets = np.cumsum(sizes + 1) - (sizes + 1)
    slice_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(sizes)]))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text without decoding."""
    return texts.cast(pa.large_binary()).to_pylist()


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )
