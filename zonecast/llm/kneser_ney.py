"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) stored as a DataFrame.

Tokens are UTF-8 bytes. This needs no tokenizer or vocabulary cut-off, treats every script alike, and
limits a context to 256 continuations, so estimation has no hot keys. An n-gram is packed losslessly into
one integer, as a leading 1 followed by its bytes. Texts are padded with two bytes that UTF-8 never uses.

The model is never broadcast or collected. For scoring, documents are hash-partitioned into blocks of
bounded size. Each block's distinct n-grams are joined with the model, and the statistics are cogrouped
with the block's documents. A frequent n-gram is therefore shuffled once per block, not once per occurrence.

A model greatly overestimates the likelihood of its training text, so texts are split into *folds* by hash
and each fold is scored by a model trained on the others. Exact duplicates fall in the same fold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from zonecast.llm.batches import map_texts, concat_ranges, slice_by_size, to_utf8_bytes
from zonecast.llm.stages import store
from zonecast.operators.skew import shuffle_partitions
from zonecast.sources.workspace import ship_package

ORDER = 5
NUM_FOLDS = 2
BLOCK_BYTES = 2**24

_START, _END = b"\xfe", b"\xff"
_UNIFORM_PROBABILITY = 1 / 256
_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``table`` has one row per ``fold`` and ``gram``.

    ``share`` is the n-gram's discounted probability and ``backoff`` is its backoff weight as a context:

        p(byte | context) = share(context + byte) + backoff(context) * p(byte | context[1:])

    A missing share defaults to 0 and a missing backoff to 1. The base case is the uniform distribution.
    """

    table: DataFrame
    order: int
    folds: int


def train(
    texts: DataFrame, order: int = ORDER, num_folds: int = NUM_FOLDS
) -> KneserNeyModel:
    """Estimate the model from all n-grams of keyed texts. With one fold nothing is held out.

    Empty input produces a uniform model.
    """
    if not 2 <= order <= 7 or num_folds < 1:
        raise ValueError("need an order from 2 to 7 and at least one fold")
    ngram_counts = store(_count_ngrams(texts, order, num_folds))
    counts = store(
        ngram_counts.withColumn("length", F.lit(order)).unionByName(
            _count_continuations(ngram_counts, order)
        )
    )

    context_window = Window.partitionBy("fold", "context")
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    context_total = F.sum("count").over(context_window)
    discounted_probability = (F.col("count") - discount) / context_total
    weighted = (
        counts.join(F.broadcast(_estimate_discounts(counts)), ["fold", "length"])
        .withColumn("context", F.shiftright("gram", 8))
        .withColumns(
            {
                "share": discounted_probability,
                "backoff": F.sum(discount).over(context_window) / context_total,
            }
        )
    )
    stacked = weighted.selectExpr(
        "fold", "stack(2, gram, share, NULL, context, NULL, backoff)"
    )
    table = (
        stacked.toDF("fold", "gram", "share", "backoff")
        .groupBy("fold", "gram")
        .agg(
            F.expr("coalesce(max(share), 0) AS share"),
            F.expr("coalesce(max(backoff), 1) AS backoff"),
        )
    )
    return KneserNeyModel(store(table), order, num_folds)


def perplexity(
    texts: DataFrame, model: KneserNeyModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace the ``text`` of keyed texts with ``n_bytes`` and per-byte ``perplexity``, which includes the end marker."""
    spark = texts.sparkSession
    order = model.order
    num_folds = model.folds
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text) + 64), 0)").first()[
        0
    ]
    blocks_per_fold = math.ceil(
        max(total_bytes / block_bytes, spark.sparkContext.defaultParallelism)
        / num_folds
    )
    passthrough_schema = (
        texts.drop("text")
        .withColumn("n_bytes", F.lit(0).cast("long"))
        .schema.toNullable()
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(
            min(blocks_per_fold * num_folds, shuffle_partitions(spark)), "block"
        ).groupBy("block")

    def build_lookup_keys(docs: pa.Table) -> pa.Table:
        ngrams = _distinct_ngrams(docs, order)
        suffixes = [
            pd.unique(_suffix(ngrams, length)) for length in range(1, order + 1)
        ]
        lookup_keys = pd.unique(
            np.concatenate([*suffixes, *(suffix >> 8 for suffix in suffixes)])
        )
        return pa.table(
            {
                "block": pa.repeat(docs["block"][0], len(lookup_keys)),
                "gram": np.sort(lookup_keys),
            }
        )

    def score_block(docs: pa.Table, model_entries: pa.Table) -> pa.Table:
        return docs.select(passthrough_schema.names).append_column(
            "perplexity", [_compute_perplexities(docs, model_entries, order)]
        )

    block_id = F.pmod(
        F.xxhash64("doc_key"), F.lit(blocks_per_fold)
    ) * num_folds + _assign_fold(num_folds)
    with_block = texts.withColumns(
        {"n_bytes": F.octet_length("text").cast("long"), "block": block_id.cast("int")}
    )
    blocks = group_by_block(
        map_texts(
            with_block,
            _compress,
            f"{passthrough_schema.toDDL()}, block int, packed binary",
        )
    )
    model_entries = (
        blocks.applyInArrow(build_lookup_keys, "block int, gram bigint")
        .withColumn("fold", F.col("block") % num_folds)
        .join(model.table, ["fold", "gram"])
        .selectExpr("block", "gram", "float(share)", "float(backoff)")
    )
    return blocks.cogroup(group_by_block(model_entries)).applyInArrow(
        score_block, f"{passthrough_schema.toDDL()}, perplexity double"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.pmod("doc_key.text_hash", F.lit(num_folds)).cast("int")


def _count_ngrams(texts: DataFrame, order: int, num_folds: int) -> DataFrame:
    """For each ``fold``, count the highest-order n-grams in the texts of the other folds."""
    ship_package(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in np.unique(batch["fold"]):
                fold_texts = to_utf8_bytes(
                    batch["text"].filter(batch["fold"].to_numpy() == fold)
                )
                slices = slice_by_size(
                    np.fromiter(map(len, fold_texts), np.int64), _SLICE_BYTES
                )
                slice_counts = (
                    pd.Series(_extract_ngrams(fold_texts[rows], order)).value_counts(
                        sort=False
                    )
                    for rows in slices
                )
                totals = pd.concat(slice_counts).groupby(level=0).sum()
                columns = [
                    np.full(len(totals), fold),
                    totals.index.to_numpy(),
                    totals.to_numpy(),
                ]
                yield pa.record_batch(columns, ["own", "gram", "count"])

    partial_counts = texts.select(
        "text", _assign_fold(num_folds).alias("fold")
    ).mapInArrow(count_partition, "own int, gram long, count long")
    other_folds = f"explode(filter(sequence(0, {num_folds - 1}), fold -> fold != own OR {num_folds} = 1)) AS fold"
    return (
        partial_counts.selectExpr(other_folds, "gram", "count")
        .groupBy("fold", "gram")
        .agg(F.expr("sum(count) AS count"))
    )


def _count_continuations(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram."""

    def suffix_expr(length: str) -> str:
        return f"gram % shiftleft(1L, 8 * ({length})) + shiftleft(1L, 8 * ({length})) AS gram"

    with_length = ngram_counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order - 1)))
    )
    left_extensions = with_length.selectExpr(
        "fold", "length", suffix_expr("length + 1")
    ).distinct()
    return (
        left_extensions.selectExpr("fold", "length", suffix_expr("length"))
        .groupBy("fold", "length", "gram")
        .count()
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of one, two, and three or more, per fold and n-gram length.

    If the counts of counts are too sparse for a valid estimate, the discount for count ``k`` is ``k / 2``.
    """
    counts_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    scale = F.try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )
    estimates = {
        k: k
        - (k + 1) * scale * F.try_divide(counts_of_counts[k + 1], counts_of_counts[k])
        for k in (1, 2, 3)
    }
    discounts = [
        F.when((value > 0) & (value < k), value).otherwise(k / 2)
        for k, value in estimates.items()
    ]
    return counts.groupBy("fold", "length").agg(F.array(*discounts).alias("discounts"))


def _extract_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte of each text, including its end marker."""
    stream = np.frombuffer(
        b"".join(_START * (order - 1) + text + _END for text in texts), np.uint8
    )
    ngrams = np.ones(len(stream) - order + 1, np.int64)
    for offset in range(order):
        ngrams <<= 8
        ngrams |= stream[offset : offset + len(ngrams)]
    sizes = np.fromiter(map(len, texts), np.int64)
    return ngrams.take(
        concat_ranges(np.cumsum(sizes + order) - (sizes + order), sizes + 1)
    )


def _suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & 256**length - 1 | 256**length


def _compress(batch: pa.RecordBatch) -> dict:
    """Compress texts with zstd, since they dominate shuffle size and Spark's own codec barely shrinks prose."""
    compressed = list(
        map(zstandard.ZstdCompressor(level=1).compress, to_utf8_bytes(batch["text"]))
    )
    return dict(zip(batch.column_names, batch.columns), packed=compressed)


def _iter_block_ngrams(
    docs: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams and the n-gram count per document for each slice of a block."""
    sizes = docs["n_bytes"].to_numpy()
    decompress = zstandard.ZstdDecompressor().decompress
    for rows in slice_by_size(sizes, _SLICE_BYTES):
        yield _extract_ngrams(
            list(map(decompress, docs["packed"][rows].to_pylist())), order
        ), sizes[rows] + 1


def _distinct_ngrams(docs: pa.Table, order: int) -> np.ndarray:
    return pd.unique(
        np.concatenate(
            [pd.unique(ngrams) for ngrams, _ in _iter_block_ngrams(docs, order)]
        )
    )


def _compute_perplexities(
    docs: pa.Table, model_entries: pa.Table, order: int
) -> np.ndarray:
    ngram_index = pd.Index(model_entries["gram"].to_numpy())
    # get_indexer returns -1 for n-grams missing from the model, which selects the appended default.
    discounted = np.append(model_entries["share"].to_numpy(), 0.0)
    backoffs = np.append(model_entries["backoff"].to_numpy(), 1.0)
    mean_log_probs = []
    for ngrams, sizes in _iter_block_ngrams(docs, order):
        codes, unique_ngrams = pd.factorize(ngrams)
        probability = _UNIFORM_PROBABILITY
        for length in range(1, order + 1):
            suffix = _suffix(unique_ngrams, length)
            probability = (
                discounted[ngram_index.get_indexer(suffix)]
                + backoffs[ngram_index.get_indexer(suffix >> 8)] * probability
            )
        mean_log_probs.append(
            np.add.reduceat(np.log(probability)[codes], np.cumsum(sizes) - sizes)
            / sizes
        )
    return np.exp(-np.concatenate(mean_log_probs))
