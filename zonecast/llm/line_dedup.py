"""Corpus-wide removal of exact and near-duplicate lines.

Lines are normalised (see ``folding``), and two are connected if their edit similarity is high enough. Only
the first occurrence in each connected component is kept, ordered by ``doc_id`` and line number.

Identical lines are deduplicated into one *variant*. The variants' SimHash fingerprints (see ``line_prints``) are
joined on pigeonhole blocks, which produces candidate clusters without shuffling any text. Text is then fetched
once, only for members of those clusters, for verification (see ``line_links``).
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import map_texts, concat_ranges
from zonecast.llm.components import connected_components
from zonecast.llm.corpus import DOC_KEY_SCHEMA, doc_key, to_keyed_texts
from zonecast.llm.folding import fold
from zonecast.llm.line_links import (
    FINGERPRINT_COLUMNS,
    LineRules,
    find_candidate_clusters,
    find_verified_edges,
)
from zonecast.llm.line_prints import compute_fingerprints
from zonecast.llm.spans import bind
from zonecast.llm.stages import broadcast_if_small, store
from zonecast.operators.skew import join_salted


def remove_duplicate_lines(
    docs: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Return every row of ``docs`` with duplicate lines removed from ``text``. Lines are split on line feeds.

    ``n_lines`` is the original line count, and ``removed_lines`` lists the 0-based numbers of the removed
    lines. Both overwrite existing columns of the same name; other columns pass through. A text with every line
    removed becomes empty, and a null text stays null with zero lines. Null ids sort first, and ties on id are
    broken by text hash. Rows with the same id and text are treated as one document and get the same result.
    Lines are compared without truncation: in roughly linear time if they are similar, and otherwise within the
    band set by the maximum edit distance. Empty input produces no rows.
    """
    line_numbers = F.sort_array(F.collect_list("line_no")).alias("numbers")
    removals = broadcast_if_small(
        duplicate_lines(docs, rules).groupBy("doc_key").agg(line_numbers)
    )
    lines = F.split(docs["text"], "\n")
    result_cols = {
        "text": F.when(removals["numbers"].isNull(), docs["text"]).otherwise(
            _drop_lines(lines, removals["numbers"])
        ),
        "n_lines": F.coalesce(_count_lines(docs["text"]), F.lit(0)).cast("long"),
        "removed_lines": F.coalesce(removals["numbers"], F.array()),
    }
    columns = {name: docs[f"`{name}`"] for name in docs.columns} | result_cols
    joined = docs.join(removals, doc_key(docs) == removals["doc_key"], "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def duplicate_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the ``doc_key`` and ``line_no`` of every duplicate line, excluding each group's first occurrence."""
    texts = to_keyed_texts(docs)
    lines = store(fingerprint_lines(texts, rules.min_chars)).withColumn(
        "place", F.struct("doc_key", "line_no")
    )
    variants = store(
        lines.groupBy("line_hash", "length", *FINGERPRINT_COLUMNS)
        .agg(F.min("place").alias("first"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    repeated_variants = store(
        variants.filter("n_rows > 1").selectExpr(
            "line_hash", f"{FINGERPRINT_COLUMNS[0]} AS print", "first", "n_rows"
        )
    )
    exact_duplicates = join_salted(
        lines.select("line_hash", FINGERPRINT_COLUMNS[0], "place"),
        repeated_variants,
        "line_hash",
        spread_by="place",
    )
    exact_duplicates = exact_duplicates.filter(
        f"{FINGERPRINT_COLUMNS[0]} = print AND place != first"
    )

    near_duplicates = connected_components(
        find_verified_edges(
            _join_variant_text(find_candidate_clusters(variants, rules), texts), rules
        )
    )
    return (
        exact_duplicates.select("place.*")
        .union(near_duplicates.select("node.*"))
        .distinct()
    )


def fingerprint_lines(texts: DataFrame, min_chars: int = 1) -> DataFrame:
    """Fingerprint each line of keyed texts that has at least ``min_chars`` characters after normalisation.

    Returns ``doc_key``, ``line_no``, the normalised ``length``, the exact ``line_hash`` and ``FINGERPRINT_COLUMNS``.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        lines_per_doc = [text.split("\n") for text in batch["text"].to_pylist()]
        line_counts = np.fromiter(map(len, lines_per_doc), np.int64)
        codes, starts, ends, *_ = fold(list(chain.from_iterable(lines_per_doc)))
        eligible = np.flatnonzero(ends - starts >= min_chars)
        spans = map(slice, starts[eligible].tolist(), ends[eligible].tolist())
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(codes.data.__getitem__, spans)), np.uint64
        )
        return {
            "doc_key": batch["doc_key"].take(
                np.repeat(np.arange(len(line_counts)), line_counts)[eligible]
            ),
            "line_no": concat_ranges(np.zeros_like(line_counts), line_counts)[eligible],
            "length": (ends - starts)[eligible],
            "line_hash": hashes.view(np.int64),
            **dict(
                zip(
                    FINGERPRINT_COLUMNS,
                    compute_fingerprints(codes, ends)[eligible].view(np.int64).T,
                )
            ),
        }

    schema = f"{DOC_KEY_SCHEMA}, line_no int, length int, line_hash bigint, {' bigint, '.join(FINGERPRINT_COLUMNS)} bigint"
    return map_texts(texts, fingerprint_batch, schema)


def _join_variant_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each clustered variant with the normalised ``text`` of its first occurrence."""
    passthrough_cols = "bucket", "length", *FINGERPRINT_COLUMNS
    member = F.struct(*passthrough_cols, "first.line_no")
    by_document = members.groupBy(F.col("first.doc_key").alias("doc_key"))
    members_per_doc = broadcast_if_small(
        by_document.agg(F.collect_list(member).alias("wanted"))
    )

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda variant: variant.withField("text", lines[variant.line_no])
        )

    def normalise_batch(batch: pa.RecordBatch) -> dict:
        return dict(
            zip(batch.column_names, batch.columns),
            text=fold(batch["text"].to_pylist()).texts(),
        )

    with_text = texts.join(members_per_doc, "doc_key").select(
        "doc_key", F.inline(bind(F.split("text", "\n"), attach_text))
    )
    raw_lines = with_text.selectExpr(
        *passthrough_cols, "struct(doc_key, line_no) AS node", "text"
    )
    return store(
        map_texts(
            raw_lines, normalise_batch, raw_lines.schema.toNullable().toDDL()
        ).distinct()
    )


def _count_lines(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining, lambda line_no: lines[line_no]), "\n"
        )

    return bind(lines, join_remaining)
