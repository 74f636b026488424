"""Near-duplicate document detection with SimHash (Charikar, 2002).

Words are split on ASCII whitespace, and only A-Z is lowercased. Every shingle of ``shingle_words`` words,
including repeats, contributes its XXH64 hash to a bitwise majority vote. Fingerprints are deduplicated
before the search, so only distinct ones are compared in the pigeonhole blocks of ``hamming``.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import map_texts, to_utf8_bytes
from zonecast.llm.components import connected_components
from zonecast.llm.corpus import (
    DOC_KEY_SCHEMA,
    drop_documents,
    to_keyed_texts,
    select_documents,
)
from zonecast.llm.hamming import find_hamming_edges, majority_bits
from zonecast.llm.stages import store
from zonecast.operators.skew import join_salted

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Each row has ``doc_id``, ``doc_key``, its signed ``fingerprint``, the ``keeper`` (the key of its
    group's first document), ``component_id`` (that document's id) and ``group_size`` in rows.

    A text shorter than ``shingle_words`` words is a single shingle. A null or wordless text has fingerprint zero
    and is linked like any other. Null ids sort last, so ``component_id`` is null only if all ids in the group
    are, and ties on id are broken by text hash. Duplicate rows share a group. All shingles are hashed,
    regardless of text length. Empty input returns no rows, and extra columns are ignored.
    """
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = store(
        map_texts(
            to_keyed_texts(docs),
            fingerprint_batch,
            f"{DOC_KEY_SCHEMA}, fingerprint bigint",
        )
    )
    first_doc = F.min(
        F.struct(F.isnull("doc_key.doc_id").alias("unnumbered"), "doc_key")
    )
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(
            first_doc.alias("first"), F.count("*").alias("n_rows")
        )
    )

    components = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), "fingerprint", max_distance)
    )
    with_roots = store(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = store(
        with_roots.groupBy("root").agg(
            F.min("first")["doc_key"].alias("keeper"), F.sum("n_rows").alias("n_rows")
        )
    )
    members = with_roots.selectExpr("fingerprint", "root", "n_rows AS copies")
    labels = join_salted(members, groups, "root", spread_by="fingerprint")
    labels = store(
        labels.selectExpr(
            "fingerprint", "keeper", "n_rows AS group_size", "copies AS n_rows"
        )
    )
    return join_salted(
        fingerprints, labels, "fingerprint", spread_by="doc_key"
    ).selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        "keeper",
        "keeper.doc_id AS component_id",
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all columns: the ``keeper`` document, deduplicated if it repeats."""
    groups = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    duplicate_keys = store(
        groups.groupBy("doc_key", "keeper")
        .count()
        .filter("doc_key != keeper OR count > 1")
    )
    duplicated_keepers = select_documents(
        docs, duplicate_keys.filter("doc_key = keeper")
    )
    return drop_documents(docs, duplicate_keys).union(
        duplicated_keepers.dropDuplicates(["doc_id", "text"])
    )


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> dict:
    hashes = [
        _hash_shingles(text.lower().split(), shingle_words)
        for text in to_utf8_bytes(batch["text"])
    ]
    shingle_counts = np.fromiter(map(len, hashes), np.int64)
    return {
        "doc_key": batch["doc_key"],
        "fingerprint": majority_bits(np.concatenate(hashes), shingle_counts),
    }


def _hash_shingles(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
