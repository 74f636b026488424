"""64-bit SimHash fingerprints, and an exact self-join on their Hamming distance (Manku et al., 2007).

If two fingerprints that differ in at most ``d`` bits are split into ``d + s`` blocks, at least ``s``
blocks match. Rows are therefore shuffled once per combination of ``s`` blocks, into *buckets* keyed by
those blocks. ``s`` grows with the row count, which keeps typical buckets small without affecting the
result. Within a task, a second, interleaved split subdivides each bucket.

Skewed buckets are salted into *tiles*, and every pair of tiles is compared in some task. This bounds
task memory without dropping candidates. Tasks return spanning forests instead of all pairs and skip rows
that are already connected, so the edge count is linear in the size of a near-duplicate cluster.
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import concat_ranges
from zonecast.llm.stages import store
from zonecast.operators.skew import shuffle_partitions
from zonecast.sources.workspace import ship_package

BITS = 64
TILE_ROWS = 2**15

_BUCKET_ROWS = 2**11
_CELL_ROWS = 2**16
_DENSE_RUN_THRESHOLD = 128
_EVERY_FOURTH_BIT = np.uint64(0x1111111111111111)
_LOWER_NIBBLES = np.uint64(0x0F0F0F0F0F0F0F0F)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Verifier = Callable[[int, int], bool]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a signed fingerprint per run of hashes by bitwise majority vote. ``sizes`` holds the run lengths.

    Sixteen bit positions are counted in parallel, one per nibble of a word, for up to 15 hashes at a time.
    The nibbles are then unpacked into bytes and summed for up to 17 such counts. Only those sums are widened.
    """
    nibble_starts, counts = _split_runs(sizes, 15)
    byte_starts, counts = _split_runs(counts, 17)
    votes = np.empty((len(byte_starts), 8), np.uint64)
    for bit in range(4):
        nibbles = np.add.reduceat(hashes >> bit & _EVERY_FOURTH_BIT, nibble_starts)
        for shift in (0, 4):
            votes[:, bit + shift] = np.add.reduceat(
                nibbles >> shift & _LOWER_NIBBLES, byte_starts
            )
    non_empty = sizes > 0
    totals = np.zeros((len(sizes), BITS), np.uint32)
    totals[non_empty] = np.add.reduceat(
        votes.view(np.uint8), (np.cumsum(counts) - counts)[non_empty], dtype=np.uint32
    )
    majority = (totals > sizes[:, None] // 2).reshape(-1, 8, 8)
    return np.packbits(majority.transpose(0, 2, 1), bitorder="little").view(np.int64)


def _split_runs(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Split consecutive runs into chunks of at most ``limit``. Return the chunk offsets and chunk count per run."""
    counts = -(-sizes // limit)
    return (
        np.repeat(np.cumsum(sizes) - sizes, counts)
        + limit * concat_ranges(np.zeros_like(counts), counts),
        counts,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with a multiply-xorshift mixer to distribute their bits evenly."""
    values = values * HASH_MULTIPLIER
    values ^= values >> 32
    values *= HASH_MULTIPLIER
    values ^= values >> 32
    return values


def block_masks(max_distance: int, num_rows: int) -> list[int]:
    """Return signed bit masks for bucketing, chosen to keep the average bucket small.

    Fingerprints within ``max_distance`` of each other match under at least one mask.
    """
    for matching_blocks in count(1):
        num_blocks = max_distance + matching_blocks
        if num_rows <= _BUCKET_ROWS * 2 ** (BITS * matching_blocks / num_blocks):
            break
    boundaries = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    masks = map(
        sum,
        combinations(
            [2**high - 2**low for low, high in pairwise(boundaries)], matching_blocks
        ),
    )
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def find_hamming_edges(
    df: DataFrame, node_col: str, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``max_distance``.

    ``df`` must be materialised and deduplicated, with a ``fingerprint`` column and the column ``node_col``.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    num_rows = df.count()
    masks = block_masks(max_distance, num_rows)
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = df.select(
        *dict.fromkeys(["fingerprint", node_col]),
        F.explode(F.array(*buckets)).alias("bucket"),
    )

    def find_roots(cell: pa.Table) -> np.ndarray:
        return _find_component_roots(
            *(
                cell[name].to_numpy().view(np.uint64)
                for name in ("fingerprint", "group")
            ),
            max_distance,
        )

    return find_edges_in_buckets(
        bucketed, node_col, find_roots, num_rows * len(masks), tile_rows
    )


def find_edges_in_buckets(
    bucketed: DataFrame,
    node_col: str,
    find_roots: Callable[[pa.Table], np.ndarray],
    num_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Return edges (``left``, ``right``) between rows in the same ``bucket``.

    ``num_rows`` is the approximate row count of ``bucketed``. ``find_roots`` receives a table of complete
    ``group``s and returns the index of each row's root.
    """
    spark = bucketed.sparkSession
    ship_package(spark)
    tiled, num_extra_rows = _tile_skewed_buckets(bucketed, node_col, tile_rows)

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        roots = find_roots(cell)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "left": cell[node_col].take(roots[non_roots]),
                "right": cell[node_col].take(non_roots),
            }
        )

    num_cells = max(
        math.ceil((num_rows + num_extra_rows) / _CELL_ROWS),
        spark.sparkContext.defaultParallelism,
    )
    node_type = bucketed.schema[node_col].dataType.simpleString()
    return (
        tiled.withColumn("cell", F.pmod("group", F.lit(num_cells)).cast("int"))
        .repartitionById(min(num_cells, shuffle_partitions(spark)), "cell")
        .groupBy("cell")
        .applyInArrow(find_cell_edges, f"left {node_type}, right {node_type}")
    )


def _tile_skewed_buckets(
    bucketed: DataFrame, node_col: str, tile_rows: int
) -> tuple[DataFrame, int]:
    """Replicate each row to its ``group``s. Return the result and the number of rows added for skewed buckets.

    A group is either a whole bucket or a pair of tiles from a skewed bucket.
    """
    sizes = bucketed.groupBy("bucket").count().filter(F.col("count") > 2 * tile_rows)
    skewed_buckets = store(
        sizes.withColumn("tiles", F.ceil(F.col("count") / tile_rows))
    )
    num_extra_rows = skewed_buckets.selectExpr(
        "coalesce(sum(count * (tiles - 2)), 0)"
    ).first()[0]
    if not num_extra_rows:
        return bucketed.withColumnRenamed("bucket", "group"), 0
    tiled = (
        bucketed.join(skewed_buckets, "bucket", "left")
        .fillna(2, ["tiles"])
        .withColumn("own", F.pmod(F.xxhash64(node_col), "tiles"))
        .withColumn(
            "other", F.expr("explode(array_remove(sequence(0, tiles - 1), own))")
        )
    )
    group = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return (
        tiled.select(*bucketed.drop("bucket").columns, group.alias("group")),
        num_extra_rows,
    )


def _find_component_roots(
    fingerprints: np.ndarray, groups: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return each row's component root after connecting rows of the same group within ``max_distance``."""
    union_find = UnionFind(fingerprints.view(np.int64))
    for block in range(max_distance + 1):
        mask = np.uint64(sum(1 << bit for bit in range(block, BITS, max_distance + 1)))
        run_keys = mix64(groups + (fingerprints & mask)) >> 24 << 24
        order = (
            np.sort(run_keys | np.arange(len(run_keys), dtype=np.uint64)).view(np.int64)
            & 2**24 - 1
        )
        has_dense_run = (
            run_keys[order[_DENSE_RUN_THRESHOLD:]]
            == run_keys[order[:-_DENSE_RUN_THRESHOLD]]
        ).any()
        # Comparing adjacent rows first connects most of a dense run, so the full pass can skip those rows.
        for max_candidates in (1, len(order)) if has_dense_run else (len(order),):
            keys = run_keys | union_find.roots().astype(np.uint64)
            order = (
                order[np.argsort(keys[order], kind="stable")]
                if has_dense_run
                else order
            )
            for left, right in _find_close_pairs(
                fingerprints[order],
                run_keys[order],
                keys[order],
                max_distance,
                max_candidates,
            ):
                union_find.join(order[left], order[right])
    return union_find.roots()


def _find_close_pairs(
    fingerprints: np.ndarray,
    run_keys: np.ndarray,
    trees: np.ndarray,
    max_distance: int,
    max_candidates: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose fingerprints are within ``max_distance``.

    Rows must be sorted. Each is compared with up to ``max_candidates`` later rows in its run, skipping the
    adjacent rows that belong to the same union-find tree.
    """
    starts, ends = run_ends(trees), run_ends(run_keys)
    left = np.flatnonzero(starts < ends)
    candidate_counts = np.minimum(ends - starts, max_candidates)[left]
    order = np.argsort(
        candidate_counts.astype(np.min_scalar_type(candidate_counts.max(initial=0))),
        kind="stable",
    )
    left = left[order]
    left_fingerprints = fingerprints[left]
    starts = starts[left]
    for offset, num_done in enumerate(np.bincount(candidate_counts).cumsum()[:-1]):
        distances = np.bitwise_count(
            left_fingerprints[num_done:] ^ fingerprints[offset:].take(starts[num_done:])
        )
        if len(matches := np.flatnonzero(distances <= max_distance) + num_done):
            yield left[matches], starts[matches] + offset


def run_ends(keys: np.ndarray) -> np.ndarray:
    """Return, for each key, the exclusive end index of its run of equal keys."""
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    return np.repeat(ends, np.diff(ends, prepend=0))


class UnionFind:
    """Disjoint sets of row indices. The lowest-ranked row is the root, so tasks tend to pick the same one."""

    def __init__(self, ranks: np.ndarray, verify: Verifier | None = None):
        self._parents = np.arange(len(ranks))
        self._ranks = ranks
        self._verify = verify

    def roots(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the roots of the given rows (all rows by default)."""
        while not np.array_equal(
            grandparents := self._parents[self._parents[rows]], self._parents[rows]
        ):
            self._parents[rows] = grandparents
        return grandparents

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair that passes the verifier."""
        disconnected = self.roots(left) != self.roots(right)
        for pair in zip(left[disconnected].tolist(), right[disconnected].tolist()):
            low, high = sorted(map(self._root, pair), key=self._ranks.item)
            if low != high and (self._verify is None or self._verify(*sorted(pair))):
                self._parents[high] = low

    def _root(self, row: int) -> int:
        parents = self._parents
        while (parent := parents.item(row)) != row:
            parents[row] = parents.item(parent)
            row = parent
        return row
