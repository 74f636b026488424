"""Fuzzy line matching: generate candidate pairs by pigeonhole blocking, then verify them by edit similarity.

Each fingerprint is split into eight blocks. Two fingerprints within Hamming distance five share at least three
blocks, as do most at a slightly larger distance. Two lines are *candidates* if any fingerprint matches in three
blocks, their lengths are compatible, and the total Hamming distance across all fingerprints is small.

Lines are grouped into overlapping length *bands*. A band that is too large for one task is partitioned by a
prefix of the shared blocks, using as many blocks as needed and one fingerprint at a time. This changes the plan
but not the result. Oversized buckets are tiled, and tasks return spanning forests, as in ``hamming``.

Each candidate cluster is then verified in a single task. In a large corpus, false positives can chain unrelated
lines into a cluster too large for one task. Such clusters go through blocking again, this time with their text.
"""

import functools
from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import concat_ranges, slice_by_size
from zonecast.llm.components import connected_components
from zonecast.llm.edits import is_within_edit_distance
from zonecast.llm.hamming import (
    BITS,
    HASH_MULTIPLIER,
    UnionFind,
    Verifier,
    find_edges_in_buckets,
    run_ends,
    mix64,
)
from zonecast.llm.line_prints import NUM_FINGERPRINTS
from zonecast.llm.stages import broadcast_if_small, store

FINGERPRINT_COLUMNS = [f"print_{index}" for index in range(NUM_FINGERPRINTS)]

_BLOCK_BITS = 8
_MIN_SHARED_BLOCKS = 3
# Each entry is a fingerprint index followed by a combination of its block indices.
_BLOCK_COMBINATIONS = [
    (index, *blocks)
    for index in range(NUM_FINGERPRINTS)
    for blocks in combinations(range(BITS // _BLOCK_BITS), _MIN_SHARED_BLOCKS)
]
_ROW_BITS = 24
_ROW_MASK = 2**_ROW_BITS - 1
_NEAREST_ROWS = 16
_PAIRS_PER_BATCH = 2**16
# For size estimates, this many characters of text count as one row of fingerprints.
_CHARS_PER_ROW = 64
# The per-task row limit is divided by this factor when rows include their text.
_TEXT_WEIGHT = 32


@dataclass(frozen=True)
class LineRules:
    """Similarity thresholds and search settings for matching normalised lines.

    Edit similarity is one minus the edit distance divided by the longer length. Lines with fewer than
    ``min_chars`` characters after normalisation, such as blank lines and separators, are always kept.

    Candidates differ in at most ``max_distance`` of their 256 bits, which misses some short or heavily edited
    pairs. An ``exhaustive`` search misses none, but compares all lines of similar length pairwise and is only
    practical for small corpora. ``bucket_rows`` limits the rows per task and never affects the result.
    """

    min_similarity: float = 0.8
    min_chars: int = 1
    max_distance: int = 64
    exhaustive: bool = False
    bucket_rows: int = 2**20

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1 or self.min_chars < 1:
            raise ValueError("need 0 < min_similarity <= 1 and min_chars >= 1")

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each pair, given the length of its longer line."""
        return ((1 - self.min_similarity) * lengths + 1e-6).astype(np.int64)


def find_candidate_clusters(variants: DataFrame, rules: LineRules) -> DataFrame:
    """Return the stored variants that have a candidate, with their connected component as ``bucket``."""
    if rules.exhaustive:
        return _assign_length_bands(variants, rules).withColumnRenamed("band", "bucket")
    roots = connected_components(
        _find_block_edges(
            variants.select("node", "length", *FINGERPRINT_COLUMNS),
            rules.bucket_rows,
            rules,
        )
    )
    members = roots.union(roots.selectExpr("root AS node", "root").distinct())
    return variants.join(members.withColumnRenamed("root", "bucket"), "node")


def find_verified_edges(lines: DataFrame, rules: LineRules) -> DataFrame:
    """Return ``left``/``right`` edges between the candidates in each ``bucket`` whose ``text`` is similar."""
    max_task_rows = -(-rules.bucket_rows // _TEXT_WEIGHT)
    bucket_sizes = lines.groupBy("bucket").agg(
        F.count("*").alias("rows"), F.sum("length").alias("chars")
    )
    max_bucket_rows, total_weight = (
        bucket_sizes.selectExpr(
            "max(rows)", f"sum(rows) + sum(chars) DIV {_CHARS_PER_ROW}"
        )
        .fillna(0)
        .first()
    )

    def cluster_cell(cell: pa.Table) -> np.ndarray:
        clusterer = _LineClusterer(cell, rules)
        clusterer.join_equal_keys(np.arange(len(cell)), clusterer.groups)
        return clusterer.roots()

    if max_bucket_rows <= max_task_rows or rules.exhaustive:
        return find_edges_in_buckets(
            lines, "node", cluster_cell, total_weight, -(-max_task_rows // 2)
        )
    oversized_buckets = broadcast_if_small(
        bucket_sizes.filter(F.col("rows") > max_task_rows)
    )
    regular_lines, overflow_lines = (
        lines.join(oversized_buckets, "bucket", how)
        for how in ("left_anti", "left_semi")
    )
    return find_edges_in_buckets(
        regular_lines, "node", cluster_cell, total_weight, max_task_rows
    ).union(_find_block_edges(overflow_lines.drop("bucket"), max_task_rows, rules))


def _assign_length_bands(lines: DataFrame, rules: LineRules) -> DataFrame:
    """Explode each line into its own length ``band`` and that of its shortest possible match."""
    ratio = max(rules.min_similarity**-2, 1.5)
    band_bounds = (
        F.floor(F.log(ratio, F.col("length") * factor))
        for factor in (rules.min_similarity - 1e-6, 1)
    )
    return lines.withColumn("band", F.explode(F.sequence(*band_bounds)))


def _find_block_edges(
    lines: DataFrame, max_task_rows: int, rules: LineRules
) -> DataFrame:
    """Return edges connecting all candidates, or only verified ones if ``lines`` has a ``text`` column."""
    banded = _assign_length_bands(lines, rules)
    bands_by_depth = defaultdict(dict, {0: {}})
    edge_dfs = []
    for band, num_rows in banded.groupBy("band").count().collect():
        bands_by_depth[
            sum(
                num_rows > max_task_rows << _BLOCK_BITS * depth
                for depth in range(_MIN_SHARED_BLOCKS)
            )
        ][band] = num_rows
    for depth, band_sizes in bands_by_depth.items():
        lines_at_depth = banded.filter(F.col("band").isin(list(band_sizes)))
        prefixes = sorted(
            {combination[: depth and depth + 1] for combination in _BLOCK_COMBINATIONS}
        )
        for _, prefix_group in groupby(prefixes, lambda prefix: prefix[:1]):
            edge_dfs.append(
                store(
                    _find_prefix_edges(
                        lines_at_depth,
                        sum(band_sizes.values()),
                        list(prefix_group),
                        max_task_rows,
                        rules,
                    )
                )
            )
    return functools.reduce(DataFrame.union, edge_dfs)


def _combination_mask(combination: tuple[int, ...]) -> np.uint64:
    return np.uint64(
        sum(2**_BLOCK_BITS - 1 << _BLOCK_BITS * block for block in combination[1:])
    )


def _find_prefix_edges(
    banded: DataFrame,
    num_rows: int,
    prefixes: list[tuple],
    max_task_rows: int,
    rules: LineRules,
) -> DataFrame:
    """Shuffle the rows once per prefix, then search every block combination with that prefix within each task."""

    def bucket_key(prefix_id: int, prefix: tuple) -> Column:
        if not prefix:
            return F.col("band")
        blocks = F.col(FINGERPRINT_COLUMNS[prefix[0]]).bitwiseAND(
            _combination_mask(prefix).view(np.int64).item()
        )
        return F.xxhash64("band", F.lit(prefix_id), blocks)

    def cluster_cell(cell: pa.Table) -> np.ndarray:
        clusterer = _LineClusterer(cell, rules)
        prefix_ids = clusterer.column("prefix")
        for prefix_id, prefix in enumerate(prefixes):
            rows = np.flatnonzero(prefix_ids == prefix_id)
            groups = clusterer.groups[rows]
            fingerprints = clusterer.prints.T.take(rows, axis=1)
            for combination in (
                combination
                for combination in _BLOCK_COMBINATIONS
                if combination[: len(prefix)] == prefix and len(rows)
            ):
                clusterer.join_equal_keys(
                    rows,
                    groups
                    ^ fingerprints[combination[0]] & _combination_mask(combination),
                )
        return clusterer.roots()

    buckets = F.posexplode(
        F.array(
            *(bucket_key(*indexed_prefix) for indexed_prefix in enumerate(prefixes))
        )
    )
    bucketed = banded.select("*", buckets.alias("prefix", "bucket")).drop("band")
    return find_edges_in_buckets(
        bucketed, "node", cluster_cell, num_rows * len(prefixes), -(-max_task_rows // 2)
    )


def _make_verifier(cell: pa.Table, rules: LineRules) -> Verifier:
    texts = cell["text"].to_pylist()
    max_edits = rules.budgets(cell["length"].to_numpy()).tolist()

    @functools.lru_cache(maxsize=_PAIRS_PER_BATCH)
    def is_similar(left: int, right: int) -> bool:
        return is_within_edit_distance(
            texts[left], texts[right], max(max_edits[left], max_edits[right])
        )

    return is_similar


class _LineClusterer:
    """Clusters one task's lines with union-find. Lines are indexed in order of length."""

    def __init__(self, cell: pa.Table, rules: LineRules):
        self._cell, self._rules = cell, rules
        self._order = np.argsort(cell["length"].to_numpy(), kind="stable")
        verifier = _make_verifier(cell, rules) if "text" in cell.column_names else None
        self._forest = UnionFind(cell[FINGERPRINT_COLUMNS[0]].to_numpy(), verifier)
        self.groups = mix64(self.column("group").view(np.uint64))
        self.prints = np.column_stack(
            [self.column(name) for name in FINGERPRINT_COLUMNS]
        ).view(np.uint64)
        lengths = self.column("length")
        # For each line, the number of subsequent lines that are close enough in length to match.
        self._windows = (
            (lengths - rules.budgets(lengths)).searchsorted(lengths, "right")
            - 1
            - np.arange(len(cell))
        )

    def column(self, name: str) -> np.ndarray:
        """Return a column of the cell, sorted by line length."""
        return self._cell[name].to_numpy()[self._order]

    def roots(self) -> np.ndarray:
        """Return the union-find root of each row in the cell."""
        return self._forest.roots()

    def join_equal_keys(self, rows: np.ndarray, keys: np.ndarray) -> None:
        """Pass all candidate pairs with equal keys to the union-find, starting with those closest in length."""
        packed = (keys * HASH_MULTIPLIER).view(np.int64) & ~_ROW_MASK | rows
        packed.sort()
        positions = np.flatnonzero(
            (packed[1:] ^ packed[:-1]).view(np.uint64) <= _ROW_MASK
        )
        limits = packed[positions] + self._windows[packed[positions] & _ROW_MASK]
        for step in range(1, _NEAREST_ROWS + 1):
            in_window = np.flatnonzero(
                (packed.take(positions + step, mode="clip") <= limits)
                & (positions < len(packed) - step)
            )
            if not len(in_window):
                return
            positions = positions[in_window]
            limits = limits[in_window]
            self._offer(
                packed[positions] & _ROW_MASK, packed[positions + step] & _ROW_MASK
            )
        dense_keys = np.unique(limits & ~_ROW_MASK)
        run_starts = packed.searchsorted(dense_keys)
        self._join_dense_runs(
            packed[
                concat_ranges(
                    run_starts,
                    packed.searchsorted(dense_keys | _ROW_MASK, "right") - run_starts,
                )
            ]
        )

    def _join_dense_runs(self, packed: np.ndarray) -> None:
        """Compare only across components, in a growing window, since the neighbour pass has merged most of each run."""
        run_keys = packed & ~_ROW_MASK
        rows = packed & _ROW_MASK
        window_size = _NEAREST_ROWS**2
        while len(rows):
            component_keys = run_keys | self._forest.roots(self._order[rows])
            order = np.argsort(component_keys, kind="stable")
            rows = rows[order]
            component_ends = run_ends(component_keys[order])
            num_following = run_ends(run_keys) - component_ends
            pair_counts = np.minimum(num_following, window_size)
            for batch in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
                pairs = (
                    rows[batch].repeat(pair_counts[batch]),
                    rows[concat_ranges(component_ends[batch], pair_counts[batch])],
                )
                left = np.minimum(*pairs)
                right = np.maximum(*pairs)
                similar_length = right - left <= self._windows[left]
                self._offer(left[similar_length], right[similar_length])
            unfinished = np.isin(run_keys, run_keys[num_following > window_size])
            run_keys = run_keys[unfinished]
            rows = rows[unfinished]
            window_size = window_size**2

    def _offer(self, left: np.ndarray, right: np.ndarray) -> None:
        if not self._rules.exhaustive:
            diff_bits = self.prints.take(left, axis=0) ^ self.prints.take(right, axis=0)
            candidates = np.flatnonzero(
                sum(np.bitwise_count(diff_bits).astype(np.int16).T)
                <= self._rules.max_distance
            )
            equal_blocks = np.bitwise_count(
                (diff_bits[candidates].view(np.uint8) == 0).view(np.uint64)
            )
            candidates = candidates[(equal_blocks >= _MIN_SHARED_BLOCKS).any(axis=1)]
            left, right = left[candidates], right[candidates]
        self._forest.join(self._order[left], self._order[right])
