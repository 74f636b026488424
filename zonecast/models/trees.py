"""Histogram-based decision trees: hyperparameters, split finding and best-first growth.

Implemented here because MLlib's boosted trees support neither Poisson nor quantile loss. The root is node 1
and the children of node ``i`` are ``2i`` and ``2i + 1``. The second child is always the smaller one, so
categories unseen at a node default to the larger child.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np

ROOT = 1

_MIN_GAIN = 1e-9
_BINS_PER_BATCH = 2**13


class NoTrainingRows(ValueError):
    """Raised when the history is too short to produce any training rows for a model."""


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters: number of trees, learning rate and tree size limits.

    ``max_bins`` applies only to numeric features; categorical features get one bin per value. Training does no
    sampling, so ``seed`` only controls which block a row is assigned to and never affects the model.
    ``smoothing`` is added to every node's weight to regularise nodes with little data. Under the
    Poisson loss it is a pseudo-count of incidents added to both the observed and predicted totals.
    """

    trees: int
    learning_rate: float
    max_leaves: int
    min_leaf_rows: int
    seed: int = 42
    max_bins: int = 255
    max_depth: int | None = None
    smoothing: float = 1.0

    def __post_init__(self):
        if (
            self.trees < 1
            or self.max_leaves < 2
            or self.max_bins < 2
            or self.smoothing <= 0
        ):
            raise ValueError(
                "need at least 1 tree, 2 leaves, 2 bins and some smoothing"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError("the learning rate must be above 0 and at most 1")


@dataclass(frozen=True)
class Bins:
    """The bin count of each feature and, for numeric features, the bin edges (``cuts``).

    Categories are encoded as integers from 0. Their last bin holds all unknown and missing values.
    """

    sizes: np.ndarray
    categorical: np.ndarray
    cuts: Sequence[np.ndarray]

    @cached_property
    def starts(self) -> np.ndarray:
        """Offset of each feature's first bin in the global bin index."""
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def features(self) -> np.ndarray:
        """The feature that each bin belongs to."""
        return np.arange(
            len(self.sizes), dtype=np.min_scalar_type(len(self.sizes))
        ).repeat(self.sizes)

    def encode(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Encode feature columns as bin indices, ``codes[row, feature]``."""
        codes = np.empty((len(columns[0]), len(self.sizes)), np.int32)
        for feature, (values, size) in enumerate(zip(columns, self.sizes)):
            if self.categorical[feature]:
                codes[:, feature] = np.where(
                    (values >= 0) & (values < size), values, size - 1
                )
            else:
                codes[:, feature] = np.searchsorted(self.cuts[feature], values)
        return codes


class Sums(NamedTuple):
    """Sparse sums by key: ``values[measure, i]`` corresponds to ``keys[i]``, and ``keys`` is sorted."""

    keys: np.ndarray
    values: np.ndarray

    def merge(self, other: "Sums") -> "Sums":
        """Merge with ``other``, summing the values of matching keys."""
        keys, key_indices = np.unique(
            np.concatenate([self.keys, other.keys]), return_inverse=True
        )
        measures = np.concatenate([self.values, other.values], axis=1)
        return Sums(
            keys,
            np.array(
                [np.bincount(key_indices, measure, len(keys)) for measure in measures]
            ),
        )


class Split(NamedTuple):
    """A node split. ``mask`` has one bit per bin of ``feature``, set if the bin is routed to the second child.

    ``totals`` holds each child's row count, residual sum and weight sum.
    """

    gain: float
    feature: int
    mask: bytes
    totals: tuple[list[float], list[float]]

    def sides(self) -> np.ndarray:
        """Return whether each bin is routed to the second child, followed by up to seven padding entries."""
        return np.unpackbits(
            np.frombuffer(self.mask, np.uint8), bitorder="little"
        ).view(bool)

    def cut(self) -> tuple[int, bool]:
        """Return a numeric split's last bin below the threshold and whether the lower bins go to the second child."""
        bits = int.from_bytes(self.mask, "little")
        transitions = bits ^ bits >> 1
        return (transitions & -transitions).bit_length() - 1, bool(bits & 1)

    def sends(self, codes: np.ndarray, bins: Bins) -> np.ndarray:
        """Return whether each bin index in ``codes`` is routed to the second child."""
        if bins.categorical[self.feature]:
            return self.sides().take(codes, mode="wrap")
        last_bin, lower_is_second = self.cut()
        return codes <= last_bin if lower_is_second else codes > last_bin


class NodeRequest(NamedTuple):
    """The tree nodes to evaluate (``wanted``) and the ``splits`` that route rows to them."""

    splits: dict[int, Split]
    wanted: list[int]


class Tree(NamedTuple):
    """A fitted tree."""

    splits: dict[int, Split]
    leaf_values: dict[int, float]

    def weakest_gain(self) -> float:
        """Return the minimum split gain, or 0 if the tree has no splits."""
        return min((split.gain for split in self.splits.values()), default=0.0)


def find_best_split(
    histogram: Sums, bins: Bins, settings: TreeSettings
) -> Split | None:
    """Return a node's highest-gain split from its sparse histogram of row counts, residuals and weights."""
    sums = np.zeros((len(histogram.values), bins.sizes.sum()))
    sums[:, histogram.keys] = histogram.values
    return find_best_splits([sums], bins, settings)[0]


def find_best_splits(
    histograms: Sequence[np.ndarray], bins: Bins, settings: TreeSettings
) -> list[Split | None]:
    """Return each node's highest-gain split from its dense histogram of row counts, residuals and weights."""
    batches = batched(histograms, 1 + _BINS_PER_BATCH // bins.sizes.sum())
    return [
        split
        for batch in batches
        for split in _search_splits(np.stack(batch, axis=1), bins, settings)
    ]


def _search_splits(
    sums: np.ndarray, bins: Bins, settings: TreeSettings
) -> Iterator[Split | None]:
    """Yield the best split for each node in ``sums[measure, node, bin]``, which is modified in place.

    Categories are sorted by mean residual, which reduces the subset search to a threshold search (Fisher, 1958).
    """

    def compute_leaf_gain(
        residuals: np.ndarray | float, weights: np.ndarray | float
    ) -> np.ndarray | float:
        """Return the second-order estimate of the loss reduction from fitting one leaf to these rows."""
        leaf_gain = residuals * residuals
        leaf_gain /= weights + settings.smoothing
        return leaf_gain

    nodes = np.arange(sums.shape[1])
    features = bins.features
    starts = bins.starts.tolist()
    sizes = bins.sizes.tolist()
    sort_orders = {}
    for feature in bins.categorical.nonzero()[0].tolist():
        feature_sums = sums[:, :, starts[feature] : starts[feature] + sizes[feature]]
        sort_orders[feature] = (
            feature_sums[1] / (feature_sums[2] + settings.smoothing)
        ).argsort(kind="stable")
        feature_sums[:] = feature_sums.reshape(len(feature_sums), -1).take(
            sort_orders[feature] + nodes[:, None] * sizes[feature], axis=1
        )
    # Each feature's bins sum to the node totals, so subtracting those resets the cumulative sum between features.
    totals = sums[:, :, : sizes[0]].sum(axis=2, keepdims=True)
    non_empty = sums[0] > 0
    sums[:, :, bins.starts[1:]] -= totals
    lower_sums = sums.cumsum(axis=2)
    upper_sums = np.subtract(totals, lower_sums, out=sums)
    child_gains = compute_leaf_gain(lower_sums[1], lower_sums[2])
    child_gains += compute_leaf_gain(upper_sums[1], upper_sums[2])
    np.copyto(
        child_gains,
        0,
        where=np.minimum(lower_sums[0], upper_sums[0]) < max(settings.min_leaf_rows, 1),
    )

    # An empty bin ties with the previous bin, so the first maximum is a non-empty bin.
    for node, best_bin in enumerate(child_gains.argmax(axis=1).tolist()):
        lower = lower_sums[:, node, best_bin].tolist()
        upper = upper_sums[:, node, best_bin].tolist()
        gain = child_gains.item(node, best_bin) - compute_leaf_gain(
            totals.item(1, node, 0), totals.item(2, node, 0)
        )
        if gain <= _MIN_GAIN:
            yield None
            continue
        feature = features.item(best_bin)
        upper_is_second = upper[0] <= lower[0]
        start, size = starts[feature], sizes[feature]
        if feature in sort_orders:
            second_bins = (
                slice(best_bin + 1 - start, None)
                if upper_is_second
                else slice(best_bin + 1 - start)
            )
            to_second = np.zeros(size, bool)
            to_second[sort_orders[feature][node, second_bins]] = non_empty[
                node, start : start + size
            ][second_bins]
            mask = np.packbits(to_second, bitorder="little").tobytes()
        else:
            lower_mask = 2 ** (best_bin + 1 - start) - 1
            mask = (
                2**size - 1 - lower_mask if upper_is_second else lower_mask
            ).to_bytes((size + 7) // 8, "little")
        yield Split(
            gain, feature, mask, (lower, upper) if upper_is_second else (upper, lower)
        )


class TreeGrower:
    """Grows one tree best-first, always splitting the leaf with the highest gain next.

    Given a subtree ``root``, it searches every descendant that the full tree might need.
    ``weakest_gain`` is the previous tree's minimum gain. It only guides speculative search and never affects the tree.
    """

    def __init__(
        self, settings: TreeSettings, root: int = ROOT, weakest_gain: float = 0.0
    ):
        self.settings = settings
        self._root = root
        self._max_splits = settings.max_leaves - root.bit_length()
        self._weakest_gain = weakest_gain
        self.searched: dict[int, Split | None] = {}

    def unsearched(
        self, look_ahead: bool, min_gain_fraction: float = 0.0
    ) -> NodeRequest:
        """Return the nodes to search next. No nodes are requested once the tree is fully grown.

        With ``look_ahead``, speculatively include all nodes that may be needed given the splits found so far. This
        builds the same tree in one pass per level instead of one per leaf. Splits below ``min_gain_fraction``
        of the minimum gain are unlikely to be chosen, so their children are deferred until needed.
        """
        splits = {}
        pending = [] if self.searched else [self._root]
        min_gain = self._weakest_gain
        for node in self._split_order():
            split = self.searched[node]
            if not pending:
                min_gain = min(min_gain, split.gain)
            elif not look_ahead or split.gain < min_gain_fraction * min_gain:
                break
            splits[node] = split
            if (
                len(splits) < self._max_splits
                and node.bit_length() != self.settings.max_depth
            ):
                pending += [
                    child
                    for child in (2 * node + 1, 2 * node)
                    if child not in self.searched
                ]
        return NodeRequest(splits, pending)

    def leaves(self) -> NodeRequest:
        """Return a request for the leaves of the fully grown tree."""
        splits = {node: self.searched[node] for node in self._split_order()}
        nodes = [self._root, *(2 * node + side for node in splits for side in (0, 1))]
        return NodeRequest(splits, [node for node in nodes if node not in splits])

    def _split_order(self) -> Iterator[int]:
        heap, new_nodes = [], (self._root,)
        for _ in range(self._max_splits):
            for node in new_nodes:
                if split := self.searched.get(node):
                    heapq.heappush(heap, (-split.gain, node))
            if not heap:
                return
            _, node = heapq.heappop(heap)
            yield node
            new_nodes = 2 * node, 2 * node + 1
