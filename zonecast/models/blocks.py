"""Per-task operations on a block of training rows: aggregate statistics by tree node and update scores."""

import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np

from zonecast.models.losses import Loss, pack_complex
from zonecast.models.trees import ROOT, Bins, NodeRequest, Split, Sums, Tree

NODES_PER_BATCH = 64

_ROWS_PER_BATCH = 2**13
_SWEEP_BATCH_SIZE = 2**15
_MIN_ROWS_PER_CELL = 100

RowSelector = np.ndarray | slice


class Block(NamedTuple):
    """A subset of one model's training rows, with their labels and current scores.

    Adjacent features are grouped into a *bundle* as long as their bins have few distinct combinations, or *cells*.
    A row is stored and aggregated once per bundle instead of once per feature. ``bundles[bundle][member, cell]``
    is a feature's bin, and ``cells[bundle, row]`` is a cell ID, numbered consecutively across bundles. Only cells
    present in the block are stored, so its histograms stay small regardless of the full table's cardinality.
    """

    model: int
    bundles: list[np.ndarray]
    cells: np.ndarray
    labels: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(
        cls, model: int, bins: Bins, columns: Sequence[np.ndarray], labels: np.ndarray
    ) -> "Block":
        """Build a block by binning and bundling the feature columns."""
        bundles, cells = [], []
        for codes, start, size in zip(bins.encode(columns).T, bins.starts, bins.sizes):
            if bundles:
                pairs, ids = np.unique(cells[-1] * size + codes, return_inverse=True)
                if len(pairs) * _MIN_ROWS_PER_CELL <= len(labels):
                    bundles[-1], cells[-1] = (
                        np.vstack(
                            [bundles[-1][:, pairs // size], start + pairs % size]
                        ),
                        ids,
                    )
                    continue
            used_codes, ids = np.unique(codes, return_inverse=True)
            bundles.append(start + used_codes[None])
            cells.append(ids)
        return cls(
            model,
            *_pack_bundles(bundles, cells),
            downcast_counts(labels),
            np.zeros(len(labels))
        )

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        """Concatenate blocks of one model. Their bundles differ, so each feature gets its own bundle."""
        bundles, cells = [], []
        for members in zip(*(block.members() for block in blocks)):
            used_bins = np.unique(np.concatenate([bin_ids for *_, bin_ids in members]))
            cell_ids = []
            for block, (bundle, offset, bin_ids) in zip(blocks, members):
                cell_ids.append(
                    used_bins.searchsorted(bin_ids)
                    .astype(np.uint32)
                    .take(block.cells[bundle] - offset)
                )
            bundles.append(used_bins[None])
            cells.append(np.concatenate(cell_ids))
        models, *_, labels, scores = zip(*blocks)
        return cls(
            models[0],
            *_pack_bundles(bundles, cells),
            np.concatenate(labels),
            np.concatenate(scores)
        )

    def in_runs(self) -> "Block":
        """Return the block sorted by cell, so that the first bundle can be run-length encoded."""
        order = np.lexsort(self.cells[::-1])
        return Block(
            self.model,
            self.bundles,
            *(column.take(order, axis=-1) for column in self[2:])
        )

    def members(self) -> list[tuple[int, int, np.ndarray]]:
        """Return each feature's bundle index, that bundle's cell offset, and the feature's bin ID per cell."""
        return _members(self.bundles)


def _members(bundles: Sequence[np.ndarray]) -> list[tuple[int, int, np.ndarray]]:
    offsets = _bundle_offsets(bundles)
    return [
        (index, offsets[index], bin_ids)
        for index, bundle in enumerate(bundles)
        for bin_ids in bundle
    ]


def _bundle_offsets(bundles: Sequence[np.ndarray]) -> list[int]:
    return list(accumulate((bundle.shape[1] for bundle in bundles), initial=0))


def _pack_bundles(
    bundles: Sequence[np.ndarray], cells: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    *offsets, num_cells = _bundle_offsets(bundles)
    bin_dtype = np.min_scalar_type(bundles[-1].max())
    cell_dtype = np.min_scalar_type(num_cells)
    cell_ids = np.stack(
        [
            local_ids.astype(cell_dtype) + offset
            for local_ids, offset in zip(cells, offsets)
        ]
    )
    return [bundle.astype(bin_dtype) for bundle in bundles], cell_ids


def downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned dtype that fits; return other values unchanged."""
    dtype = np.min_scalar_type(int(np.fmin(values.max(initial=0), 2**32 - 1)))
    downcast = values.clip(0, np.iinfo(dtype).max).astype(dtype)
    return downcast if (downcast == values).all() else values


def look_up(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values by index. Indices must be in range: wrap mode is used because it beats bounds checking."""
    return table.take(places, mode="wrap")


def _take_rows(values: np.ndarray, rows: RowSelector) -> np.ndarray:
    return (
        values[..., rows]
        if isinstance(rows, slice)
        else values.take(rows, axis=-1, mode="wrap")
    )


class BundleLayout:
    """Mapping between bundle cells and feature bins.

    ``codes`` holds each feature's bundle index, that bundle's cell offset, and the feature-local bin per cell.
    """

    def __init__(self, bundles: Sequence[np.ndarray], bins: Bins):
        *self.firsts, self.size = _bundle_offsets(bundles)
        self._members = _members(bundles)
        self._bins = bins
        self.codes = [
            (*location, bin_ids - start)
            for (*location, bin_ids), start in zip(self._members, bins.starts)
        ]

    def allowed(
        self, wanted: Sequence[int], splits: dict[int, Split], root: int
    ) -> tuple[np.ndarray, set[int]]:
        """Return each cell's bitmask of reachable requested nodes, and the bundles tested on the paths to them.

        A row belongs to the node whose bit is set in all of its cells (Lucchese et al., 2015).
        """
        subtree_bits = defaultdict(int)
        all_bits = 2 ** len(wanted) - 1
        for index, node in enumerate(wanted):
            for levels_up in range(node.bit_length() - root.bit_length()):
                subtree_bits[node >> levels_up] |= 1 << index
        cell_masks = np.full(self.size, all_bits, np.min_scalar_type(all_bits))
        tested_bundles = set()
        parents_by_feature = defaultdict(list)
        for parent in {node // 2 for node in subtree_bits}:
            parents_by_feature[splits[parent].feature].append(parent)
        for feature, parents in parents_by_feature.items():
            split_masks = np.frombuffer(
                b"".join(splits[parent].mask for parent in parents), np.uint8
            )
            goes_right = np.unpackbits(split_masks, bitorder="little").reshape(
                len(parents), -1
            )
            child_bits = np.array(
                [[subtree_bits[2 * p], subtree_bits[2 * p + 1]] for p in parents],
                cell_masks.dtype,
            )
            # A bin cannot reach any node under the child that it is not routed to.
            unreachable = (
                goes_right * (child_bits[:, :1] | child_bits[:, 1:]) ^ child_bits[:, 1:]
            )
            bundle, offset, codes = self.codes[feature]
            cell_masks[offset : offset + len(codes)] &= look_up(
                ~np.bitwise_or.reduce(unreachable), codes
            )
            tested_bundles.add(bundle)
        return cell_masks, tested_bundles

    def by_bin(self, sums: np.ndarray) -> np.ndarray:
        """Aggregate ``sums[node, cell]`` by used bin. Both the cell and bin axes end with an empty sentinel."""
        _, cells, offsets = self._cells_by_bin
        return np.add.reduceat(sums.take(cells, axis=1), offsets, axis=1)

    @property
    def used_bins(self) -> np.ndarray:
        """IDs of the bins present in the bundles."""
        return self._cells_by_bin[0]

    @cached_property
    def columns(self) -> np.ndarray:
        """Each bin's index in ``used_bins``. Unused bins map to the empty sentinel at the end."""
        columns = np.full(self._bins.sizes.sum(), len(self.used_bins))
        columns[self.used_bins] = np.arange(len(self.used_bins))
        return columns

    @cached_property
    def _cells_by_bin(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The used bins, the cells grouped by bin, and each group's offset. An empty sentinel cell is appended."""
        bin_ids = np.concatenate([ids for *_, ids in self._members])
        cells = np.concatenate(
            [np.arange(offset, offset + len(ids)) for _, offset, ids in self._members]
        )
        order = bin_ids.argsort(kind="stable")
        bin_ids = bin_ids.take(order)
        starts = np.flatnonzero(np.append(True, bin_ids[1:] != bin_ids[:-1]))
        return (
            bin_ids[starts].astype(np.intp),
            np.append(cells.take(order), self.size),
            np.append(starts, len(bin_ids)),
        )


class NodeAggregator:
    """Aggregates a block's rows by tree node, caching intermediate results."""

    def __init__(self, block: Block, bins: Bins, loss: Loss, root: int = ROOT):
        self._block = block
        self._bins = bins
        self._loss = loss
        self._root = root
        self._layout = BundleLayout(block.bundles, bins)
        self._mark = loss.mark(block.labels)
        self._rows: dict[int, np.ndarray] = {}
        self._all_tallies: np.ndarray | None = None
        self._last_root: tuple[np.ndarray, np.ndarray] | None = None
        self._codes: dict[int, np.ndarray] = {}
        self._swept = False

    def locate(self, nodes: NodeRequest) -> None:
        """Cache the row indices of disjoint nodes with one scan per batch, instead of one traversal per node."""
        for node_batch in batched(nodes.wanted, NODES_PER_BATCH):
            rows, node_indices = self._sweep(node_batch, nodes.splits)
            self._rows |= {
                node: rows.compress(node_indices == index)
                for index, node in enumerate(node_batch)
            }

    def histogram(self, node: int, splits: dict[int, Split]) -> Sums:
        """Return the row counts, residual sums and weight sums of a node's non-empty bins."""
        (sums,) = self._count(self._rows_in(node, splits), None, 1)
        non_empty = sums[0].nonzero()[0]
        return Sums(self._layout.used_bins[non_empty], sums.take(non_empty, axis=1))

    def add_histograms(
        self, totals: np.ndarray, nodes: NodeRequest, sweep: bool
    ) -> None:
        """Add the row counts, residuals and weights of disjoint nodes to ``totals[node, measure, bin]``.

        With ``sweep``, rows are found by a full scan, which suits a block that is queried only once.
        """
        for start in range(0, len(nodes.wanted), NODES_PER_BATCH):
            batch = nodes.wanted[start : start + NODES_PER_BATCH]
            if self._root in batch and self._mark and not sweep:
                sums = self._measures(self._root_tallies())
            else:
                sums = self._count(
                    *(self._sweep if sweep else self._descend)(batch, nodes.splits),
                    len(batch)
                )
            totals[start : start + len(batch)] += sums.take(
                self._layout.columns, axis=2
            )

    def summary(self, node: int, splits: dict[int, Split]) -> Sums:
        """Return the statistics that the loss needs to compute a leaf value."""
        return self._loss.summarise(
            *self._labels_and_scores(self._rows_in(node, splits))
        )

    def whole_summary(self, node: int, splits: dict[int, Split]) -> Sums:
        """Like ``summary``, for a block that holds all of the leaf's rows."""
        return self._loss.summarise_whole(
            *self._labels_and_scores(self._rows_in(node, splits))
        )

    def part(self, node: int, splits: dict[int, Split]) -> Block:
        """Return the block filtered to a node's rows."""
        (model, bundles, *columns), rows = self._block, self._rows_in(node, splits)
        return Block(
            model, bundles, *(column.take(rows, axis=-1) for column in columns)
        )

    def advanced(self, tree: Tree) -> Block:
        """Return a new block with the fitted tree's predictions added to its scores."""
        scores = self._block.scores.copy()
        if self._rows:
            leaf_indices = np.zeros(
                len(scores), np.min_scalar_type(len(tree.leaf_values))
            )
            for index, leaf in enumerate(tree.leaf_values):
                leaf_indices[self._rows_in(leaf, tree.splits)] = index
            scores += look_up(np.array(list(tree.leaf_values.values())), leaf_indices)
            return self._block._replace(scores=scores)
        for leaves in batched(tree.leaf_values, NODES_PER_BATCH):
            get_row_masks = self._node_bits(leaves, tree.splits)
            values = np.zeros(NODES_PER_BATCH + 1)
            values[: len(leaves)] = [tree.leaf_values[leaf] for leaf in leaves]
            for start in range(0, len(scores), _SWEEP_BATCH_SIZE):
                batch = slice(start, start + _SWEEP_BATCH_SIZE)
                scores[batch] += look_up(
                    values, np.bitwise_count(get_row_masks(batch) - 1)
                )
        return self._block._replace(scores=scores)

    def advance(self, tree: Tree) -> None:
        """Update the scores and reset the per-tree caches, keeping score-independent state."""
        self._block, self._rows, self._all_tallies = self.advanced(tree), {}, None

    def _root_tallies(self) -> np.ndarray:
        """Sum the packed statistics of all rows by bin, incrementally from the previous tree's sums.

        Labels never change, and under a quantile loss only the few rows whose score crossed their label do.
        """
        stats = self._tallies(slice(None))
        all_rows = self._rows_in(self._root, {})
        if self._last_root is None:
            sums = self._total(all_rows, None, 1, self._tallies)
        else:
            previous_stats, sums = self._last_root
            delta = stats.real - previous_stats.real
            changed = delta != 0
            rows = (
                all_rows
                if 2 * np.count_nonzero(changed) > len(delta)
                else changed.nonzero()[0]
            )
            sums = sums + self._total(rows, None, 1, partial(_take_rows, delta))
        self._last_root = stats, sums
        return sums

    def _tallies(self, rows: RowSelector) -> np.ndarray:
        """Return the packed statistics of the selected rows.

        They are cached for top-down traversal, which revisits a row at every level. A scan reads it at most once.
        """
        if self._swept:
            return self._loss.tallies(*self._labels_and_scores(rows), self._mark)
        if self._all_tallies is None:
            self._all_tallies = self._loss.tallies(
                self._block.labels, self._block.scores, self._mark
            )
        return _take_rows(self._all_tallies, rows)

    def _labels_and_scores(self, rows: RowSelector) -> tuple[np.ndarray, np.ndarray]:
        return _take_rows(self._block.labels, rows), _take_rows(
            self._block.scores, rows
        )

    def _descend(
        self, wanted: Sequence[int], splits: dict[int, Split]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of disjoint nodes and each row's index into ``wanted``, by top-down traversal."""
        rows = [self._rows_in(node, splits) for node in wanted]
        return np.concatenate(rows), np.arange(len(rows), dtype=np.uint8).repeat(
            [len(node_rows) for node_rows in rows]
        )

    def _sweep(
        self, wanted: Sequence[int], splits: dict[int, Split]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_descend``, but with a single scan over all rows, regardless of node depth."""
        self._swept = True
        if self._root in wanted:
            return np.arange(len(self._block.labels)), np.zeros(
                len(self._block.labels), np.uint8
            )
        get_row_masks = self._node_bits(wanted, splits)
        rows = []
        node_indices = []
        for start in range(0, len(self._block.labels), _SWEEP_BATCH_SIZE):
            row_masks = get_row_masks(slice(start, start + _SWEEP_BATCH_SIZE))
            matched = (row_masks != 0).nonzero()[0]
            node_indices.append(np.bitwise_count(look_up(row_masks, matched) - 1))
            rows.append(np.add(matched, start, out=matched))
        return np.concatenate(rows), np.concatenate(node_indices)

    def _node_bits(
        self, wanted: Sequence[int], splits: dict[int, Split]
    ) -> Callable[[slice], np.ndarray]:
        """Return a function that maps a slice of rows to membership bitmasks, with one bit per requested node."""
        cell_masks, tested_bundles = self._layout.allowed(wanted, splits, self._root)

        def get_row_masks(batch: slice) -> np.ndarray:
            cells = self._block.cells[:, batch]
            return reduce(
                operator.iand,
                (
                    look_up(cell_masks, cells[bundle])
                    for bundle in tested_bundles or [0]
                ),
            )

        return get_row_masks

    def _rows_in(self, node: int, splits: dict[int, Split]) -> np.ndarray:
        if node in self._rows:
            return self._rows[node]
        if node == self._root:
            self._rows[node] = np.arange(len(self._block.labels))
        else:
            parent = node // 2
            rows = self._rows_in(parent, splits)
            codes = self._codes_of(splits[parent].feature)
            goes_right = splits[parent].sends(
                codes if parent == self._root else look_up(codes, rows), self._bins
            )
            for child, indices in enumerate(
                ((~goes_right).nonzero()[0], goes_right.nonzero()[0]), 2 * parent
            ):
                self._rows[child] = (
                    indices if parent == self._root else look_up(rows, indices)
                )
        return self._rows[node]

    def _codes_of(self, feature: int) -> np.ndarray:
        """Return each row's bin code for a feature."""
        if feature not in self._codes:
            bundle, offset, codes = self._layout.codes[feature]
            downcast_codes = codes.astype(np.min_scalar_type(self._bins.sizes[feature]))
            self._codes[feature] = look_up(
                downcast_codes, self._block.cells[bundle] - offset
            )
        return self._codes[feature]

    def _count(
        self, rows: np.ndarray, places: np.ndarray | None, nodes: int
    ) -> np.ndarray:
        """Return row counts, residuals and weights as ``[node, measure, bin]``, for used bins and the sentinel."""
        sum_by_bin = partial(self._total, rows, places, nodes)
        if self._mark:
            return self._measures(sum_by_bin(self._tallies))
        gradient_sums = sum_by_bin(
            lambda batch: pack_complex(
                *self._loss.pulls(*self._labels_and_scores(batch))
            )
        )
        counts = sum_by_bin(
            lambda batch: np.ones_like(_take_rows(self._block.labels, batch), float)
        )
        return np.stack([counts, gradient_sums.real, gradient_sums.imag], axis=1)

    def _measures(self, packed_sums: np.ndarray) -> np.ndarray:
        return np.array(self._loss.measures(packed_sums, self._mark)).swapaxes(0, 1)

    def _total(
        self,
        rows: np.ndarray,
        places: np.ndarray | None,
        nodes: int,
        get_values: Callable[[RowSelector], np.ndarray],
    ) -> np.ndarray:
        """Sum one real or complex value per row into a ``[node, bin]`` array."""
        stride = np.intp(self._layout.size + 1)
        is_full_block = nodes == 1 and len(rows) == len(self._block.labels)
        sums = np.zeros(nodes * stride, get_values(slice(0)).dtype)
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            batch_rows = batch if is_full_block else rows[batch]
            cells = _take_rows(self._block.cells, batch_rows).astype(np.intp)
            values = get_values(batch_rows)
            if nodes > 1:
                cells += places[batch] * stride
            for cell_ids in cells:
                if sums.dtype == complex:
                    np.add.at(sums, cell_ids, values)
                else:
                    sums += np.bincount(cell_ids, values, len(sums))
        return self._layout.by_bin(sums.reshape(nodes, stride))
