"""Compact block encoding that holds only what the passes of one tree need.

Every pass transfers all rows from the executor to the Python worker, which takes as long as aggregating them. A
block's rates are therefore computed once per tree, and its rows are serialized in about half the bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from zonecast.models.blocks import (
    NODES_PER_BATCH,
    Block,
    BundleLayout,
    look_up,
    downcast_counts,
)
from zonecast.models.losses import (
    FIXED_POINT_STEP,
    FIXED_POINT_SCALE,
    Loss,
    PoissonLoss,
    pack_complex,
)
from zonecast.models.trees import ROOT, Bins, NodeRequest

_STRIP_ROWS = 2**16


class RowChunk(NamedTuple):
    """Consecutive rows of a block, sized to stay in the CPU cache while they are scanned and aggregated.

    The first bundle is run-length encoded. The ``cells`` of each other bundle are relative to that bundle's offset.
    ``tallies`` packs each row's fixed-point rate into the high bits and its label into the lowest ``label_bits``.
    """

    run_cells: np.ndarray
    run_lengths: np.ndarray
    cells: list[np.ndarray]
    tallies: np.ndarray
    label_bits: int

    def add_to(
        self,
        sums: np.ndarray,
        offsets: list[int],
        cell_masks: np.ndarray,
        tested_bundles: set[int],
        count_marker: float,
    ) -> None:
        """Add each row to ``sums[node, cell]`` for the node, if any, that ``cell_masks`` assigns it to."""
        cells, packed, node_offsets = (
            [self.run_cells.repeat(self.run_lengths), *self.cells],
            self.tallies,
            np.intp(0),
        )
        if tested_bundles:
            row_masks = cell_masks.take(self.run_cells).repeat(self.run_lengths)
            for bundle in tested_bundles - {0}:
                row_masks &= look_up(cell_masks[offsets[bundle] :], cells[bundle])
            rows = (row_masks != 0).nonzero()[0]
            cells, packed = [look_up(cell_ids, rows) for cell_ids in cells], look_up(
                packed, rows
            )
            if len(sums) > 1:
                node_offsets = np.bitwise_count(look_up(row_masks, rows) - 1) * np.intp(
                    sums.shape[1]
                )
        values = pack_complex(
            packed >> self.label_bits,
            (packed & (2**self.label_bits - 1)) + count_marker,
        )
        for cell_ids, offset in zip(cells, offsets):
            np.add.at(sums.reshape(-1)[offset:], cell_ids + node_offsets, values)


class CompactBlock(NamedTuple):
    """A block of count labels and their Poisson rates, stored in row chunks."""

    model: int
    bundles: list[np.ndarray]
    strips: list[RowChunk]
    mark: float

    def add_histograms(
        self, totals: np.ndarray, nodes: NodeRequest, bins: Bins
    ) -> None:
        """Add the row counts, residuals and weights of disjoint nodes to ``totals[node, measure, bin]``."""
        layout = BundleLayout(self.bundles, bins)
        for start in range(0, len(nodes.wanted), NODES_PER_BATCH):
            batch = nodes.wanted[start : start + NODES_PER_BATCH]
            sums = np.zeros((len(batch), layout.size + 1), complex)
            cell_masks, tested_bundles = layout.allowed(batch, nodes.splits, ROOT)
            for chunk in self.strips:
                chunk.add_to(sums, layout.firsts, cell_masks, tested_bundles, self.mark)
            bin_sums = layout.by_bin(sums)
            bin_sums.real *= FIXED_POINT_STEP
            measures = np.stack(PoissonLoss().measures(bin_sums, self.mark), axis=1)
            totals[start : start + len(batch)] += measures.take(layout.columns, axis=2)


def compact_block(block: Block, bins: Bins, loss: Loss) -> CompactBlock | Block:
    """Compact a Poisson block if each count label and rate fit in one integer; otherwise return it unchanged."""
    if not isinstance(loss, PoissonLoss) or not (
        count_marker := loss.mark(block.labels)
    ):
        return block
    label_bits = int(block.labels.max()).bit_length()
    if not np.exp(block.scores.max()) / FIXED_POINT_STEP < 2.0 ** (63 - label_bits):
        return block
    chunks = _split_into_chunks(
        block, BundleLayout(block.bundles, bins).firsts, label_bits
    )
    return CompactBlock(block.model, block.bundles, list(chunks), count_marker)


def _split_into_chunks(
    block: Block, offsets: list[int], label_bits: int
) -> Iterator[RowChunk]:
    for start in range(0, len(block.labels), _STRIP_ROWS):
        rows = slice(start, start + _STRIP_ROWS)
        leading_cells, *other_cells = (
            _downcast(ids - offset)
            for ids, offset in zip(block.cells[:, rows], offsets)
        )
        run_starts = np.flatnonzero(
            np.append(True, leading_cells[1:] != leading_cells[:-1])
        )
        fixed_point_rates = np.rint(
            np.exp(block.scores[rows]) * FIXED_POINT_SCALE
        ).astype(np.int64)
        packed = _downcast(
            fixed_point_rates << label_bits | block.labels[rows], 2**label_bits
        )
        yield RowChunk(
            leading_cells[run_starts],
            downcast_counts(np.diff(run_starts, append=len(leading_cells))),
            other_cells,
            packed,
            label_bits,
        )


def _downcast(values: np.ndarray, min_capacity: int = 0) -> np.ndarray:
    return values.astype(
        np.min_scalar_type(values.max(initial=min_capacity)), copy=False
    )
