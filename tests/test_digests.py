"""Test that a compact block produces the same histograms as the original block using fewer bytes."""

import pickle

import numpy as np
import pytest

from tests.test_trees import SMALL_TREE_SETTINGS, fit, sample
from zonecast.models import blocks, boosting, digests, passes
from zonecast.models.blocks import Block, BundleLayout, NodeAggregator
from zonecast.models.digests import CompactBlock, compact_block
from zonecast.models.losses import PoissonLoss, QuantileLoss
from zonecast.models.trees import (
    ROOT,
    Bins,
    TreeGrower,
    NodeRequest,
    TreeSettings,
    find_best_split,
)

BIN_COUNTS = np.array([40, 7, 255, 3, 200])
BINS = Bins(
    BIN_COUNTS, np.arange(5) < 2, [np.arange(size - 1) + 0.5 for size in BIN_COUNTS]
)


def make_scored_block(scale: float = 1, count: int = 30_000) -> Block:
    rng = np.random.default_rng(0)
    block = Block.of(
        0,
        BINS,
        rng.integers(BIN_COUNTS, size=(count, 5)).T,
        rng.poisson(1, count) * float(scale),
    )
    return block._replace(scores=rng.normal(np.log(scale or 1), 0.5, count))


def grow_leaves(block: Block, count: int) -> NodeRequest:
    aggregator = NodeAggregator(block, BINS, PoissonLoss())
    grower = TreeGrower(TreeSettings(1, 1, count, min_leaf_rows=1))
    while (request := grower.unsearched(False)).wanted:
        for node in request.wanted:
            grower.searched[node] = find_best_split(
                aggregator.histogram(node, request.splits), BINS, grower.settings
            )
    return grower.leaves()


@pytest.mark.parametrize("scale", [0, 1, 300, 70_000])
def test_compact_block_histograms_match_original(monkeypatch, scale):
    monkeypatch.setattr(digests, "_STRIP_ROWS", 7001)
    block, (splits, leaves) = make_scored_block(scale), grow_leaves(
        make_scored_block(), 100
    )
    compacted = compact_block(block.in_runs(), BINS, PoissonLoss())
    for nodes in ([ROOT], [3], leaves[::9], leaves):
        expected, actual = np.zeros((2, len(nodes), 3, BIN_COUNTS.sum()))
        NodeAggregator(block, BINS, PoissonLoss()).add_histograms(
            expected, NodeRequest(splits, nodes), sweep=False
        )
        compacted.add_histograms(actual, NodeRequest(splits, nodes), BINS)
        assert (actual == expected).all()


def test_compaction_reduces_serialized_size():
    block = make_scored_block().in_runs()
    assert len(pickle.dumps(compact_block(block, BINS, PoissonLoss()))) < 0.6 * len(
        pickle.dumps(block)
    )


def test_compaction_returns_unsupported_blocks_unchanged():
    integer_block = make_scored_block()
    fractional_block = make_scored_block(0.5)
    large_score_block = integer_block._replace(scores=integer_block.scores + 40)
    for block, loss in (
        (fractional_block, PoissonLoss()),
        (large_score_block, PoissonLoss()),
        (integer_block, QuantileLoss(0.5)),
    ):
        assert compact_block(block, BINS, loss) is block


def test_multi_block_split_search_uses_and_unpersists_compact_blocks(
    spark, monkeypatch
):
    original_search = passes.ManyBlocks.search
    compact_rdds = []

    def spy_search(self, request):
        if self._digests and self._digests not in compact_rdds:
            assert CompactBlock in self._digests.map(type).collect()
            compact_rdds.append(self._digests)
        return original_search(self, request)

    monkeypatch.setattr(passes.ManyBlocks, "search", spy_search)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 200)
    fit(spark, sample(0, 500), SMALL_TREE_SETTINGS, block_rows=250)
    assert [rdd.is_cached for rdd in compact_rdds] == [False] * (
        SMALL_TREE_SETTINGS.trees - 1
    )


def test_cells_are_looked_up_once_per_feature_regardless_of_split_count(monkeypatch):
    block = make_scored_block()
    original_look_up = blocks.look_up
    lookup_tables = []
    (splits, leaves), aggregator = grow_leaves(block, 60), NodeAggregator(
        block, BINS, PoissonLoss()
    )
    expected = [aggregator.part(leaf, splits).scores for leaf in leaves]

    def spy_look_up(table, indices):
        lookup_tables.append(table)
        return original_look_up(table, indices)

    monkeypatch.setattr(blocks, "look_up", spy_look_up)
    cell_masks, _ = BundleLayout(block.bundles, BINS).allowed(leaves, splits, ROOT)
    assert len(lookup_tables) == len({split.feature for split in splits.values()})
    leaf_bits = np.bitwise_and.reduce(cell_masks[block.cells])
    assert all(
        np.array_equal(block.scores[leaf_bits == 1 << index], scores)
        for index, scores in enumerate(expected)
    )
