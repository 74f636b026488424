"""Aggregate blocks of training rows to find the best splits and leaf values of tree nodes.

Sums are exact, so results do not depend on how the rows are partitioned. Only the execution plan differs:

* A *pass* over several blocks is one Spark job in which each task aggregates its own blocks. While the combined
  histograms stay small, it runs as a single stage that aggregates only the smaller of two siblings and derives
  the other by subtraction from their parent. Tasks with many rows read compacted blocks (``CompactBlock``).
* For larger histograms, the executors reduce by model and node and return only the best splits to the driver.
* Once every open node is small, one shuffle co-locates each node's rows and the subtrees are searched in
  parallel (Panda et al., 2009). This replaces one pass per remaining level. It shuffles every row for every
  tree, so it is only worthwhile for models with few rows.
* A single block needs no reduce step and is processed locally in the task that holds it.

Blocks are stored in an RDD because they carry state between passes, as in MLlib's tree implementation. If an
executor is lost, its blocks are recomputed from the latest checkpoint.
"""

import gc
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, partial
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, TaskContext

from zonecast.models.blocks import Block, NodeAggregator, downcast_counts
from zonecast.models.digests import CompactBlock, compact_block
from zonecast.models.losses import FIXED_POINT_STEP, Loss
from zonecast.models.trees import (
    ROOT,
    Bins,
    TreeGrower,
    NodeRequest,
    Split,
    Sums,
    Tree,
    TreeSettings,
    find_best_split,
    find_best_splits,
)

_TREES_PER_CHECKPOINT = 10
_REDUCE_FAN_IN = 64
# PySpark's default storage level compresses the blocks, so every pass would have to decompress them.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Maximum number of bins, across all tasks, that a pass may collect to the driver for one node.
_COLLECTED_BINS = 2**16
# Local property that sends the requested nodes to the tasks, so all passes of a tree can reuse one plan.
_REQUESTED_NODES_PROPERTY = "zonecast.wantedNodes"

NodeResults = list[tuple[tuple[int, int], Any]]


class ModelSpec(NamedTuple):
    """A model's bins, loss and hyperparameters, all fixed before training."""

    bins: Bins
    loss: Loss
    settings: TreeSettings

    def no_sums(self, nodes: NodeRequest) -> np.ndarray:
        """Return zeroed row counts, residuals and weights for the requested nodes, as ``[node, measure, bin]``."""
        return np.zeros((len(nodes.wanted), 3, self.bins.sizes.sum()))

    def split(self, histogram: Sums) -> Split | None:
        """Return a node's best split, or None if no split reduces the loss."""
        return find_best_split(histogram, self.bins, self.settings)

    def step(self, summary: Sums) -> float:
        """Return the leaf value, scaled by the learning rate."""
        return (
            self.loss.step(summary, self.settings.smoothing)
            * self.settings.learning_rate
        )

    def start(self, summary: Sums) -> float:
        """Return the model's constant base score."""
        return self.loss.step(summary)


class _PackedSums(NamedTuple):
    """A task's histograms packed for transfer to the driver: only non-empty (``filled``) bins, in narrow dtypes.

    Under the Poisson loss, residual plus weight equals the ``observed`` count, which is a small integer.
    """

    filled: np.ndarray
    rows: np.ndarray
    observed: np.ndarray
    weight_grains: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray) -> "_PackedSums":
        """Pack ``sums[node, measure, bin]``."""
        non_empty = sums[:, 0] > 0
        row_counts, residuals, weights = (
            measure[non_empty] for measure in sums.swapaxes(0, 1)
        )
        return cls(
            np.packbits(non_empty),
            downcast_counts(row_counts),
            downcast_counts(residuals + weights),
            downcast_counts(weights / FIXED_POINT_STEP),
        )

    def add_to(self, sums: np.ndarray) -> None:
        """Unpack this task's histograms and add them to ``sums`` in place."""
        num_nodes, num_measures, num_bins = sums.shape
        indices = np.unpackbits(self.filled).view(bool).nonzero()[0]
        weights = self.weight_grains * FIXED_POINT_STEP
        indices += indices // num_bins * (num_measures - 1) * num_bins
        for measure, values in enumerate((self.rows, self.observed - weights, weights)):
            sums.reshape(num_nodes * num_measures * num_bins)[
                indices + measure * num_bins
            ] += values


class _Histograms:
    """Histogram cache for a tree's open nodes. The larger sibling is derived by histogram subtraction."""

    def __init__(self, spec: ModelSpec):
        self._problem = spec
        self._known: dict[int, np.ndarray] = {}

    def missing(self, asked: NodeRequest) -> NodeRequest:
        """Return the requested nodes whose histograms must be aggregated from their rows."""
        return NodeRequest(
            asked.splits,
            [node for node in asked.wanted if node % 2 or node // 2 not in self._known],
        )

    def search(
        self, asked: NodeRequest, sums: np.ndarray
    ) -> Iterator[tuple[int, Split | None]]:
        """Pair each requested node with its best split, given the ``sums`` of the missing nodes."""
        cached = self._known
        cached.update(zip(self.missing(asked).wanted, sums))
        for node in asked.wanted:
            if node not in cached:
                cached[node] = cached.pop(node // 2) - cached[node + 1]
        splits = find_best_splits(
            [cached[node] for node in asked.wanted],
            self._problem.bins,
            self._problem.settings,
        )
        return zip(asked.wanted, splits)


class LocalBlock:
    """A single block with all of a model's rows in node ``root``, processed locally in the task that holds it."""

    # Extra passes are cheap locally, so few nodes are searched speculatively.
    promising_share = 0.95
    summary = staticmethod(NodeAggregator.whole_summary)

    def __init__(self, block: Block, spec: ModelSpec, root: int = ROOT):
        self._model, self._problem = block.model, spec
        self._sums = NodeAggregator(block, spec.bins, spec.loss, root)
        self._histograms = _Histograms(spec)
        self.weakest_gains = {block.model: 0.0}

    def search(self, asked: dict[int, NodeRequest]) -> NodeResults:
        """Return the best split of each requested node, keyed by model and node."""
        missing = self._histograms.missing(asked[self._model])
        sums = self._problem.no_sums(missing)
        self._sums.add_histograms(sums, missing, sweep=False)
        return [
            ((self._model, node), split)
            for node, split in self._histograms.search(asked[self._model], sums)
        ]

    def ask(
        self, asked: dict[int, NodeRequest], measure: Callable, finalise: Callable
    ) -> NodeResults:
        """Compute ``measure`` for each requested node and apply ``finalise``, keyed by model and node."""
        splits, nodes = asked[self._model]
        return [
            (
                (self._model, node),
                finalise(self._problem, measure(self._sums, node, splits)),
            )
            for node in nodes
        ]

    def advance(self, trees: dict[int, Tree]) -> None:
        """Update the scores with the fitted tree."""
        self._sums.advance(trees[self._model])
        self._histograms = _Histograms(self._problem)
        self.weakest_gains[self._model] = trees[self._model].weakest_gain()


class ManyBlocks:
    """Blocks for any number of models, cached on the executors and aggregated by Spark jobs.

    A node is small if it has at most half of its model's rows and that half does not exceed ``task_rows``.
    Compaction adds a step for every tree, so blocks are compacted only if tasks hold more than ``task_rows`` rows.
    """

    promising_share = 0.75
    summary = staticmethod(NodeAggregator.summary)

    def __init__(self, blocks: RDD, problems: dict[int, ModelSpec], task_rows: int):
        self._cached = [blocks.persist(_CACHE_LEVEL)]
        self._problems = problems
        self._task_rows = task_rows
        self._tasks = blocks.getNumPartitions()
        self._collects = (
            blocks.mapPartitions(_max_histogram_bins).sum() <= _COLLECTED_BINS
        )
        self._histograms = {
            model: _Histograms(spec) for model, spec in problems.items()
        }
        self.weakest_gains = dict.fromkeys(problems, 0.0)
        self._trees = 0
        self._digests: RDD | None = None
        self._pass = self._planned_pass()

    def __enter__(self) -> "ManyBlocks":
        return self

    def __exit__(self, *_) -> None:
        for blocks in self._cached:
            blocks.unpersist()
        self._drop_digests()

    def search(self, asked: dict[int, NodeRequest]) -> NodeResults:
        """Return the best split of each requested node, and possibly its descendants, keyed by model and node."""
        if all(
            self._is_small(node, request.splits)
            for request in asked.values()
            for node in request.wanted
        ):
            return self._search_subtrees(asked)
        if not self._collects:
            return self.ask(asked, NodeAggregator.histogram, ModelSpec.split)
        missing = {
            model: self._histograms[model].missing(request)
            for model, request in asked.items()
            if request.wanted
        }
        sums = {
            model: self._problems[model].no_sums(request)
            for model, request in missing.items()
        }
        for model, packed in self._run_pass(missing):
            packed.add_to(sums[model])
        results = {
            model: self._histograms[model].search(asked[model], model_sums)
            for model, model_sums in sums.items()
        }
        return [
            ((model, node), split)
            for model, node_splits in results.items()
            for node, split in node_splits
        ]

    def ask(
        self, asked: dict[int, NodeRequest], measure: Callable, finalise: Callable
    ) -> NodeResults:
        """Reduce each requested node's ``measure`` across blocks and apply ``finalise``, keyed by model and node."""
        problems = self._problems
        sums = self._measured(asked, measure)
        num_sources = sums.getNumPartitions()
        while num_sources:
            rekeyed = sums.map(
                lambda item: ((*item[0][:2], item[0][2] // _REDUCE_FAN_IN), item[1])
            )
            sums = rekeyed.reduceByKey(Sums.merge, math.ceil(num_sources / 4))
            num_sources = (
                math.ceil(num_sources / _REDUCE_FAN_IN)
                if num_sources > _REDUCE_FAN_IN
                else 0
            )
        return self._collect(
            sums.map(
                lambda item: (item[0][:2], finalise(problems[item[0][0]], item[1]))
            )
        )

    def advance(self, trees: dict[int, Tree]) -> None:
        """Update each model's scores with its fitted tree. The update runs lazily in the next pass.

        Tasks are scheduled where their blocks are cached, so an executor that cached too many while others were busy
        would be a straggler in every pass. Blocks are therefore reloaded after a checkpoint by whichever cores are free.
        """
        if self._cached[-1].isCheckpointed():
            self._cached[-1].unpersist(blocking=True)
        updated = self._cached[-1].map(
            partial(_advance_block, problems=self._problems, trees=trees)
        )
        self._cached.append(updated.persist(_CACHE_LEVEL))
        for model, tree in trees.items():
            self._histograms[model], self.weakest_gains[model] = (
                _Histograms(self._problems[model]),
                tree.weakest_gain(),
            )
        self._trees += 1
        if self._trees % _TREES_PER_CHECKPOINT == 0:
            updated.checkpoint()
        self._drop_digests()
        total_rows = sum(_rows(tree.splits) for tree in trees.values() if tree.splits)
        if self._collects and total_rows > self._task_rows * max(
            self._tasks, 2 * len(trees)
        ):
            self._digests = updated.map(
                partial(_to_compact_block, problems=self._problems)
            ).persist(_CACHE_LEVEL)
        self._pass = self._planned_pass()

    def _planned_pass(self) -> RDD:
        return (self._digests or self._cached[-1]).mapPartitions(
            partial(_sum_requested_histograms, self._problems)
        )

    def _run_pass(self, asked: dict[int, NodeRequest]) -> list[tuple[int, _PackedSums]]:
        self._pass.context.setLocalProperty(
            _REQUESTED_NODES_PROPERTY, _serialise_requests(asked)
        )
        try:
            return self._collect(self._pass)
        finally:
            self._pass.context.setLocalProperty(_REQUESTED_NODES_PROPERTY, None)

    def _drop_digests(self) -> None:
        if self._digests:
            self._digests.unpersist()
        self._digests = None

    def _is_small(self, node: int, splits: dict[int, Split]) -> bool:
        if node == ROOT:
            return False
        return (
            splits[node // 2].totals[node % 2][0]
            <= _rows(splits) / 2
            <= self._task_rows
        )

    def _search_subtrees(self, asked: dict[int, NodeRequest]) -> NodeResults:
        roots = [
            (model, node) for model, request in asked.items() for node in request.wanted
        ]
        parts = self._cached[-1].mapPartitionsWithIndex(
            partial(_measure_blocks, self._problems, asked, NodeAggregator.part)
        )
        parts = parts.partitionBy(
            min(len(roots), parts.getNumPartitions()), lambda key: roots.index(key[:2])
        )
        results = self._collect(
            parts.mapPartitions(
                partial(_search_parts, self._problems, self.weakest_gains)
            )
        )
        parts.cleanShuffleDependencies()
        return results

    def _measured(self, asked: dict[int, NodeRequest], measure: Callable) -> RDD:
        return self._cached[-1].mapPartitionsWithIndex(
            partial(_sum_blocks, self._problems, asked, measure)
        )

    def _collect(self, results: RDD) -> list:
        collected = results.collect()
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return collected


def _rows(splits: dict[int, Split]) -> float:
    """Return a model's training row count. Its root must already be split."""
    return sum(row_count for row_count, *_ in splits[ROOT].totals)


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded libraries from the GC that Spark runs after each task, which otherwise takes longer than a pass."""
    gc.freeze()


def _make_aggregator(block: Block, problems: dict[int, ModelSpec]) -> NodeAggregator:
    _freeze_worker_gc()
    return NodeAggregator(block, problems[block.model].bins, problems[block.model].loss)


def _max_histogram_bins(blocks: Iterator[Block]) -> list[int]:
    """Return the maximum number of bins in one node's histogram for this partition."""
    bins_by_model = defaultdict(set)
    for block in blocks:
        bins_by_model[block.model].update(
            *(bundle.ravel().tolist() for bundle in block.bundles)
        )
    return [max(map(len, bins_by_model.values()), default=0)]


def _serialise_requests(asked: dict[int, NodeRequest]) -> str:
    """Serialise each model's requested nodes to JSON, with only the split conditions needed to route rows to them."""
    payload = []
    for model, (splits, nodes) in asked.items():
        ancestors = {
            node >> shift for node in nodes for shift in range(1, node.bit_length())
        }
        payload.append(
            [
                model,
                nodes,
                [
                    [node, splits[node].feature, splits[node].mask.hex()]
                    for node in ancestors
                ],
            ]
        )
    return json.dumps(payload)


def _sum_requested_histograms(
    problems: dict[int, ModelSpec], blocks: Iterator[Block | CompactBlock]
) -> Iterator[tuple]:
    requests = {}
    for model, nodes, conditions in json.loads(
        TaskContext.get().getLocalProperty(_REQUESTED_NODES_PROPERTY)
    ):
        splits = {
            node: Split(0.0, feature, bytes.fromhex(mask), ([], []))
            for node, feature, mask in conditions
        }
        requests[model] = NodeRequest(splits, nodes)
    return _sum_histograms(problems, requests, blocks)


def _sum_histograms(
    problems: dict[int, ModelSpec],
    asked: dict[int, NodeRequest],
    blocks: Iterator[Block | CompactBlock],
) -> Iterator[tuple]:
    """Yield each model with the packed histograms of its requested nodes, aggregated over one partition."""
    _freeze_worker_gc()
    totals = {}
    for block in blocks:
        if request := asked.get(block.model):
            if block.model not in totals:
                totals[block.model] = problems[block.model].no_sums(request)
            if isinstance(block, CompactBlock):
                block.add_histograms(
                    totals[block.model], request, problems[block.model].bins
                )
            else:
                _make_aggregator(block, problems).add_histograms(
                    totals[block.model], request, sweep=True
                )
    yield from ((model, _PackedSums.of(sums)) for model, sums in totals.items())


def _measure_blocks(
    problems: dict[int, ModelSpec],
    asked: dict[int, NodeRequest],
    measure: Callable,
    source: int,
    blocks: Iterator[Block],
) -> Iterator[tuple]:
    for block in blocks:
        aggregator, (splits, nodes) = (
            _make_aggregator(block, problems),
            asked[block.model],
        )
        aggregator.locate(asked[block.model])
        yield from (
            ((block.model, node, source), measure(aggregator, node, splits))
            for node in nodes
        )


def _sum_blocks(
    problems: dict[int, ModelSpec],
    asked: dict[int, NodeRequest],
    measure: Callable,
    source: int,
    blocks: Iterator[Block],
) -> Iterator[tuple]:
    totals = {}
    for key, sums in _measure_blocks(problems, asked, measure, source, blocks):
        totals[key] = totals[key].merge(sums) if key in totals else sums
    yield from totals.items()


def _search_parts(
    problems: dict[int, ModelSpec],
    weakest_gains: dict[int, float],
    parts: Iterator[tuple],
) -> Iterator:
    parts_by_root = defaultdict(list)
    for (model, root, _), part in parts:
        parts_by_root[model, root].append(part)
    for (model, root), root_parts in parts_by_root.items():
        yield from _search_subtree(
            Block.joined(root_parts), problems[model], root, weakest_gains[model]
        )


def _search_subtree(
    rows: Block, spec: ModelSpec, root: int, weakest_gain: float
) -> NodeResults:
    """Search a subtree until gains fall well below the previous tree's minimum. Later requests go deeper if needed."""
    model = rows.model
    block = LocalBlock(rows, spec, root)
    grower = TreeGrower(spec.settings, root, weakest_gain)
    while (request := grower.unsearched(True, block.promising_share)).wanted:
        if any(
            split.gain < ManyBlocks.promising_share * weakest_gain
            for split in request.splits.values()
        ):
            break
        grower.searched |= {
            node: split for (_, node), split in block.search({model: request})
        }
    return [((model, node), split) for node, split in grower.searched.items()]


def _advance_block(
    block: Block, problems: dict[int, ModelSpec], trees: dict[int, Tree]
) -> Block:
    return _make_aggregator(block, problems).advanced(trees[block.model])


def _to_compact_block(
    block: Block, problems: dict[int, ModelSpec]
) -> CompactBlock | Block:
    return compact_block(block, problems[block.model].bins, problems[block.model].loss)
