"""Tests for the trainer, checked against a sequential reference booster with exhaustive split search."""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.models import boosting, passes
from zonecast.models.blocks import Block, NodeAggregator
from zonecast.models.losses import PoissonLoss, QuantileLoss
from zonecast.models.tree_table import TreeModel, tree_to_pages
from zonecast.models.trees import (
    ROOT,
    Bins,
    TreeGrower,
    NodeRequest,
    Tree,
    TreeSettings,
    find_best_split,
    find_best_splits,
)
from zonecast.sources.datasets import TREE_SCHEMA

SEEDS = st.integers(0, 2**32 - 1)
FEATURES = ["kind", "level", "constant"]
BINS = Bins(
    np.array([6, 9, 1]),
    np.array([True, False, False]),
    [np.empty(0), np.arange(8) + 1000.5, np.empty(0)],
)
LOSSES = [PoissonLoss(), QuantileLoss(0.9)]
SMALL_TREE_SETTINGS = TreeSettings(
    trees=4, learning_rate=0.4, max_leaves=6, min_leaf_rows=20
)


def sample(seed: int, count: int) -> pd.DataFrame:
    """Generate Poisson counts with one categorical and two numeric features.

    One numeric feature is constant, and the other varies only in its fourth digit.
    """
    rng = np.random.default_rng(seed)
    kind = rng.integers(5, size=count)
    level = rng.integers(9, size=count)
    counts = rng.poisson(rng.uniform(1, 30, (5, 9))[kind, level])
    return pd.DataFrame(
        {"kind": kind, "level": 1000 + level, "constant": 1, "n": counts}, dtype=float
    )


def exhaustive_split(
    table: pd.DataFrame, node_mask: np.ndarray, grad_hess: tuple, min_leaf_rows: int
) -> tuple:
    def leaf_score(mask):
        return grad_hess[0][mask].sum() ** 2 / (
            grad_hess[1][mask].sum() + SMALL_TREE_SETTINGS.smoothing
        )

    conditions = [
        np.isin(table["kind"], subset)
        for size in (1, 2)
        for subset in itertools.combinations(range(5), size)
    ]
    conditions += [
        table["level"].to_numpy() > threshold for threshold in range(1000, 1008)
    ]
    child_masks = [
        (node_mask & condition, node_mask & ~condition) for condition in conditions
    ]
    valid_splits = [
        (leaf_score(a) + leaf_score(b) - leaf_score(node_mask), a, b)
        for a, b in child_masks
        if min(a.sum(), b.sum()) >= min_leaf_rows
    ]
    return max(valid_splits, key=lambda split: split[0], default=(0,))


def reference_booster(
    table: pd.DataFrame, loss, tree_settings: TreeSettings
) -> np.ndarray:
    """Return each row's leaf value in each tree, with the base score in the first column."""
    labels, steps = table["n"].to_numpy(), []
    for tree_index in range(tree_settings.trees + 1):
        scores = sum(steps, np.zeros(len(labels)))
        leaves, grad_hess = [np.ones(len(labels), bool)], loss.pulls(labels, scores)
        while tree_index and len(leaves) < tree_settings.max_leaves:
            splits = [
                exhaustive_split(table, leaf, grad_hess, tree_settings.min_leaf_rows)
                for leaf in leaves
            ]
            best = max(range(len(leaves)), key=lambda leaf: splits[leaf][0])
            leaves[best : best + 1] = splits[best][1:]
        rate = tree_settings.learning_rate if tree_index else 1
        steps.append(
            sum(
                leaf * rate * loss.step(loss.summarise(labels[leaf], scores[leaf]))
                for leaf in leaves
            )
        )
    return np.transpose(steps)


def make_node_sums(table: pd.DataFrame) -> NodeAggregator:
    return NodeAggregator(
        Block.of(0, BINS, table[FEATURES].to_numpy().T, table["n"].to_numpy()),
        BINS,
        PoissonLoss(),
    )


def grow_test_tree(
    table: pd.DataFrame, tree_settings: TreeSettings, look_ahead: bool
) -> Tree:
    aggregator = make_node_sums(table)
    grower = TreeGrower(tree_settings)
    while (request := grower.unsearched(look_ahead)).wanted:
        for node in request.wanted:
            grower.searched[node] = find_best_split(
                aggregator.histogram(node, request.splits), BINS, tree_settings
            )
    splits, leaves = grower.leaves()
    return Tree(splits, {leaf: float(leaf) for leaf in leaves})


@pytest.fixture(scope="module")
def leaf_of_each_row(spark):
    arrow_schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def predict(table: pd.DataFrame, tree: Tree) -> np.ndarray:
        pages = pa.Table.from_pylist(
            [page | {"tree": 0} for page in tree_to_pages(tree, BINS, FEATURES)],
            arrow_schema,
        )
        return TreeModel(pages, FEATURES).predict(table[FEATURES].to_numpy())

    return predict


def fit(
    spark, table: pd.DataFrame, tree_settings: TreeSettings, **options
) -> list[TreeModel]:
    train_df = spark.createDataFrame(table).selectExpr(
        "*", "explode(array(0, 1)) AS model"
    )
    fitted = boosting.fit_trees(
        train_df, "n", FEATURES, ["kind"], LOSSES, tree_settings, **options
    ).toArrow()
    return [
        TreeModel(fitted.filter(pc.field("model") == model_id), FEATURES)
        for model_id in (0, 1)
    ]


@pytest.mark.parametrize(
    "block_rows, collected_bins, task_rows",
    [(5000, 0, 0), (2000, 0, 0), (2000, 1000, 0), (2000, 1000, 5000)],
    ids=["one block", "reduced", "collected", "subtrees"],
)
def test_fit_matches_reference_booster_despite_cache_eviction(
    spark, monkeypatch, block_rows, collected_bins, task_rows
):
    original_advance = passes.ManyBlocks.advance
    tree_counter = itertools.count(1)

    def evict_cache_before_and_after_checkpoint(blocks, finished):
        if next(tree_counter) in (2, 4):
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)
        original_advance(blocks, finished)

    monkeypatch.setattr(
        passes.ManyBlocks, "advance", evict_cache_before_and_after_checkpoint
    )
    monkeypatch.setattr(passes, "_TREES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(passes, "_REDUCE_FAN_IN", 2)
    monkeypatch.setattr(passes, "_COLLECTED_BINS", collected_bins)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", task_rows)
    monkeypatch.setattr(boosting, "_UNWRITTEN_BYTES", 2000)
    table = sample(0, 5000)
    for model, loss in zip(
        fit(spark, table, SMALL_TREE_SETTINGS, block_rows=block_rows),
        LOSSES,
        strict=True,
    ):
        leaf_values = model.values[model.leaves(table[FEATURES].to_numpy())]
        assert (
            leaf_values == reference_booster(table, loss, SMALL_TREE_SETTINGS)
        ).all()


def test_boosting_recovers_category_rates(spark):
    rates = np.array([1, 9, 2, 7, 0, 4])
    table = pd.DataFrame(
        {
            "kind": np.arange(6000) % 6,
            "level": 0,
            "constant": 1,
            "n": np.tile(rates, 1000),
        }
    )
    model, _ = fit(
        spark,
        table,
        TreeSettings(trees=41, learning_rate=0.5, max_leaves=3, min_leaf_rows=5),
    )
    assert len(model.roots) == 1 + 41
    assert model.predict(table[FEATURES].head(6).to_numpy()) == pytest.approx(
        rates, abs=0.05
    )


def test_high_cardinality_feature_gets_equal_frequency_bins(spark):
    df = spark.range(10**6, 10**6 + 1020).selectExpr(
        "0 AS model", "double(id) AS level"
    )
    (level,) = (
        boosting.compute_model_bins(
            df, ["level"], np.array([False]), SMALL_TREE_SETTINGS.max_bins
        )
        .first()
        .features
    )
    assert (
        np.bincount(np.searchsorted(level.cuts, 10**6 + np.arange(1020))).tolist()
        == [4] * 255
    )


@pytest.mark.parametrize("seed", range(20))
def test_stump_matches_exhaustive_split_search(leaf_of_each_row, seed):
    table = sample(seed, 20_000)
    grad_hess = PoissonLoss().pulls(table["n"].to_numpy(), np.zeros(len(table)))
    _, *child_masks = exhaustive_split(table, np.ones(len(table), bool), grad_hess, 1)
    leaves = leaf_of_each_row(
        table,
        grow_test_tree(table, TreeSettings(1, 1, max_leaves=2, min_leaf_rows=1), False),
    )
    assert ((leaves == 3) == min(child_masks, key=np.sum)).all()


@settings(deadline=None, max_examples=40, derandomize=True)
@given(SEEDS, st.integers(2, 100), st.integers(1, 300), st.sampled_from([None, 1, 3]))
def test_trees_respect_limits_and_are_unchanged_by_look_ahead(
    leaf_of_each_row, seed, max_leaves, min_leaf_rows, max_depth
):
    table = sample(seed, 3000).eval("n = n // 16")
    tree_settings = TreeSettings(1, 1, max_leaves, min_leaf_rows, max_depth=max_depth)
    tree = grow_test_tree(table, tree_settings, look_ahead=False)
    leaves = leaf_of_each_row(table, tree)
    leaf_sizes = np.unique(leaves, return_counts=True)[1]
    assert len(leaf_sizes) == len(tree.leaf_values) <= max_leaves
    assert leaf_sizes.min() >= min_leaf_rows
    assert max_depth is None or leaves.max() < 2 ** (max_depth + 1)
    assert (leaves == make_node_sums(table).advanced(tree).scores).all()
    assert (
        leaves
        == leaf_of_each_row(
            table, grow_test_tree(table, tree_settings, look_ahead=True)
        )
    ).all()


def test_merged_block_histograms_match_full_histogram():
    table = sample(0, 500)
    full, first, second = (
        make_node_sums(part).histogram(ROOT, {})
        for part in (table, table[:3], table[3:])
    )
    assert all(
        (merged == expected).all()
        for merged, expected in zip(first.merge(second), full)
    )


@settings(deadline=None, derandomize=True)
@given(SEEDS, st.sampled_from([0.1, 0.5, 0.9]))
def test_quantile_step_minimises_leaf_pinball_loss(seed, quantile):
    labels = np.random.default_rng(seed).poisson(4, 60).astype(float)
    loss = QuantileLoss(quantile)
    step = loss.step(
        loss.summarise(labels[:25], 0).merge(loss.summarise(labels[25:], 0))
    )

    def pinball_loss(errors):
        return np.maximum(quantile * errors, (quantile - 1) * errors).sum()

    assert pinball_loss(labels - step) == pytest.approx(
        min(pinball_loss(labels - candidate) for candidate in labels)
    )


def test_block_stores_each_row_once_per_feature_bundle():
    table = sample(0, 20_000)
    block = Block.of(0, BINS, table[FEATURES].to_numpy().T, table["n"].to_numpy())
    assert block.cells.nbytes + block.labels.nbytes == 2 * len(table)


@pytest.mark.parametrize(
    "count, scale", [(900, 0.5), (20_000, 1), (20_000, 300), (20_000, 70_000)]
)
def test_single_pass_leaf_assignment_matches_tree_traversal(count, scale):
    rng = np.random.default_rng(0)
    bins = Bins(
        np.array([10, 10, 10]),
        np.array([True, False, True]),
        [np.empty(0), np.arange(9) + 0.5, np.empty(0)],
    )
    block = Block.of(
        0, bins, rng.integers(10, size=(3, count)), rng.poisson(1, count) * float(scale)
    )
    block = block._replace(scores=np.full(count, np.log(scale)))
    traversal_agg, single_pass_agg = (
        NodeAggregator(block, bins, PoissonLoss()) for _ in range(2)
    )
    grower = TreeGrower(TreeSettings(1, 1, max_leaves=100, min_leaf_rows=1))
    while (request := grower.unsearched(False)).wanted:
        for node in request.wanted:
            grower.searched[node] = find_best_split(
                traversal_agg.histogram(node, request.splits), bins, grower.settings
            )
    splits, leaves = grower.leaves()
    assert len(leaves) == 100
    single_pass_agg.locate(grower.leaves())
    scored_block = traversal_agg.advanced(
        Tree(splits, {leaf: float(index) for index, leaf in enumerate(leaves)})
    )
    leaf_indices = np.rint(scored_block.scores - block.scores)
    for index, leaf in enumerate(leaves):
        for aggregator in (single_pass_agg, traversal_agg):
            assert np.array_equal(
                aggregator.part(leaf, splits).cells,
                block.cells[:, leaf_indices == index],
            )


def test_large_model_fits_without_per_tree_shuffle(spark, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 2000)
    monkeypatch.setattr(
        passes.ManyBlocks,
        "_search_subtrees",
        lambda *_: pytest.fail("rows were shuffled"),
    )
    models = fit(
        spark,
        sample(0, 5000),
        TreeSettings(1, 1, max_leaves=20, min_leaf_rows=20),
        block_rows=2000,
    )
    assert [len(model.roots) for model in models] == [2, 2]


def test_checkpoint_releases_cache_locality_of_blocks(spark, monkeypatch):
    original_advance = passes.ManyBlocks.advance
    cache_states = []

    def record_cache_state(blocks, finished):
        original_advance(blocks, finished)
        cache_states.append(blocks._cached[-2].is_cached)

    monkeypatch.setattr(passes.ManyBlocks, "advance", record_cache_state)
    monkeypatch.setattr(passes, "_TREES_PER_CHECKPOINT", 2)
    fit(
        spark,
        sample(0, 500),
        TreeSettings(3, 1, max_leaves=2, min_leaf_rows=20),
        block_rows=250,
    )
    assert cache_states == [True, True, False, True]


def test_blocks_are_cached_deserialized(spark, monkeypatch):
    original_advance = passes.ManyBlocks.advance
    storage_levels = []

    def record_storage_level(blocks, finished):
        storage_levels.append(blocks._cached[-1].getStorageLevel())
        original_advance(blocks, finished)

    monkeypatch.setattr(passes.ManyBlocks, "advance", record_storage_level)
    fit(
        spark,
        sample(0, 500),
        TreeSettings(1, 1, max_leaves=2, min_leaf_rows=20),
        block_rows=250,
    )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2


@pytest.mark.parametrize("loss", LOSSES, ids=["poisson", "quantile"])
@pytest.mark.parametrize(
    "scale",
    [0.5, 1, 2**26, 2**30],
    ids=["halves", "counts", "large counts", "huge counts"],
)
@pytest.mark.parametrize("sweep", [True, False])
def test_batched_histograms_match_per_node_sums(loss, scale, sweep):
    table = sample(0, 5000)
    tree = grow_test_tree(table, SMALL_TREE_SETTINGS, look_ahead=False)
    leaves = make_node_sums(table).advanced(tree).scores
    columns = table[FEATURES].to_numpy().T
    labels = table["n"].to_numpy() * scale
    scores = np.zeros(len(table))
    expected = np.zeros((SMALL_TREE_SETTINGS.max_leaves, 3, BINS.sizes.sum()))
    bin_indices = BINS.encode(columns) + BINS.starts
    for leaf, row_bins, grad_hess in zip(
        leaves, bin_indices, zip(*loss.pulls(labels, scores))
    ):
        expected[list(tree.leaf_values).index(leaf), :, row_bins] += [1, *grad_hess]

    actual = np.zeros_like(expected)
    aggregator = NodeAggregator(Block.of(0, BINS, columns, labels), BINS, loss)
    aggregator.add_histograms(
        actual, NodeRequest(tree.splits, list(tree.leaf_values)), sweep
    )
    assert (actual == expected).all()


def test_category_absent_from_node_goes_to_larger_child():
    table = sample(0, 5000)
    subsets = [
        table[table["kind"] != kind].eval("n = 50 * (kind % 2)") for kind in range(5)
    ]
    histograms = np.zeros((len(subsets), 1, 3, BINS.sizes.sum()))
    for histogram, subset in zip(histograms, subsets):
        make_node_sums(subset).add_histograms(
            histogram, NodeRequest({}, [ROOT]), sweep=True
        )
    for subset, split in zip(
        subsets,
        find_best_splits(histograms[:, 0], BINS, SMALL_TREE_SETTINGS),
        strict=True,
    ):
        smaller_child = min((child for _, child in subset.groupby("n")), key=len)
        assert set(np.flatnonzero(split.sides())) == set(smaller_child["kind"])


def test_previous_tree_min_gain_prunes_search_without_changing_tree():
    table = sample(0, 5000)
    tree_settings = TreeSettings(1, 1, max_leaves=12, min_leaf_rows=20)
    tree = grow_test_tree(table, tree_settings, look_ahead=False)
    search_counts = []
    for factor in (0, 1, 100):
        aggregator = make_node_sums(table)
        grower = TreeGrower(tree_settings, weakest_gain=factor * tree.weakest_gain())
        while (
            request := grower.unsearched(True, passes.ManyBlocks.promising_share)
        ).wanted:
            for node in request.wanted:
                grower.searched[node] = find_best_split(
                    aggregator.histogram(node, request.splits), BINS, tree_settings
                )
        assert grower.leaves().splits == tree.splits
        search_counts.append(len(grower.searched))
    assert search_counts[1] < search_counts[0]


@pytest.mark.parametrize("loss", LOSSES, ids=["poisson", "quantile"])
def test_packed_sums_are_compact_and_lossless(loss):
    table = sample(0, 5000)
    tree = grow_test_tree(table, SMALL_TREE_SETTINGS, look_ahead=False)
    block = Block.of(0, BINS, table[FEATURES].to_numpy().T, table["n"].to_numpy())
    block = block._replace(scores=np.linspace(0, 3, len(table)))
    original, accumulated = np.zeros(
        (2, SMALL_TREE_SETTINGS.max_leaves, 3, BINS.sizes.sum())
    )
    NodeAggregator(block, BINS, loss).add_histograms(
        original, NodeRequest(tree.splits, list(tree.leaf_values)), sweep=True
    )
    packed = passes._PackedSums.of(original)
    packed.add_to(accumulated)
    packed.add_to(accumulated)
    assert (accumulated == 2 * original).all()
    assert sum(part.nbytes for part in packed) < original.nbytes / 3


def test_tree_passes_reuse_one_rdd_and_clear_local_property(spark, monkeypatch):
    original_collect = passes.ManyBlocks._collect
    rdd_ids = []

    def record_rdd_id(blocks, results):
        rdd_ids.append(results.id())
        return original_collect(blocks, results)

    monkeypatch.setattr(passes.ManyBlocks, "_collect", record_rdd_id)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 0)
    fit(
        spark,
        sample(0, 500),
        TreeSettings(1, 1, max_leaves=8, min_leaf_rows=20),
        block_rows=250,
    )
    _base_score_id, *search_ids, _quantile_id = rdd_ids
    assert len(search_ids) >= 3
    assert len(set(search_ids)) == 1
    assert spark.sparkContext.getLocalProperty(passes._REQUESTED_NODES_PROPERTY) is None


@pytest.mark.parametrize("max_leaves", [2, 64, 65])
def test_leaf_lookup_matches_traversal_and_skips_it_up_to_64_leaves(
    spark, monkeypatch, max_leaves
):
    rng = np.random.default_rng(0)
    thresholds = np.arange(19) + 0.5
    bins = Bins(
        np.full(3, 20),
        np.array([True, False, False]),
        [np.empty(0), thresholds, thresholds],
    )
    pages = []
    for tree_index, num_leaves in enumerate((1, max_leaves, 7)):
        block = Block.of(
            0,
            bins,
            rng.integers(19, size=(3, 2000)),
            rng.poisson(2, 2000).astype(float),
        )
        spec = passes.ModelSpec(
            bins, PoissonLoss(), TreeSettings(1, 1, max(num_leaves, 2), min_leaf_rows=1)
        )
        tree = boosting._fit_next_trees(
            {0: spec}, passes.LocalBlock(block, spec), spec.settings, num_leaves == 1
        )[0]
        assert len(tree.leaf_values) == num_leaves
        pages += [
            page | {"tree": tree_index} for page in tree_to_pages(tree, bins, FEATURES)
        ]
    model = TreeModel(
        pa.Table.from_pylist(pages, to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))),
        FEATURES,
    )
    values = rng.choice([*np.arange(-1, 22, 0.5), np.nan, np.inf, -np.inf], (30_000, 3))
    expected = model._walk(np.where(np.isnan(values), np.inf, values))
    if max_leaves <= 64:
        monkeypatch.setattr(
            TreeModel, "_walk", lambda *_: pytest.fail("the trees were walked")
        )
    assert (model.leaves(values) == expected).all()
    assert (model.scores(values) == model.values[expected].sum(axis=1)).all()


@pytest.mark.parametrize("loss", LOSSES, ids=["poisson", "quantile"])
def test_root_histogram_is_updated_incrementally(monkeypatch, loss):
    table = sample(0, 5000)
    original_total = NodeAggregator._total
    calls = []
    block = Block.of(0, BINS, table[FEATURES].to_numpy().T, table["n"].to_numpy())
    aggregator, (initial, updated, expected) = NodeAggregator(
        block, BINS, loss
    ), np.zeros((3, 1, 3, BINS.sizes.sum()))
    aggregator.add_histograms(initial, NodeRequest({}, [ROOT]), sweep=False)
    aggregator.advance(Tree({}, {ROOT: 2.0}))
    NodeAggregator(block._replace(scores=block.scores + 2), BINS, loss).add_histograms(
        expected, NodeRequest({}, [ROOT]), True
    )

    def record_total_call(self, rows, node_indices, nodes, get_values):
        calls.append((len(rows), get_values(rows).dtype))
        return original_total(self, rows, node_indices, nodes, get_values)

    monkeypatch.setattr(NodeAggregator, "_total", record_total_call)
    aggregator.add_histograms(updated, NodeRequest({}, [ROOT]), sweep=False)
    assert (updated == expected).all()
    assert calls == [(len(table) if loss.log_link else (table["n"] <= 2).sum(), float)]


@pytest.mark.parametrize("count", [1, 2**18 - 1, 2**18])
@pytest.mark.parametrize("score", [-1.0, 1.0])
def test_quantile_sums_are_exact_for_large_block_with_same_sign_gradients(count, score):
    loss = QuantileLoss(0.5 - 0.4999 * score)
    block = Block.of(0, BINS, np.zeros((3, count)), np.zeros(count))._replace(
        scores=np.full(count, score)
    )
    sums = NodeAggregator(block, BINS, loss).histogram(ROOT, {}).values
    assert (
        sums.T == [count, loss.pulls(block.labels, block.scores)[0].sum(), count]
    ).all()


@settings(deadline=None, derandomize=True)
@given(SEEDS, st.integers(1, 80), st.sampled_from([0.1, 0.5, 0.9]))
def test_sort_free_leaf_summary_gives_same_quantile_step(seed, count, quantile):
    rng = np.random.default_rng(seed)
    loss = QuantileLoss(quantile)
    labels_and_scores = rng.poisson(4, count), rng.integers(8, size=count) / 4
    assert loss.step(loss.summarise_whole(*labels_and_scores)) == loss.step(
        loss.summarise(*labels_and_scores)
    )
