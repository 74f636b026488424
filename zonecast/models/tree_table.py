"""Store fitted models as tables of trees and run distributed inference without collecting them.

A tree's row lists its ``nodes``, root first. A leaf has only a ``value``. An internal node routes a row to
``first_child``, or to the next node if its ``feature`` is above ``cut`` or among the node's codes in ``sets``.
Each set holds the categories of the smaller child, so unseen categories go to the larger child.

Only the category sets grow with the data. They are partitioned by code range into *pages*, and a tree has an
extra row, without nodes, for each additional page it uses. This bounds the row size, and scoring the categories
of one page requires only that page and page 0.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from zonecast.models.trees import ROOT, Bins, Tree
from zonecast.sources.workspace import (
    distribute_groups_round_robin,
    materialize,
    ship_package,
)

CODES_PER_PAGE = 2**10

_ROWS_PER_SHARD = 2**18
_PATHS_PER_BATCH = 2**16
_MASKS_PER_BATCH = 2**15
_MASK_BITS = 64
_LEAF = -1


def tree_to_pages(tree: Tree, bins: Bins, features: Sequence[str]) -> list[dict]:
    """Serialise a fitted tree into table rows with ``page``, ``nodes`` and ``sets`` fields."""
    bfs_order = [ROOT]
    nodes = []
    sets_by_page = defaultdict(list, {0: []})
    for node_index, node in enumerate(bfs_order):
        if not (split := tree.splits.get(node)):
            nodes.append({"value": tree.leaf_values[node]})
            continue
        children = [2 * node, 2 * node + 1]
        threshold = None
        if bins.categorical[split.feature]:
            for page, start in enumerate(
                range(0, len(to_second := split.sides()), CODES_PER_PAGE)
            ):
                if len(codes := to_second[start : start + CODES_PER_PAGE].nonzero()[0]):
                    sets_by_page[page].append(
                        {"node": node_index, "codes": (codes + start).tolist()}
                    )
        else:
            last_bin, lower_is_second = split.cut()
            threshold = bins.cuts[split.feature][last_bin]
            children = children[::-1] if lower_is_second else children
        nodes.append(
            {
                "feature": features[split.feature],
                "cut": threshold,
                "first_child": len(bfs_order),
            }
        )
        bfs_order += children
    return [
        {"page": page, "nodes": [] if page else nodes, "sets": sets}
        for page, sets in sets_by_page.items()
    ]


def with_prediction(
    df: DataFrame, trees: DataFrame, features: Sequence[str], category_col: str
) -> DataFrame:
    """Add a ``pred`` column using one model's tree table. Only ``category_col`` may have high cardinality.

    Rows are partitioned into shards of bounded size, each within one page, and cogrouped with only the tree
    rows they need. Only a few aggregates are collected to the driver, and nothing is broadcast.
    """
    spark = df.sparkSession
    ship_package(spark)
    last_page, log_link = trees.selectExpr("max(page)", "any(log_link)").first()
    row_page = F.expr(
        f"if({category_col} DIV {CODES_PER_PAGE} BETWEEN 0 AND {last_page}, {category_col} DIV {CODES_PER_PAGE}, 0)"
    )
    paged_df = materialize(
        df.select(F.struct(*df.columns).alias("row"), row_page.alias("page"))
    )
    total_rows, max_page_rows = (
        paged_df.groupBy("page").count().selectExpr("sum(count)", "max(count)").first()
    )
    shards_per_page = (
        math.ceil(
            max_page_rows
            / min(total_rows / spark.sparkContext.defaultParallelism, _ROWS_PER_SHARD)
        )
        if total_rows
        else 1
    )
    num_shards = (last_page + 1) * shards_per_page

    row_shard = F.expr(
        f"int(page * {shards_per_page} + pmod(hash(row), {shards_per_page}))"
    )
    tree_shards = F.expr(
        f"explode(sequence(page * {shards_per_page}, if(page = 0, {num_shards}, (page + 1) * {shards_per_page}) - 1))"
    )
    schema = StructType(
        [paged_df.schema["row"], StructField("score", DoubleType())]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def score_shard(shard: pa.Table, pages: pa.Table) -> pa.Table:
        columns = [
            pc.struct_field(shard["row"], name).cast(pa.float64()).to_numpy()
            for name in features
        ]
        scores = TreeModel(pages, features).scores(np.column_stack(columns))
        return pa.table([shard["row"], scores], arrow_schema.names).cast(arrow_schema)

    grouped_rows = distribute_groups_round_robin(
        paged_df.withColumn("share", row_shard), "share", num_shards
    )
    grouped_trees = distribute_groups_round_robin(
        trees.withColumn("share", tree_shards), "share", num_shards
    )
    pred = F.exp("score") if log_link else F.col("score")
    return (
        grouped_rows.cogroup(grouped_trees)
        .applyInArrow(score_shard, schema)
        .select("row.*", pred.alias("pred"))
    )


class TreeModel:
    """The pages of one model held by a task, flattened into arrays over the nodes of all trees."""

    def __init__(self, pages: pa.Table, features: Sequence[str]):
        pages = pages.sort_by([("page", "ascending"), ("tree", "ascending")])
        node_counts = pc.list_value_length(pages["nodes"]).to_numpy()
        node_counts = node_counts[node_counts > 0]
        feature, threshold, first_child, value = pc.list_flatten(
            pages["nodes"]
        ).flatten()
        self.log_link = pages["log_link"][0].as_py()
        self.roots = np.cumsum(node_counts) - node_counts
        self.values = value.fill_null(0).to_numpy()
        self._features = (
            pc.index_in(feature, pa.array(features)).fill_null(_LEAF).to_numpy()
        )
        self._cuts = threshold.fill_null(np.inf).to_numpy()
        self._first_children = first_child.fill_null(0).to_numpy() + self.roots.repeat(
            node_counts
        )

        node, codes = pc.list_flatten(pages["sets"]).flatten()
        trees = (
            pages["tree"]
            .to_numpy()
            .repeat(pc.list_value_length(pages["sets"]).to_numpy())
        )
        set_nodes = (self.roots[trees] + node.to_numpy()).repeat(
            pc.list_value_length(codes).to_numpy()
        )
        set_nodes, set_indices = np.unique(set_nodes, return_inverse=True)
        self._codes, code_indices = np.unique(
            pc.list_flatten(codes).to_numpy(), return_inverse=True
        )
        # The last row is a sentinel for nodes without a category set, and the last column for codes not in any set.
        self._in_set = np.zeros((len(set_nodes) + 1, len(self._codes) + 1), bool)
        self._in_set[set_indices, code_indices] = True
        self._sets = np.full(len(self.values), len(set_nodes))
        self._sets[set_nodes] = np.arange(len(set_nodes))

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return leaf indices ``[row, tree]`` for ``values[row, feature]``. NaN is treated as above any threshold."""
        return np.concatenate(list(self._leaves_in_parts(values)))

    def _leaves_in_parts(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf indices in batches by intersecting the bitmasks of leaves reachable for each feature value.

        This takes one step per feature instead of one per level (QuickScorer; Lucchese et al., 2015). Falls back
        to tree traversal for small inputs, or if any tree has more leaves than a mask has bits.
        """
        values = np.where(np.isnan(values), np.inf, values)
        leaves = np.flatnonzero(self._features == _LEAF)
        leaf_offsets = leaves.searchsorted(self.roots)
        num_paths = len(values) * len(self.roots)
        if (
            num_paths < _PATHS_PER_BATCH
            or np.diff(leaf_offsets, append=len(leaves)).max() > _MASK_BITS
        ):
            yield from map(
                self._walk, np.array_split(values, 1 + num_paths // _PATHS_PER_BATCH)
            )
            return
        lookups = [
            self._allowed(feature, column)
            for feature, column in enumerate(values.T)
            if feature in self._features
        ]
        batch_size = 1 + _MASKS_PER_BATCH // len(self.roots)
        for start in range(0, len(values), batch_size):
            masks = np.tile(
                self._leaves_below[self.roots],
                (min(batch_size, len(values) - start), 1),
            )
            for reachable, buckets in lookups:
                masks &= reachable.take(buckets[start : start + batch_size], axis=0)
            yield leaves.take(leaf_offsets + np.bitwise_count(masks - 1))

    @cached_property
    def _leaves_below(self) -> np.ndarray:
        """Bitmask of the leaves in each node's subtree, with one bit per leaf of its tree."""
        leaves = np.flatnonzero(self._features == _LEAF)
        pending = np.flatnonzero(self._features != _LEAF)
        bit_positions = (
            np.arange(len(leaves))
            - leaves.searchsorted(self.roots)[self._trees_of(leaves)]
        )
        masks = np.zeros(len(self.values), np.uint64)
        masks[leaves] = 1 << bit_positions.astype(np.uint64)
        while len(pending):
            first_masks = masks[self._first_children[pending]]
            second_masks = masks[self._first_children[pending] + 1]
            resolved = np.minimum(first_masks, second_masks) > 0
            masks[pending[resolved]], pending = (first_masks | second_masks)[
                resolved
            ], pending[~resolved]
        return masks

    def _allowed(
        self, feature: int, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bucket identically routed values; return reachable-leaf masks ``[bucket, tree]`` and each value's bucket."""
        nodes = np.flatnonzero(self._features == feature)
        thresholds = self._cuts[nodes]
        code_indices = self._places_of(values)
        keys = (
            np.unique(thresholds).searchsorted(values) * (len(self._codes) + 1)
            + code_indices
        )
        _, first_rows, buckets = np.unique(keys, return_index=True, return_inverse=True)
        trees, offsets = np.unique(self._trees_of(nodes), return_index=True)
        first_masks, second_masks = (
            self._leaves_below[self._first_children[nodes] + side] for side in (0, 1)
        )
        unreachable = np.zeros((len(first_rows), len(self.roots)), np.uint64)
        batch_size = 1 + _PATHS_PER_BATCH // len(nodes)
        for start in range(0, len(first_rows), batch_size):
            batch_rows = first_rows[start : start + batch_size, None]
            to_second = (values[batch_rows] > thresholds) | self._in_set[
                self._sets[nodes], code_indices[batch_rows]
            ]
            unreachable[start : start + batch_size, trees] = np.bitwise_or.reduceat(
                np.where(to_second, first_masks, second_masks), offsets, 1
            )
        return ~unreachable, buckets

    def _trees_of(self, nodes: np.ndarray) -> np.ndarray:
        return self.roots.searchsorted(nodes, "right") - 1

    def _places_of(self, values: np.ndarray) -> np.ndarray:
        """Return each value's index in ``_codes``, or the sentinel ``len(_codes)`` if it is not in any set."""
        return np.where(
            np.isin(values, self._codes),
            self._codes.searchsorted(values),
            len(self._codes),
        )

    def _walk(self, values: np.ndarray) -> np.ndarray:
        flat_values = values.ravel()
        code_indices = self._places_of(flat_values)
        nodes = np.tile(self.roots, len(values))
        active = np.arange(len(nodes))
        while len(active := active[self._features[nodes[active]] != _LEAF]):
            current = nodes[active]
            indices = (
                active // len(self.roots) * values.shape[1] + self._features[current]
            )
            to_second = (flat_values[indices] > self._cuts[current]) | self._in_set[
                self._sets[current], code_indices[indices]
            ]
            nodes[active] = self._first_children[current] + to_second
        return nodes.reshape(len(values), len(self.roots))

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Return raw scores (summed leaf values) for ``values[row, feature]``."""
        return np.concatenate(
            [
                self.values.take(leaves).sum(axis=1)
                for leaves in self._leaves_in_parts(values)
            ]
        )

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return predictions for ``values[row, feature]``."""
        return np.exp(self.scores(values)) if self.log_link else self.scores(values)
