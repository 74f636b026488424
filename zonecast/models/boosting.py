"""Shared trainer for all gradient-boosted tree models (Friedman, 2001), fitting any number of models at once.

Trees are fitted sequentially, each on all of its model's rows. Spark computes the bins and partitions the
rows into blocks of bounded size, which the boosting loop queries for splits and leaf values (see
``passes``). Multi-block models share their passes. Single-block models are fitted in parallel, each in the
task that holds its block. Both paths produce the same trees, which are stored in a table (see
``tree_table``).
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.models.blocks import Block
from zonecast.models.losses import Loss
from zonecast.models.passes import ManyBlocks, LocalBlock, ModelSpec
from zonecast.models.tree_table import tree_to_pages
from zonecast.models.trees import Bins, TreeGrower, NodeRequest, Tree, TreeSettings
from zonecast.sources.datasets import TREE_SCHEMA
from zonecast.sources.workspace import (
    distribute_groups_round_robin,
    materialize,
    new_scratch_path,
    ship_package,
)

BLOCK_ROWS = 2**19

_FITTED_SCHEMA = f"model int, {TREE_SCHEMA}"
_UNWRITTEN_BYTES = 2**20


def fit_trees(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    categorical: Sequence[str],
    losses: Sequence[Loss],
    settings: TreeSettings,
    block_rows: int = BLOCK_ROWS,
    partition_col: str | None = None,
) -> DataFrame:
    """Fit one model per ID in the ``model`` column and return a DataFrame of their trees.

    ``losses`` are assigned round-robin by model ID. The input must have no nulls and is read more than once.
    Negative labels are clipped to 0, and categories must be non-negative integers. Tree 0 is the intercept.

    ``partition_col`` may name a categorical column with equally many rows per value. Each value is then
    assigned to a single block, which keeps the per-block histograms small.
    """
    spark = rows.sparkSession
    ship_package(spark)
    feature_exprs = (f"double({name}) AS {name}" for name in features)
    train_df = rows.selectExpr(
        "int(model) AS model", *feature_exprs, f"double(greatest({label}, 0)) AS label"
    )
    is_categorical = np.isin(features, categorical)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_FITTED_SCHEMA))
    bins_df = materialize(
        compute_model_bins(train_df, features, is_categorical, settings.max_bins)
    )

    def build_spec(model_bins: dict) -> ModelSpec:
        sizes = np.array([feature["size"] for feature in model_bins["features"]])
        cuts = [np.array(feature["cuts"]) for feature in model_bins["features"]]
        return ModelSpec(
            Bins(sizes, is_categorical, cuts),
            losses[model_bins["model"] % len(losses)],
            settings,
        )

    def run_boosting(
        specs: dict[int, ModelSpec], blocks: LocalBlock | ManyBlocks
    ) -> Iterator[pa.Table]:
        for iteration in range(settings.trees + 1):
            for model, tree in _fit_next_trees(
                specs, blocks, settings, first=not iteration
            ).items():
                metadata = {
                    "model": model,
                    "tree": iteration,
                    "log_link": specs[model].loss.log_link,
                }
                pages = tree_to_pages(tree, specs[model].bins, features)
                yield pa.Table.from_pylist(
                    [metadata | page for page in pages], arrow_schema
                )

    def fit_single_block(model_rows: pa.Table, model_bins: pa.Table) -> pa.Table:
        spec = build_spec(model_bins.to_pylist()[0])
        block = _block(model_rows, features, spec.bins)
        return pa.concat_tables(
            run_boosting({block.model: spec}, LocalBlock(block, spec))
        ).combine_chunks()

    large_models = bins_df.where(F.col("rows") > block_rows).collect()
    is_small = ~F.col("model").isin([row.model for row in large_models])
    num_models = bins_df.count()
    cogrouped = distribute_groups_round_robin(
        train_df.where(is_small), "model", num_models
    ).cogroup(
        distribute_groups_round_robin(bins_df.where(is_small), "model", num_models)
    )
    trees_df = cogrouped.applyInArrow(fit_single_block, _FITTED_SCHEMA)
    if large_models:
        specs = {row.model: build_spec(row.asDict()) for row in large_models}
        counts = {row.model: math.ceil(row.rows / block_rows) for row in large_models}
        with ManyBlocks(
            _build_blocks(train_df, features, specs, counts, partition_col),
            specs,
            BLOCK_ROWS,
        ) as blocks:
            trees_df = trees_df.union(_write_trees(spark, run_boosting(specs, blocks)))
    return materialize(trees_df)


def compute_model_bins(
    table: DataFrame, features: Sequence[str], is_categorical: np.ndarray, max_bins: int
) -> DataFrame:
    """Return each model's row count (``rows``) and the bin count and cut points of its ``features``.

    Numeric features get one bin per distinct value or, above ``max_bins``, equal-frequency bins from exact counts.
    """
    categorical = F.col("pos").isin(np.flatnonzero(is_categorical).tolist())
    window = "OVER (PARTITION BY model, pos)"
    ordered_window = "OVER (PARTITION BY model, pos ORDER BY value)"
    quantile_bin = f"(2 * sum(rows) {ordered_window} - rows) * {max_bins} DIV (2 * sum(rows) {window})"
    return (
        table.select("model", F.posexplode(F.array(*features)))
        .groupBy("model", "pos", F.when(~categorical, F.col("col")).alias("value"))
        .agg(F.expr("count(*) AS rows"), F.expr("max(col) AS highest"))
        .withColumn(
            "bin",
            F.expr(
                f"if(count(*) {window} <= {max_bins}, row_number() {ordered_window}, {quantile_bin})"
            ),
        )
        .withColumn(
            "cut",
            F.expr(
                f"if(lead(bin) {ordered_window} > bin, (value + lead(value) {ordered_window}) / 2, NULL)"
            ),
        )
        .groupBy("model", "pos")
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("sort_array(collect_list(cut)) AS cuts"),
            F.when(categorical, F.max("highest").cast("long") + 2)
            .otherwise(F.count("cut") + 1)
            .alias("size"),
        )
        .groupBy(F.col("model").alias("model"))
        .agg(
            F.expr("max(rows) AS rows"),
            F.expr("sort_array(collect_list(struct(pos, size, cuts))) AS features"),
        )
    )


def _block(rows: pa.Table, features: Sequence[str], bins: Bins) -> Block:
    columns = [rows[name].to_numpy() for name in features]
    return Block.of(rows["model"][0].as_py(), bins, columns, rows["label"].to_numpy())


def _build_blocks(
    table: DataFrame,
    features: Sequence[str],
    problems: dict[int, ModelSpec],
    counts: dict[int, int],
    partition_col: str | None,
) -> RDD:
    """Split each model's rows evenly into ``counts[model]`` blocks, spread over at most one partition per core.

    A fit runs thousands of short passes, so a second wave of tasks per pass would cost more than the skew it removes.
    """
    cases, num_blocks = [], 0
    for model, count in counts.items():
        seed = problems[model].settings.seed
        partition_key = (
            f"coalesce(bigint({partition_col or 'NULL'}) + {seed}, hash({seed}, *))"
        )
        cases.append(
            f"WHEN {model} THEN {num_blocks} + int(pmod({partition_key}, {count}))"
        )
        num_blocks += count

    def serialize_block(rows: pa.Table) -> pa.Table:
        block = _block(
            rows, features, problems[rows["model"][0].as_py()].bins
        ).in_runs()
        return pa.table(
            {"block_no": rows["block_no"][:1], "block": [pickle.dumps(block)]}
        )

    assigned_df = table.selectExpr(
        "*", f"CASE model {' '.join(cases)} END AS block_no"
    ).dropna(subset="block_no")
    blocks_df = distribute_groups_round_robin(
        assigned_df, "block_no", num_blocks
    ).applyInArrow(serialize_block, "block_no int, block binary")
    num_partitions = min(num_blocks, table.sparkSession.sparkContext.defaultParallelism)
    return blocks_df.repartitionById(num_partitions, "block_no").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _fit_next_trees(
    problems: dict[int, ModelSpec],
    blocks: LocalBlock | ManyBlocks,
    settings: TreeSettings,
    first: bool,
) -> dict[int, Tree]:
    """Fit the next tree of every model. The ``first`` tree is a single leaf with no shrinkage."""
    growers = {
        model: TreeGrower(settings, weakest_gain=blocks.weakest_gains[model])
        for model in problems
    }
    while not first:
        split_requests = {
            model: grower.unsearched(True, blocks.promising_share)
            for model, grower in growers.items()
        }
        if not any(request.wanted for request in split_requests.values()):
            break
        for (model, node), split in blocks.search(split_requests):
            growers[model].searched[node] = split

    trees, leaf_requests = {}, {}
    for model, grower in growers.items():
        (splits, leaves), spec, leaf_values = grower.leaves(), problems[model], {}
        for leaf in leaves if splits else ():
            if summary := spec.loss.summary_from(splits[leaf // 2].totals[leaf % 2]):
                leaf_values[leaf] = spec.step(summary)
        trees[model] = Tree(splits, leaf_values)
        leaf_requests[model] = NodeRequest(
            splits, [leaf for leaf in leaves if leaf not in leaf_values]
        )
    if any(request.wanted for request in leaf_requests.values()):
        for (model, leaf), value in blocks.ask(
            leaf_requests, blocks.summary, ModelSpec.start if first else ModelSpec.step
        ):
            trees[model].leaf_values[leaf] = value
    blocks.advance(trees)
    return trees


def _write_trees(spark: SparkSession, trees: Iterable[pa.Table]) -> DataFrame:
    """Write trees to shared scratch storage in batches to bound driver memory, then return them as a DataFrame."""
    path = new_scratch_path(spark, "trees")
    buffer = []

    def flush() -> None:
        spark.createDataFrame(pa.concat_tables(buffer).combine_chunks()).coalesce(
            1
        ).write.parquet(path, "append")
        buffer.clear()

    for tree in trees:
        if (
            sum(buffered_tree.get_total_buffer_size() for buffered_tree in buffer)
            > _UNWRITTEN_BYTES
        ):
            flush()
        buffer.append(tree)
    flush()
    return spark.read.schema(_FITTED_SCHEMA).parquet(path)
