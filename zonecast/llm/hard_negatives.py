"""Hard negative mining for contrastive training with the threshold algorithm (Fagin, Lotem and Naor, 2003).

Vectors are quantised to integers, so scores are exact inner products and do not depend on summation order.
An anchor's *positives* are its top-scoring rows with the same label. Each positive defines a score *window*:
similar enough to be hard, but not so similar that the label is probably wrong. Its *negatives* are the
top-scoring rows in that window with a different label.

Both searches use the same exact top-k algorithm. Rows are hash-partitioned into shards and anchors into
blocks, both of bounded size, and every block is cogrouped with every shard. A skewed label therefore only
adds shards. Each task sorts its shard once per dimension and runs the threshold algorithm for each anchor.
Only the top k rows of each shard are shuffled for the final merge.
"""

import operator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from zonecast.llm.stages import store
from zonecast.operators.ranking import top_n_per_group
from zonecast.operators.skew import join_salted
from zonecast.sources.workspace import ship_package, spread

# An inner product is bounded by the larger squared norm, so this limit prevents 64-bit score overflow.
_MAX_SQUARED_NORM = 2.0**62
_UNBOUNDED_SCORE_WINDOW = (
    f"array(named_struct('low', {1 - 2**63}L, 'high', {2**63 - 1}L))"
)
_HIT_COLUMNS = ["anchor_no", "window", "vec_id", "score"]


@dataclass(frozen=True)
class MiningRules:
    """Configuration for the number of examples to mine and their score range.

    A component ``x`` is quantised to ``floor(scale * x)``. A window covers ``min_percent`` to
    ``max_percent`` of its positive's score, inclusive. ``shard_rows`` and ``block_rows`` bound task
    memory and do not affect the result.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    shard_rows: int = 2**13
    block_rows: int = 2**12

    def __post_init__(self):
        if (
            min(
                self.scale,
                self.positives,
                self.negatives,
                self.shard_rows,
                self.block_rows,
            )
            < 1
        ):
            raise ValueError("the scale and all counts must be at least 1")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("need 0 <= min_percent <= max_percent <= 100")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rules: MiningRules = MiningRules()
) -> DataFrame:
    """Return training triplets for the rows (``vec_id``, ``embedding``, ``label``) matching ``is_anchor``.

    The output columns are ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Ranking is by descending score, with ties broken by smaller id.
    Anchors without positives and positives with an empty window produce no rows.

    A row is excluded if its id, label or vector is null, if a component is null or not finite, or if its
    quantised norm is at least 2^31. Shorter or empty vectors are zero-padded. Duplicate rows count separately,
    but a row with the anchor's id is never one of its positives. Empty input produces no rows, and other
    columns are read only by ``is_anchor``.
    """
    candidates = store(_quantise_embeddings(embeddings, is_anchor, rules.scale))
    anchors = candidates.filter("is_anchor").withColumnRenamed("row_no", "anchor_no")
    unbounded_anchors = anchors.withColumn("windows", F.expr(_UNBOUNDED_SCORE_WINDOW))
    positive_hits = _find_top_k(
        unbounded_anchors,
        candidates,
        rules.positives,
        rules,
        differing="vec_id",
        sharing="label",
    )
    positives = store(
        positive_hits.join(
            anchors.selectExpr("anchor_no", "vec_id AS anchor_id"), "anchor_no"
        ).selectExpr(
            "anchor_no",
            "rank - 1 AS window",
            "anchor_id",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )

    one_percent = F.col("positive_score").cast("decimal(19, 0)") / 100
    low = F.ceil(one_percent * rules.min_percent)
    high = F.floor(one_percent * rules.max_percent)
    window = F.struct(
        "window", low.cast("long").alias("low"), high.cast("long").alias("high")
    )
    windows = positives.groupBy("anchor_no").agg(
        F.sort_array(F.collect_list(window)).alias("windows")
    )
    bounded_anchors = store(anchors.join(windows, "anchor_no"))
    negatives = _find_top_k(
        bounded_anchors, candidates, rules.negatives, rules, differing="label"
    )
    return negatives.join(positives, ["anchor_no", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class SortedLists:
    """Index over one shard's vectors, with a list of row indices sorted by each dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._lists = np.argsort(vectors.T, axis=1)

    def scan(
        self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple], count: int
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and scores of the ``allowed`` rows visited to find each window's top ``count``.

        Each list is read in descending order if the anchor's component is positive and ascending otherwise,
        doubling the depth every round. The weighted sum of the last entries read is the *threshold*, an upper
        bound on unseen scores. A window is complete once the threshold falls below its range, or strictly
        below its ``count``-th best score, which rules out a tie.
        """
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.arange(1)
        descending = anchor[dimensions] > 0
        weights = anchor[dimensions].tolist()
        unseen, size = allowed.copy(), len(allowed)
        rows = [np.empty(0, np.intp)]
        scores = np.empty(0, np.int64)
        depth = 0
        while unseen.any():
            prev_depth = depth
            depth = min(2 * depth + 1, size)
            visited = np.zeros(size, bool)
            visited[
                self._lists[dimensions[descending], size - depth : size - prev_depth]
            ] = True
            visited[self._lists[dimensions[~descending], prev_depth:depth]] = True
            rows.append(np.flatnonzero(visited & unseen))
            unseen[rows[-1]] = False
            scores = np.append(scores, self._vectors[rows[-1]] @ anchor)

            last_read = self._lists[
                dimensions, np.where(descending, size - depth, depth - 1)
            ]
            threshold = sum(
                map(
                    operator.mul, weights, self._vectors[last_read, dimensions].tolist()
                )
            )
            above_threshold = scores[scores > threshold]
            if all(
                threshold < low or np.count_nonzero(above_threshold <= high) >= count
                for low, high in windows
            ):
                break
        return np.concatenate(rows), scores


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = F.transform(
        embeddings["embedding"].cast("array<double>"),
        lambda component: component * scale,
    )
    # The norm filter also drops invalid vectors: a null component makes the norm null, and NaN exceeds any number.
    squared_norm = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, component: acc + component * component
    )
    return (
        embeddings.select(
            *(
                embeddings[name].cast("long").alias(name)
                for name in ("vec_id", "label")
            ),
            scaled.alias("scaled"),
            is_anchor.alias("is_anchor"),
        )
        .filter(
            F.isnotnull("vec_id")
            & F.isnotnull("label")
            & (squared_norm < _MAX_SQUARED_NORM)
        )
        .withColumns(
            {
                "vector": F.transform("scaled", lambda component: F.floor(component)),
                "row_no": F.monotonically_increasing_id(),
            }
        )
        .drop("scaled")
    )


def _find_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    count: int,
    rules: MiningRules,
    differing: str,
    sharing: str | None = None,
) -> DataFrame:
    """Return the top ``count`` candidates in each of an anchor's ``windows``.

    Candidates must differ from the anchor on the ``differing`` column and match it on ``sharing``, if given.
    """
    group_cols = [sharing] if sharing else []
    combined = candidates.selectExpr(*group_cols, "false AS asks").union(
        anchors.selectExpr(*group_cols, "true")
    )
    grid = (
        combined.groupBy(*group_cols)
        .agg(
            F.expr("count_if(NOT asks) AS shard_total"),
            F.expr("count_if(asks) AS block_total"),
        )
        .withColumn("shards", F.ceil(F.col("shard_total") / rules.shard_rows))
        .withColumn("blocks", F.ceil(F.col("block_total") / rules.block_rows))
    )
    grid = store(grid.filter("blocks > 0")) if sharing else grid.first()

    def group_by_cell(
        df: DataFrame, id_col: str, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        """Hash-partition rows along ``hash_axis``, replicate them along ``replicate_axis`` and group by grid cell."""
        if sharing:
            with_grid = join_salted(
                df,
                grid.withColumn("n_rows", F.col(f"{hash_axis}_total")),
                sharing,
                spread_by=id_col,
            )
        else:
            with_grid = df.withColumns(
                {
                    name: F.lit(max(grid[name], 1)).cast("long")
                    for name in ("shards", "blocks")
                }
            )
        # Re-alias the columns to avoid ambiguous references, as both sides derive from the same DataFrame.
        replicated = with_grid.select(
            *(F.col(name).alias(name) for name in df.columns),
            F.pmod(F.xxhash64(id_col), f"{hash_axis}s").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )
        return spread(replicated, *group_cols, "shard", "block").groupBy(
            *group_cols, "shard", "block"
        )

    ship_package(candidates.sparkSession)
    common_cols = *group_cols, "vector", F.col(differing).alias("kin")
    blocks = group_by_cell(
        anchors.select(*common_cols, "anchor_no", "windows"),
        "anchor_no",
        "block",
        "shard",
    )
    shards = group_by_cell(
        candidates.select(*common_cols, "row_no", "vec_id"), "row_no", "shard", "block"
    )
    hits = blocks.cogroup(shards).applyInArrow(
        partial(_search_shard, count=count), f"{' bigint, '.join(_HIT_COLUMNS)} bigint"
    )
    return top_n_per_group(
        hits, ["anchor_no", "window"], [F.desc("score"), "vec_id"], count, "rank"
    )


def _search_shard(block: pa.Table, shard: pa.Table, *, count: int) -> pa.Table:
    """Return the top ``count`` rows of one shard for each anchor and window in ``block``."""
    vectors = _to_padded_matrix(
        pa.chunked_array(
            block["vector"].chunks + shard["vector"].chunks, block["vector"].type
        )
    )
    index = SortedLists(vectors[len(block) :])
    ids = shard["vec_id"].to_numpy()
    exclusion_keys = shard["kin"].to_numpy()
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    for anchor, vector in zip(
        block.select(["anchor_no", "kin", "windows"]).to_pylist(), vectors
    ):
        windows = [(window["low"], window["high"]) for window in anchor["windows"]]
        rows, scores = index.scan(
            vector, exclusion_keys != anchor["kin"], windows, count
        )
        for window_index, (low, high) in enumerate(windows):
            best = np.flatnonzero((low <= scores) & (scores <= high))
            if len(best) > count:
                best = best[scores[best] >= np.partition(scores[best], -count)[-count]]
            best = best[np.lexsort((ids[rows[best]], -scores[best]))[:count]]
            hits.append(
                np.broadcast_arrays(
                    anchor["anchor_no"], window_index, ids[rows[best]], scores[best]
                )
            )
    return pa.table(list(np.concatenate(hits, axis=1)), _HIT_COLUMNS)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the same width."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
