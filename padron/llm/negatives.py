"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

Vectors are ordered by label and partitioned into cover trees of bounded size, which are built once and materialized.
A large label is hash-partitioned across many trees, while small labels share one. Consecutive trees form a *tree
group* (the ``grove`` column), and one tree group paired with one block of anchors is a *tile* processed by one task.
Within a tile, each anchor searches the trees in turn and keeps a running top k, so it prunes progressively more
nodes. Only the top matches are emitted.

The search is exact and runs twice. The positive search visits only the tree groups that contain the anchor's label.
The search for negatives within each positive's score window visits all of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from padron.functions.numbers import int_div, total
from padron.llm.batches import concat_ranges
from padron.llm.cover_tree import CoverTree, TopKSearch
from padron.llm.totals import add_running_totals
from padron.operators.joins import join_lookup
from padron.session import (
    MAX_TASKS,
    materialize_with_metrics,
    ship_package,
    stash,
    task_rows,
)

# Target sizes: rows per tree, serialized bytes per tree group, and vector components per anchor block.
_TREE_ROWS = 4096
_TREE_GROUP_BYTES = 64 * 1024 * 1024
_BLOCK_COMPONENTS = 1024 * 1024
_ANCHOR_BATCH_SIZE = 512

# Upper bound on the absolute value of a score, provided no vector's squared norm exceeds it.
_MAX_SCORE = 2**62

_TREE_SCHEMA = "tree int, first_block long, last_block long, content binary"
_MATCH_SCHEMA = "anchor_id long, window long, vec_id long, score long"


@dataclass(frozen=True)
class Mining:
    """Mining configuration: the number of positives per anchor and of negatives per positive.

    A negative must score between ``min_pct`` and ``max_pct`` percent of its positive, inclusive: lower scores are
    too easy, and higher ones may be mislabelled positives. Each component x is quantized to floor(``scale`` * x).
    """

    positives: int = 5
    negatives: int = 10
    min_pct: int = 30
    max_pct: int = 90
    scale: float = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not -100 <= self.min_pct <= self.max_pct <= 100
        ):
            raise ValueError(
                "Mining needs at least one positive and one negative, and a window within ±100%"
            )


def _pad_to_matrix(lists: pa.ChunkedArray, fill_value: int = 0) -> np.ndarray:
    """Stack the lists as matrix rows, right-padding shorter ones with ``fill_value``."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), lengths.max()), fill_value, np.int64)
    matrix[np.repeat(np.arange(len(lists)), lengths), concat_ranges(0, lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Drop invalid rows and deduplicate by ``vec_id``, keeping ``label``, a quantized ``vector`` and ``is_anchor``."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    rows = embeddings.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        scaled.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    # The norm check also drops null and NaN components: a null makes the sum null, and Spark orders NaN above all numbers.
    squared_norm_bound = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    rows = rows.filter(
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & (squared_norm_bound < float(_MAX_SCORE))
    )
    min_record = F.min(
        struct("label", transform("vector", lambda x: floor(x)).alias("vector"))
    )
    deduplicated = rows.groupBy("vec_id").agg(
        min_record.alias("first"), bool_or("is_anchor").alias("is_anchor")
    )
    return deduplicated.select("vec_id", "first.*", "is_anchor")


def _build_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _pad_to_matrix(rows["vector"])
    min_dtype = np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
    tree = CoverTree.build(
        rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors.astype(min_dtype)
    )
    return pa.table(
        {
            "tree": rows["tree"][:1],
            "first_block": [rows["first_block"].to_numpy().min()],
            "last_block": [rows["last_block"].to_numpy().max()],
            "content": pa.array([tree.to_bytes()], pa.binary()),
        }
    )


def _search_tile(
    trees: pa.Table, anchors: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Find the top ``k`` matches for an anchor block in a tree group, padding shorter window lists with empty windows."""
    anchors = anchors.sort_by("label")
    searches = [
        TopKSearch(
            batch["vec_id"].to_numpy(),
            batch["label"].to_numpy(),
            _pad_to_matrix(batch["vector"]),
            _pad_to_matrix(batch["lows"], _MAX_SCORE),
            _pad_to_matrix(batch["highs"], -_MAX_SCORE),
            k,
            same_label,
        )
        for batch in (
            anchors.slice(start, _ANCHOR_BATCH_SIZE)
            for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE)
        )
    ]
    for serialized_tree in trees["content"]:
        tree = CoverTree.from_bytes(serialized_tree.as_py())
        for search in searches:
            tree.descend(search)
    matches = [np.zeros((4, 0), np.int64)]
    for search in searches:
        queries, windows, scores, ids = search.best()
        matches.append(np.array([search.ids[queries], windows, ids, scores]))
    return pa.table(
        list(np.concatenate(matches, axis=1)),
        ["anchor_id", "window", "vec_id", "score"],
    )


def _assign_partitions(
    partition_col: str, count_col: str, partition_size: int
) -> dict[str, Column]:
    """Return columns for a row's partition and for the first and last partitions of its label.

    Partitions are consecutive ranges of ``partition_size`` over the running total of ``count_col``.
    """
    label_start = col(f"{count_col}_before")
    count = greatest(count_col, lit(1))
    offsets = {
        partition_col: pmod(xxhash64("vec_id"), count),
        f"first_{partition_col}": 0,
        f"last_{partition_col}": count - 1,
    }
    return {
        name: int_div(label_start + offset, partition_size)
        for name, offset in offsets.items()
    }


@dataclass(frozen=True)
class _ForestIndex:
    """The materialized trees, the anchors with their block and their label's tree range, and the tile grid's shape."""

    trees: DataFrame
    anchors: DataFrame
    grove_trees: int
    groves: int
    blocks: int

    @classmethod
    def over(cls, vectors: DataFrame) -> _ForestIndex:
        spark = vectors.sparkSession
        is_anchor = col("is_anchor")
        rows_per_task = task_rows(spark)
        parallelism = spark.sparkContext.defaultParallelism
        label_stats = vectors.groupBy("label").agg(
            F.count("*").alias("rows"),
            count_if(is_anchor).alias("anchors"),
            total(when(is_anchor, size("vector"))).alias("components"),
        )
        label_stats, totals = materialize_with_metrics(
            label_stats,
            **{name: total(name) for name in ("rows", "anchors", "components")},
        )
        n_trees = totals["rows"] // min(_TREE_ROWS, rows_per_task) + 1
        n_blocks = (
            max(
                totals["components"] // _BLOCK_COMPONENTS,
                totals["anchors"] // rows_per_task,
            )
            + 1
        )
        label_stats = add_running_totals(
            label_stats.drop("components"), ["rows", "anchors"], ["label"]
        )
        assigned = join_lookup(
            vectors, label_stats, ["label"], spread_by=["vec_id"]
        ).withColumns(
            _assign_partitions("tree", "rows", totals["rows"] // n_trees + 1)
            | _assign_partitions("block", "anchors", totals["anchors"] // n_blocks + 1)
        )

        ship_package(spark)
        tree_rows = assigned.select(
            "vec_id",
            "label",
            "vector",
            "first_block",
            "last_block",
            col("tree").cast("int"),
        )
        trees = (
            tree_rows.repartitionById(min(n_trees, MAX_TASKS), "tree")
            .groupBy("tree")
            .applyInArrow(_build_tree, _TREE_SCHEMA)
        )
        trees, tree_metrics = materialize_with_metrics(
            trees, bytes=total(octet_length("content"))
        )
        trees_per_group = math.ceil(
            n_trees
            / max(
                tree_metrics["bytes"] // _TREE_GROUP_BYTES + 1,
                math.ceil(parallelism / n_blocks),
            )
        )
        anchors = assigned.filter(is_anchor).select(
            "vec_id", "label", "vector", "block", "first_tree", "last_tree"
        )
        return cls(
            trees,
            anchors,
            trees_per_group,
            math.ceil(n_trees / trees_per_group),
            n_blocks,
        )

    def tiled(
        self, anchors: DataFrame, same_label: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate each tree and anchor to every (``grove``, ``block``) tile where it could produce a match."""

        def tree_group_id(tree_col: str) -> Column:
            return int_div(col(tree_col), self.grove_trees)

        def explode_range(count: int, first: Column, last: Column) -> Column:
            return explode(
                sequence(first, last)
                if same_label
                else sequence(lit(0), lit(count - 1))
            )

        blocks = explode_range(self.blocks, col("first_block"), col("last_block"))
        tree_groups = explode_range(
            self.groves, tree_group_id("first_tree"), tree_group_id("last_tree")
        )
        return (
            self.trees.select(
                "content", tree_group_id("tree").alias("grove"), blocks.alias("block")
            ),
            anchors.select(
                "vec_id",
                "label",
                "vector",
                "lows",
                "highs",
                "block",
                tree_groups.alias("grove"),
            ),
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return each anchor's top ``k`` matches, with ``rank``, per score ``window`` bounded by ``lows`` and ``highs``."""
        # Tiles are very expensive relative to their size, so assign them round-robin rather than let Spark coalesce them.
        tile_id = col("block").cast("long") * self.groves + col("grove")
        n_tasks = min(self.groves * self.blocks, MAX_TASKS)
        trees, anchors = (
            side.withColumns(
                {"tile": tile_id, "task": (tile_id % n_tasks).cast("int")}
            ).repartitionById(n_tasks, "task")
            for side in self.tiled(anchors, same_label)
        )
        tiles = trees.groupBy("task", "tile").cogroup(anchors.groupBy("task", "tile"))
        matches = tiles.applyInArrow(
            lambda tree_group, block: _search_tile(tree_group, block, k, same_label),
            _MATCH_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "window").orderBy(desc("score"), "vec_id")
        )
        return matches.withColumn("rank", rank).filter(col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: Mining = Mining()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``.

    ``embeddings`` has an integer ``vec_id``, an array ``embedding`` and an integer ``label``; other columns are used
    only by ``is_anchor``. A score is the integer inner product with the anchor. Positives are the top-scoring other
    rows with the anchor's label, and each positive's negatives are the top-scoring rows with a different label in
    its score window. Ties are broken by the smaller id, and fewer matches than requested may be returned. A positive
    that scores below zero gets no negatives.

    A row is excluded if its id, label, vector or any component is null, if any component is not finite, or if its
    scaled norm reaches 2**31, beyond which scores overflow. Rows are deduplicated by id, keeping the minimum by label
    and vector. Shorter vectors are zero-padded. Input with no rows or no anchors produces no triplets.
    """
    index = _ForestIndex.over(
        stash(_prepare_embeddings(embeddings, is_anchor, mining.scale))
    )
    unbounded_window = {"lows": lit([-_MAX_SCORE]), "highs": lit([_MAX_SCORE])}
    positive_matches = index.search(
        index.anchors.withColumns(unbounded_window), mining.positives, same_label=True
    )
    sorted_by_rank = sort_array(collect_list(struct("rank", "vec_id", "score")))
    positives = stash(
        positive_matches.groupBy("anchor_id").agg(sorted_by_rank.alias("positives"))
    )

    def percent_of(score: Column, pct: int) -> Column:
        return score.cast("decimal(20, 0)") * pct / 100

    anchor_windows = index.anchors.join(
        positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    ).withColumns(
        {
            "lows": transform(
                "positives.score",
                lambda score: ceil(percent_of(score, mining.min_pct)).cast("long"),
            ),
            "highs": transform(
                "positives.score",
                lambda score: floor(percent_of(score, mining.max_pct)).cast("long"),
            ),
        }
    )
    positive = get("positives", col("window").cast("int"))
    return (
        index.search(anchor_windows, mining.negatives, same_label=False)
        .join(positives, "anchor_id")
        .select(
            "anchor_id",
            positive["vec_id"].alias("positive_id"),
            "rank",
            col("vec_id").alias("negative_id"),
            positive["score"].alias("positive_score"),
            col("score").alias("negative_score"),
        )
    )
