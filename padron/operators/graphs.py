"""Connected components and centrality for edge lists with ``src`` and ``dst`` columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from padron.operators.joins import (
    join_lookup,
    find_hot_keys,
    salted_join,
    materialize_and_check_broadcast,
)
from padron.session import settle, materialize_with_metrics, ship_package, task_rows

_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(
        *(name for name in edges.columns if name not in ("src", "dst")),
        inline(directions),
    )


def union_roots(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root after adding the edges, using union-find with path compression (lowest root wins)."""
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_group_components(edges: pa.Table) -> pa.Table:
    """Label the connected components of a single group in memory."""
    nodes = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    root = union_roots(
        np.arange(len(nodes.dictionary)), *np.split(nodes.indices.to_numpy(), 2)
    )
    group_keys = edges.drop_columns(["src", "dst"]).take(np.zeros_like(root))
    return group_keys.append_column("node", nodes.dictionary).append_column(
        "component", nodes.dictionary.take(root)
    )


def connected_components(
    edges: DataFrame, by: Sequence[str], seed: int = 0
) -> DataFrame:
    """Label each ``node`` on an edge with its ``component`` within its group, using a member node as the ID.

    While any group exceeds the per-task row limit, the graph is contracted: each node is mapped to the
    minimum of itself and its neighbours under a random ordering. This shrinks any graph by a constant factor,
    even a long chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    spark = edges.sparkSession
    max_rows = task_rows(edges.sparkSession)
    edges, metrics = materialize_with_metrics(
        edges.select(*by, "src", "dst"), edges=count("*")
    )
    if (
        metrics["edges"] <= max_rows
        or edges.groupBy(*by).count().filter(col("count") > max_rows).isEmpty()
    ):
        ship_package(spark)
        schema = edges.withColumnsRenamed(
            {"src": "node", "dst": "component"}
        ).schema.toNullable()
        return edges.groupBy(*by).applyInArrow(_label_group_components, schema)

    def random_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("node")
        )

    leader = F.min(least(random_sort_key("src"), random_sort_key("dst")))["node"]
    leaders = settle(
        symmetrize_edges(edges)
        .groupBy(*by, col("src").alias("node"))
        .agg(leader.alias("leader"))
    )
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        leader_lookup = leaders.withColumnsRenamed(
            {"node": endpoint, "leader": f"{endpoint}_leader"}
        )
        edges = join_lookup(
            edges, leader_lookup, [*by, endpoint], spread_by=[other_endpoint]
        )
    contracted = edges.filter("src_leader != dst_leader").select(
        *by,
        least("src_leader", "dst_leader").alias("src"),
        greatest("src_leader", "dst_leader").alias("dst"),
    )
    leader_components = connected_components(
        contracted.distinct(), by, seed + 1
    ).withColumnRenamed("node", "leader")
    labelled = join_lookup(
        leaders, leader_components, [*by, "leader"], "left", spread_by=["node"]
    )
    return labelled.select(
        *by, "node", coalesce("component", "leader").alias("component")
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each ``node`` in an undirected graph.

    Duplicate edges add weight. Scores are broadcast when their measured size allows, which avoids
    reshuffling the edges. Otherwise they are joined to the edges with the hot keys salted.
    """
    links = settle(
        symmetrize_edges(edges).groupBy("src", "dst").agg(count("*").alias("weight"))
    )
    nodes, can_broadcast = materialize_and_check_broadcast(
        links.groupBy("src").agg(
            F.sum("weight").alias("degree"), lit(1.0).alias("score")
        )
    )
    n_nodes = max(nodes.count(), 1)
    scores = nodes.withColumn("score", col("score") / n_nodes)
    hot_keys = None if can_broadcast else find_hot_keys(links, ["src"])
    links_by_dst = links.repartition("dst")
    incoming = F.sum(col("weight") * col("score") / col("degree"))
    update_exprs = (
        F.sum("weight").alias("degree"),
        ((1 - damping) / n_nodes + incoming * damping).alias("score"),
    )
    for iteration in range(1, iterations + 1):
        if can_broadcast:
            contributions = links_by_dst.join(broadcast(scores), "src")
        else:
            contributions = salted_join(
                links, scores, hot_keys, ["src"], "inner", spread_by=["dst"]
            )
        scores = (
            contributions.groupBy("dst")
            .agg(*update_exprs)
            .withColumnRenamed("dst", "src")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = settle(scores)
    return scores.withColumnRenamed("src", "node")
