"""Balanced label propagation: move linked units to their neighbours' shards while keeping shard sizes balanced.

Each iteration uses one join to find the shards of every unit's neighbours, and proposes the most strongly linked one.
Proposals are aggregated by source shard, target shard and gain. Outgoing moves free capacity in the same iteration,
so even full shards can swap units (based on Ugander and Backstrom, "Balanced label propagation for partitioning
massive graphs", 2013). The driver collects only the aggregates: a few dozen per shard pair, regardless of graph size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    log2,
    pmod,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from padron.operators.joins import (
    find_hot_keys,
    salted_join,
    materialize_and_check_broadcast,
)
from padron.session import settle, choose_num_partitions, task_rows

# Stop at the first iteration that reduces the edge cut by less than this fraction of the total edge weight.
MIN_GAIN = 0.01

# Moves of similar gain are hashed into buckets so that a subset can be admitted. All shard pairs share this total.
_LOTTERY_TICKETS = 4096


@dataclass(frozen=True)
class ShardQuotas:
    """Shard size limits: the balanced size ``even``, the relative tolerance ``slack``, and ``free`` size placed later."""

    shards: int
    even: float
    slack: float
    free: int = 0

    @property
    def most(self) -> float:
        return self.even * (1 + self.slack)

    @property
    def tickets(self) -> int:
        return max(_LOTTERY_TICKETS // self.shards**2, 1)

    def shortfalls(self, loads: np.ndarray) -> np.ndarray:
        return np.maximum(np.ceil(self.even * (1 - self.slack)) - loads, 0)

    def admit(
        self,
        loads: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the admitted moves. Moves must be sorted by ascending priority.

        Applies all moves, then reverts the lowest-priority ones while a shard is over capacity or the total
        shortfall exceeds the free size. A shard that starts out of bounds is only required to get no worse.
        """
        admitted = np.ones(len(sizes), bool)
        new_loads = loads.copy()
        np.add.at(new_loads, targets, sizes)
        np.subtract.at(new_loads, sources, sizes)
        incoming, outgoing = (
            [
                iter(moves)
                for moves in np.split(
                    np.argsort(shard_ids, kind="stable"),
                    np.cumsum(np.bincount(shard_ids)),
                )
            ]
            for shard_ids in (targets, sources)
        )
        limits = np.maximum(loads, self.most)
        initial_shortfalls = self.shortfalls(loads)
        while True:
            if (new_loads > limits).any():
                moves = incoming[np.argmax(new_loads - limits)]
            elif self.shortfalls(new_loads).sum() > max(
                self.free, initial_shortfalls.sum()
            ):
                moves = outgoing[
                    np.argmax(self.shortfalls(new_loads) - initial_shortfalls)
                ]
            else:
                return admitted
            move = next(move for move in moves if admitted[move])
            admitted[move] = False
            new_loads[[sources[move], targets[move]]] += sizes[move], -sizes[move]


def _propose_moves(
    labels: DataFrame,
    edges: DataFrame,
    hot_keys: DataFrame | None,
    n_buckets: int,
    iteration: int,
) -> DataFrame:
    """Return each unit with its ``cut`` edge weight and, if a move is proposed, a ``target`` and a ``priority``.

    Each unit gets a degree-weighted random key (``lot``). It moves only if the highest key among its neighbours in
    the target exceeds its own and its same-shard neighbours', so the two halves of a group do not just swap shards.
    Labels are joined to edges with a salted join on ``hot_keys``, or with a broadcast join if that is None.
    """
    unit_hash = xxhash64("unit", lit(iteration))
    keyed_labels = labels.withColumn(
        "lot",
        try_divide(log((shiftrightunsigned(unit_hash, 32) + 1) / 2**32), "degree"),
    )
    dst_labels = keyed_labels.selectExpr("unit AS dst", "shard AS target", "lot")
    if hot_keys is None:
        neighbours = edges.join(broadcast(dst_labels), "dst")
    else:
        neighbours = salted_join(
            edges, dst_labels, hot_keys, ["dst"], "inner", spread_by=["src"]
        )
    votes = keyed_labels.selectExpr(
        "unit",
        "shard AS target",
        "0 AS weight",
        "lot",
        "struct(size, degree, shard) AS own",
    )
    votes = votes.union(neighbours.select("src", "target", "weight", "lot", lit(None)))
    tally = struct(
        F.sum("weight").alias("votes"), F.max("lot").alias("lot"), "target"
    ).alias("tally")
    is_current_shard = col("own").isNotNull()
    candidates = (
        votes.groupBy("unit", "target")
        .agg(tally, F.max("own").alias("own"))
        .groupBy("unit")
        .agg(
            F.max("own").alias("own"),
            F.max(when(is_current_shard, col("tally"))).alias("home"),
            F.max(when(~is_current_shard, col("tally"))).alias("best"),
        )
    )
    gain = col("best.votes") - col("home.votes")
    should_move = (gain >= 0) & (col("best.lot") > col("home.lot"))
    priority = floor(log2((gain + 0.3) / col("own.size"))) * n_buckets + pmod(
        unit_hash, n_buckets
    )
    return candidates.select(
        "unit",
        "own.*",
        (col("own.degree") - col("home.votes")).alias("cut"),
        when(should_move, col("best.target")).alias("target"),
        when(should_move, priority).alias("priority"),
    )


def propagate_labels(
    labels: DataFrame, edges: DataFrame, quotas: ShardQuotas, max_iterations: int
) -> DataFrame:
    """Move each ``unit`` of a given ``size`` from its ``shard`` towards its neighbours until the edge cut converges.

    ``edges`` must hold both directions between ``src`` and ``dst``. A unit's ``degree`` is its total edge ``weight``.
    An iteration that increases the cut is rolled back.
    """
    spark, (n_edges, total_weight) = (
        labels.sparkSession,
        edges.agg(count("*"), F.sum("weight")).first(),
    )
    n_partitions = choose_num_partitions(spark, n_edges // task_rows(spark))
    edges, (labels, can_broadcast) = edges.coalesce(
        n_partitions
    ), materialize_and_check_broadcast(labels.coalesce(n_partitions))
    hot_keys = None if can_broadcast else find_hot_keys(edges, ["dst"])
    prev_labels = labels
    prev_cut = np.inf
    group_keys = ["priority", "shard", "target"]
    for iteration in range(max_iterations if n_edges else 0):
        proposals = settle(
            _propose_moves(labels, edges, hot_keys, quotas.tickets, iteration).coalesce(
                n_partitions
            )
        )
        sums = proposals.groupBy(*group_keys).agg(
            F.sum("size").alias("size"), F.sum("cut").alias("cut")
        )
        sums = (
            sums.coalesce(1)
            .toArrow()
            .sort_by([(name, "ascending") for name in group_keys])
        )
        cut = sums["cut"].to_numpy().sum()
        if min(cut, prev_cut - cut) < MIN_GAIN * total_weight:
            return labels if cut <= prev_cut else prev_labels
        loads = np.bincount(
            sums["shard"].to_numpy(), sums["size"].to_numpy(), quotas.shards
        )
        requested_moves = sums.drop_null()
        admitted = quotas.admit(
            loads,
            *(requested_moves[name].to_numpy() for name in ("shard", "target", "size")),
        )
        admitted_moves = spark.createDataFrame(
            requested_moves.select(group_keys).filter(admitted)
        ).withColumn("granted", col("target"))
        joined = proposals.join(broadcast(admitted_moves), group_keys, "left")
        prev_labels, prev_cut = labels, cut
        labels = joined.select(
            "unit", "size", "degree", coalesce("granted", "shard").alias("shard")
        )
    return labels
