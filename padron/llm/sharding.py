"""Evenly sized shards that co-locate linked documents, using balanced label propagation.

Identical texts are grouped into one *unit*. The few large units are placed first, and the remaining linked units
are distributed by hash. Linked units then move iteratively towards their neighbours, subject to shard quotas; see
:mod:`padron.llm.propagation`. Small unlinked units are placed last to balance the shards.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    length,
    lit,
    octet_length,
    size,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from padron.folders import Folder, Location
from padron.functions.numbers import total
from padron.llm.corpus import doc_key, temp_column_name, text_or_empty
from padron.llm.propagation import ShardQuotas, propagate_labels
from padron.llm.repeated_rows import DuplicateRows
from padron.llm.totals import add_running_totals
from padron.operators.filters import holds
from padron.operators.graphs import symmetrize_edges
from padron.operators.joins import join_lookup
from padron.operators.tables import union_tables
from padron.session import settle, materialize_with_metrics, stash

# A unit is large if it exceeds this fraction of a shard, so there are at most 100 large units per shard.
_LARGE_UNIT_FRACTION = 0.01


def find_shared_line_links(docs: DataFrame, min_chars: int = 100) -> DataFrame:
    """For each long line, link its document (``src``) to the first document that contains it (``dst``).

    The first document is the one with the lowest id, so near-duplicates and quotations are linked through a
    hub rather than pairwise. Rows with a null id or text get no links, and rows with the same id are not
    linked to each other.
    """
    lines = docs.select("doc_id", explode(split("text", "\n")).alias("line")).filter(
        length("line") >= min_chars
    )
    lines = stash(
        lines.select(col("doc_id").alias("src"), xxhash64("line").alias("line"))
    )
    hubs = (
        lines.groupBy("line")
        .agg(F.min("src").alias("dst"), F.max("src").alias("last"))
        .filter("dst < last")
    )
    return (
        join_lookup(lines, hubs.drop("last"), ["line"], spread_by=["src"])
        .filter("src != dst")
        .select("src", "dst")
    )


def _build_unit_edges(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return symmetric edges between distinct units, with the link count as ``weight``."""
    doc_units = members.groupBy("doc_id").agg(F.min("unit").alias("unit"))
    edges = links.groupBy("src", "dst").agg(count("*").alias("weight"))
    for endpoint in ("src", "dst"):
        edges = join_lookup(
            edges,
            doc_units.withColumnRenamed("doc_id", endpoint),
            [endpoint],
            spread_by=["src", "dst"],
        )
        edges = edges.drop(endpoint).withColumnRenamed("unit", endpoint)
    return symmetrize_edges(edges.filter("src != dst"))


def _assign_balanced_shard(loads: np.ndarray, total_size: int) -> Column:
    """Map each unit's cumulative offset to a shard, water-filling the least loaded shards with ``total_size``."""
    fill_level = np.min(
        (max(total_size, 1) + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    )
    bounds = lit(np.cumsum(np.maximum(fill_level - loads, 0))[:-1].tolist()).cast(
        "array<double>"
    )
    return size(
        F.filter(bounds, lambda bound: bound <= col("size_before") + col("size") / 2)
    )


def place_large_units(
    sizes: dict[int, int], quotas: ShardQuotas
) -> dict[int, list[tuple[int, float]]]:
    """Return each unit's ``(shard, size)`` allocations, placing units largest first on the least loaded shard.

    A unit is split only if it does not fit on that shard. It then fills the shard and overflows into the next.
    """
    loads = np.zeros(quotas.shards)
    allocations = {unit: [] for unit in sizes}
    for unit, remaining in sorted(
        sizes.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        while remaining > 0:
            shard = int(loads.argmin())
            fits = (
                loads[shard] + remaining <= quotas.most or loads[shard] >= quotas.even
            )
            allocations[unit].append(
                (
                    shard,
                    allocated := float(
                        remaining if fits else np.ceil(quotas.even - loads[shard])
                    ),
                )
            )
            loads[shard], remaining = loads[shard] + allocated, remaining - allocated
    return allocations


def _build_units(rows: DataFrame, quotas: ShardQuotas) -> DataFrame:
    """Assign an initial ``shard`` to the rows of large units, making each part of a split unit its own ``unit``."""
    large_units = (
        rows.groupBy("unit")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > _LARGE_UNIT_FRACTION * quotas.even)
    )
    allocations = place_large_units(dict(large_units.collect()), quotas)
    allocations_df = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "unit": pa.array(allocations, pa.int64()),
                "shards": pa.array(
                    [[shard for shard, _ in parts] for parts in allocations.values()],
                    pa.list_(pa.int32()),
                ),
                "cuts": pa.array(
                    [
                        np.cumsum(parts, axis=0)[:-1, 1]
                        for parts in allocations.values()
                    ],
                    pa.list_(pa.float64()),
                ),
            }
        )
    )
    joined = rows.join(broadcast(allocations_df), "unit", "left")
    is_split = holds(size("cuts") > 0)
    unsplit_rows = joined.filter(~is_split).select(
        *rows.columns, get("shards", 0).alias("shard")
    )
    if all(len(parts) == 1 for parts in allocations.values()):
        return unsplit_rows
    part_index = size(
        F.filter("cuts", lambda bound: bound <= col("size_before") + col("size") / 2)
    )
    split_rows = add_running_totals(
        joined.filter(is_split), ["size"], ["key"], ["unit"]
    )
    split_rows = split_rows.withColumns(
        {"unit": xxhash64("unit", part_index), "shard": get("shards", part_index)}
    )
    return stash(unsplit_rows.union(split_rows.select(*unsplit_rows.columns)))


def _place_units(
    members: DataFrame, links: DataFrame, quotas: ShardQuotas, turns: int
) -> DataFrame:
    def collect_shard_loads(labels: DataFrame) -> np.ndarray:
        size_by_shard = dict(labels.groupBy("shard").sum("size").collect())
        return np.array([size_by_shard.get(shard, 0) for shard in range(quotas.shards)])

    edges = settle(_build_unit_edges(members, links))
    units = (
        union_tables(members, edges.selectExpr("src AS unit", "weight"))
        .groupBy("unit")
        .agg(
            F.sum("size").alias("size"),
            total("weight").alias("degree"),
            F.max("shard").alias("shard"),
        )
    )
    kind = (
        when(col("shard").isNotNull(), "large")
        .when(col("degree") > 0, "linked")
        .otherwise("free")
    )
    sizes = {
        name: total(when(col("kind") == name, col("size")))
        for name in ("linked", "free")
    }
    with_offsets = add_running_totals(
        units.withColumn("kind", kind), ["size"], ["unit"], ["kind"]
    )
    units, sizes = materialize_with_metrics(with_offsets, **sizes)

    shard = coalesce(
        "shard",
        _assign_balanced_shard(
            collect_shard_loads(units.filter("kind = 'large'")), sizes["linked"]
        ),
    ).alias("shard")
    initial_labels = units.filter("kind != 'free'").select(
        "unit", "size", "degree", shard
    )
    labels = propagate_labels(
        initial_labels, edges, replace(quotas, free=sizes["free"]), turns
    )
    unlinked_labels = units.filter("kind = 'free'").select(
        "unit",
        _assign_balanced_shard(collect_shard_loads(labels), sizes["free"]).alias(
            "shard"
        ),
    )
    return labels.select("unit", "shard").union(unlinked_labels)


def _assign_slots(
    docs: DataFrame, row_key: Column, assignments: DataFrame, duplicates: DuplicateRows
) -> DataFrame:
    """Join each row to its key's shard and slot, giving duplicate rows consecutive slots."""
    key_col = temp_column_name()
    index_col = temp_column_name()
    assigned = duplicates.annotate(
        duplicates.number(docs.withColumn(key_col, row_key), key_col, index_col),
        assignments,
        col(key_col),
    )
    return assigned.withColumn("slot", col("slot") + col(index_col)).drop(
        key_col, index_col
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.02,
    turns: int = 30,
    order_by: str | None = None,
) -> DataFrame:
    """Add ``size`` (text bytes plus 1), a zero-based ``shard``, and ``slot``, the zero-based position in the shard.

    ``links`` holds document ids in ``src`` and ``dst``. Links are undirected, duplicates add weight, and links to
    null or unknown ids are ignored. Label propagation runs until the edge cut stops decreasing, for at most
    ``turns`` iterations. Shard sizes are balanced to within ``slack``, give or take 1% or one row and its duplicates.

    Identical texts, including null and empty ones, share a shard unless no shard can hold them all. Slots are
    ordered by the ``order_by`` column if given; otherwise identical texts are adjacent. Duplicate rows share a shard
    and get consecutive slots. Ties are broken by digest, so the result is deterministic.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    text, (key, order) = text_or_empty(), (
        (doc_key(order_by), col(order_by)) if order_by else (doc_key(), lit(0))
    )
    rows = docs.select(
        key.alias("key"),
        "doc_id",
        order.alias("order"),
        xxhash64(text).alias("unit"),
        (octet_length(text).cast("long") + 1).alias("size"),
    )
    rows = stash(
        rows.groupBy(*rows.columns[:-1]).agg(
            F.sum("size").alias("size"), count("*").alias("repeats")
        )
    )
    total_size, max_repeats = rows.agg(
        total("size"), zeroifnull(F.max("repeats"))
    ).first()
    quotas = ShardQuotas(num_shards, total_size / num_shards, slack)
    members = _build_units(rows, quotas)

    assigned = join_lookup(
        members.drop("shard"),
        _place_units(members, links, quotas, turns),
        ["unit"],
        spread_by=["key"],
    )
    numbered = add_running_totals(
        assigned, ["repeats"], ["order", "unit", "key"], ["shard"]
    )
    assignments = numbered.selectExpr(
        "key", "size DIV repeats AS size", "shard", "repeats_before AS slot"
    )
    return _assign_slots(docs, key, assignments, DuplicateRows(rows, max_repeats))


def write_shards(assigned: DataFrame, output_dir: Location) -> None:
    """Write Parquet files to a new directory, partitioned into ``shard=<n>`` subdirectories and sorted by slot."""
    folder = Folder.at(assigned.sparkSession, output_dir)
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder.uri)
