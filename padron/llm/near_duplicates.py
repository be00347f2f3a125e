"""Jaccard similarity self-join of documents on word shingles, with Bayesian candidate pruning.

1. Identical texts are deduplicated into one node with a MinHash signature.
2. Nodes that share an LSH band are candidates. Their signatures are compared incrementally, and a pair is
   pruned once it is too unlikely to reach the threshold. The remaining pairs form connected components.
3. Texts are co-located only within a component, where the remaining pairs are verified exactly.

A large bucket or component is split into blocks, and each pair of blocks is a *tile* processed by one task. Pairs
are never shuffled: the task returns only each node's link count and one edge of a spanning forest.

The tile count is quadratic in group size, so a group with many blocks is first compared against its centroid. The
nodes close to the centroid form its *core*. They are known to be linked to each other, so tiles compare them only
with non-core nodes. Nodes that share no more than a template are *outliers* (the ``aloof`` column), and are likewise
compared only with non-outliers. Outliers are compared with each other through *proxy nodes*, grouped by an exact
prefix filter; see :mod:`padron.llm.crowds`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from padron.functions.numbers import ceil_div, total
from padron.llm.batches import slice_by_budget, concat_ranges, run_start_mask
from padron.llm.corpus import (
    annotate,
    digest,
    doc_key,
    get_shuffle_partitions,
    temp_column_name,
    text_or_empty,
)
from padron.llm.crowds import group_outlier_candidates
from padron.llm.minhash import Similarity, as_matrix
from padron.llm.repeated_rows import DuplicateRows
from padron.operators.graphs import connected_components, union_roots
from padron.operators.joins import join_lookup
from padron.operators.tables import union_tables
from padron.session import (
    settle,
    materialize_with_metrics,
    ship_package,
    stash,
    task_rows,
)

# Target block size in nodes and, once the texts are joined in, in bytes.
_BLOCK_NODES = 512
_BLOCK_BYTES = 4 * 1024 * 1024
_PAIR_BATCH_SIZE = 32_768

# Up to this many blocks, processing every tile of a group is cheaper than finding its core.
_SMALL_GROUP_BLOCKS = 4

_LINKS_SCHEMA = "src long, dst long, links long"


@dataclass(frozen=True)
class _Comparison:
    """Callbacks for comparing nodes on ``column``: compute a centroid, test core membership and process tiles."""

    column: str
    centre: Callable[[pa.Array], bytes]
    in_core: Callable[[pa.Array, bytes], np.ndarray]
    in_tiles: Callable[[pa.RecordBatch], pa.RecordBatch]


def _find_tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    return run_start_mask(*(rows[name].to_numpy() for name in ("group", "low", "high")))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), block_count_col)


def _map_tiles(
    members: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply ``func`` to complete tiles. Each ``node`` of a ``group`` is flagged ``core``, ``aloof`` or neither.

    A group's ``core_blocks`` and ``aloof_blocks`` are numbered after its regular ``blocks``. No tile pairs two
    core blocks or two outlier blocks.
    """

    def process_complete_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = np.flatnonzero(_find_tile_starts(rows)).max(initial=0)
            pending = [rows[last_tile_start:]]
            if last_tile_start:
                yield func(rows[:last_tile_start])
        yield from map(func, pending)

    def block_range(start: Column, stop: Column) -> Column:
        return when(start < stop, sequence(start, stop - 1)).otherwise(array())

    is_core = col("core")
    is_outlier = col("aloof")
    core_start = col("blocks")
    outlier_start = core_start + col("core_blocks")
    block = when(is_core, core_start + _assign_block("core_blocks")).when(
        is_outlier, outlier_start + _assign_block("aloof_blocks")
    )
    partner_blocks = concat(
        block_range(lit(0), when(is_core, core_start).otherwise(outlier_start)),
        block_range(
            outlier_start,
            outlier_start + when(is_outlier, 0).otherwise(col("aloof_blocks")),
        ),
    )
    exploded = members.select(
        "*",
        block.otherwise(_assign_block("blocks")).alias("block"),
        explode(partner_blocks).alias("other"),
    )
    tiled = exploded.select(
        "*",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    )
    tiled = tiled.drop(
        "blocks", "core", "core_blocks", "aloof", "aloof_blocks", "other"
    )
    # Tiles are expensive relative to their size, so set the partition count to stop Spark from coalescing them.
    partitioned = tiled.repartition(
        get_shuffle_partitions(members.sparkSession), "group", "low", "high"
    )
    return partitioned.sortWithinPartitions(
        "group", "low", "high", "block", "node"
    ).mapInArrow(process_complete_tiles, _LINKS_SCHEMA)


def _count_blocks(size: Column, nodes_per_block: int) -> Column:
    """Return the number of blocks a group needs for its nodes with a non-null ``size``."""
    needed = greatest(
        ceil_div(count(size), nodes_per_block), ceil_div(total(size), _BLOCK_BYTES)
    )
    return least(needed, count(size))


def _find_cores(
    members: DataFrame, comparison: _Comparison, nodes_per_block: int
) -> DataFrame:
    """Flag each group's ``core``, add ``hub`` (the minimum core node) and ``core_copies``, and recount the blocks.

    The centroid is computed from the group's first block. The choice of centroid affects cost, but not the links.
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = comparison.centre(block[comparison.column].combine_chunks())
        return pa.table(
            {"group": block["group"][:1], "centre": pa.array([centroid], pa.binary())}
        )

    def is_in_core(values: pa.Array, centroids: pa.Array) -> pa.Array:
        encoded = centroids.dictionary_encode()
        core_mask = np.zeros(len(values), bool)
        codes = encoded.indices.fill_null(-1).to_numpy()
        for code, centroid in enumerate(encoded.dictionary.to_pylist()):
            rows = np.flatnonzero(codes == code)
            core_mask[rows] = comparison.in_core(values.take(rows), centroid)
        return pa.array(core_mask)

    first_blocks = members.filter(
        ~col("aloof") & (_assign_block("blocks") == 0)
    ).groupBy("group")
    centroids = first_blocks.applyInArrow(compute_centroid, "group long, centre binary")
    with_centroids = join_lookup(
        members.drop("blocks"), centroids, ["group"], "left", spread_by=["node"]
    )
    is_near_centroid = arrow_udf(is_in_core, "boolean")(
        comparison.column, when(~col("aloof"), col("centre"))
    )
    flagged = stash(with_centroids.withColumn("core", is_near_centroid).drop("centre"))
    is_core = col("core")
    size = octet_length(comparison.column)
    groups = flagged.groupBy("group").agg(
        _count_blocks(when(~is_core & ~col("aloof"), size), nodes_per_block).alias(
            "blocks"
        ),
        _count_blocks(when(is_core, size), nodes_per_block).alias("core_blocks"),
        F.min(when(is_core, col("node"))).alias("hub"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
    )
    return join_lookup(flagged, groups, ["group"], spread_by=["node"])


def _link_groups(
    members: DataFrame, max_blocks: int, comparison: _Comparison, nodes_per_block: int
) -> DataFrame:
    """Return ``src``-``dst`` edges spanning the links in each group, with partial ``links`` counts for ``src``."""
    no_core_columns = {"core": lit(False), "core_blocks": lit(0)}
    if max_blocks <= _SMALL_GROUP_BLOCKS:
        return _map_tiles(members.withColumns(no_core_columns), comparison.in_tiles)
    members = stash(members)
    is_large = col("blocks") > _SMALL_GROUP_BLOCKS
    flagged = _find_cores(members.filter(is_large), comparison, nodes_per_block)
    hub_edges = flagged.filter("core AND core_copies > copies").selectExpr(
        "node", "hub", "core_copies - copies"
    )
    tile_members = (
        members.filter(~is_large)
        .withColumns(no_core_columns)
        .unionByName(flagged.drop("hub", "core_copies"))
    )
    return _map_tiles(tile_members, comparison.in_tiles).union(hub_edges)


def _find_partner_ranges(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of the rows each row is compared with.

    These are the subsequent rows in a diagonal (single-block) tile, and the rows of the next block otherwise.
    """

    def find_run_ends(start_mask: np.ndarray) -> np.ndarray:
        return np.append(np.flatnonzero(start_mask), len(start_mask))[
            np.cumsum(start_mask)
        ]

    tile_starts = _find_tile_starts(rows)
    is_diagonal = rows["low"].to_numpy() == rows["high"].to_numpy()
    starts = np.where(
        is_diagonal,
        np.arange(1, len(rows) + 1),
        find_run_ends(tile_starts | run_start_mask(rows["block"].to_numpy())),
    )
    return starts, find_run_ends(tile_starts) - starts


def _expand_pairs(
    starts: np.ndarray, counts: np.ndarray, row_slice: slice
) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(
        np.arange(row_slice.start, row_slice.stop), counts[row_slice]
    ), concat_ranges(starts[row_slice], counts[row_slice])


def _find_candidate_edges(
    rows: pa.RecordBatch, similarity: Similarity
) -> pa.RecordBatch:
    """Return a spanning forest of the pairs that survive pruning, skipping pairs that are already connected."""
    nodes, codes = np.unique(rows["node"].to_numpy(), return_inverse=True)
    signatures, (starts, counts) = as_matrix(rows["signature"]), _find_partner_ranges(
        rows
    )
    roots = np.arange(len(nodes))
    for row_slice in slice_by_budget(counts, _PAIR_BATCH_SIZE):
        left, right = _expand_pairs(starts, counts, row_slice)
        disconnected = roots[codes[left]] != roots[codes[right]]
        left, right = similarity.prune(
            signatures, left[disconnected], right[disconnected]
        )
        roots = union_roots(roots, codes[left], codes[right])
    edges = pa.record_batch(
        {"src": nodes, "dst": nodes[roots], "links": np.zeros_like(nodes)}
    )
    return edges.filter(nodes != nodes[roots])


def _verify_links(rows: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    """Verify each tile's pairs, returning each linked node's spanning-forest root and count of linked documents."""
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    signatures, (partner_starts, counts) = as_matrix(
        rows["signature"]
    ), _find_partner_ranges(rows)
    roots = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    for start, stop in pairwise([*np.flatnonzero(_find_tile_starts(rows)), len(rows)]):
        left, right = similarity.prune(
            signatures, *_expand_pairs(partner_starts, counts, slice(start, stop))
        )
        if len(left):
            left, right = similarity.verify(
                rows["text"][start:stop], left - start, right - start
            )
            roots[start:stop] = start + union_roots(
                np.arange(stop - start), left, right
            )
            np.add.at(link_counts, start + left, copies[start + right])
            np.add.at(link_counts, start + right, copies[start + left])
    return pa.record_batch(
        {"src": nodes, "dst": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _find_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges with its connected component as ``group``."""
    distinct_edges = (
        edges.filter("src != dst")
        .select(lit(0).alias("graph"), "src", "dst")
        .distinct()
    )
    return connected_components(distinct_edges, ["graph"]).select(
        "node", col("component").alias("group")
    )


def _original_node_id(node_col: str) -> Column:
    """Return the original node id. A proxy node's id is the bitwise complement of the original."""
    return greatest(node_col, bitwise_not(node_col))


def _join_node_attributes(
    members: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    attributes = nodes.select(col("node").alias("own"), *columns)
    return (
        members.withColumn("own", _original_node_id("node"))
        .join(attributes, "own")
        .drop("own")
    )


def _join_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    texts = annotate(docs.select("doc_id", "text"), members, "inner", sparse=True)
    return texts.drop("doc_id").dropDuplicates(["node"])


def _compute_group_blocks(
    members: DataFrame, nodes_per_block: int
) -> tuple[DataFrame, int]:
    """Return the block counts per ``group``, and the maximum ``blocks`` across groups."""
    groups = members.groupBy("group").agg(
        _count_blocks(when(~col("aloof"), col("size")), nodes_per_block).alias(
            "blocks"
        ),
        _count_blocks(when(col("aloof"), col("size")), nodes_per_block).alias(
            "aloof_blocks"
        ),
    )
    groups, metrics = materialize_with_metrics(groups, blocks=F.max("blocks"))
    return groups, metrics["blocks"] or 0


def _compute_bucket_blocks(
    members: DataFrame, nodes_per_block: int
) -> tuple[DataFrame, int]:
    """Return the block counts of each bucket that has a pair to compare, and the maximum ``blocks`` across them."""
    counts = members.groupBy("group").agg(
        count("*").alias("nodes"), count_if("aloof").alias("aloof")
    )
    buckets = counts.filter("nodes > greatest(aloof, 1)").select(
        "group",
        ceil_div(col("nodes") - col("aloof"), nodes_per_block).alias("blocks"),
        ceil_div(col("aloof"), nodes_per_block).alias("aloof_blocks"),
    )
    buckets, metrics = materialize_with_metrics(buckets, blocks=F.max("blocks"))
    return buckets, metrics["blocks"] or 0


def _explode_lsh_bands(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    width = similarity.band_values
    bands = [
        xxhash64(lit(n), substring("signature", n * width + 1, width))
        for n in range(similarity.bands)
    ]
    return nodes.select("node", "aloof", explode(array(*bands)).alias("group"))


def _links(docs: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the verified links for the whole corpus, in the format returned by :func:`_verify_links`."""
    nodes_per_block = min(_BLOCK_NODES, task_rows(docs.sparkSession))
    nodes = nodes.withColumn("aloof", lit(False))
    buckets, max_blocks = _compute_bucket_blocks(
        banded := _explode_lsh_bands(nodes, similarity), nodes_per_block
    )
    if max_blocks > _SMALL_GROUP_BLOCKS:
        large_bucket_nodes = join_lookup(
            banded,
            buckets.filter(col("blocks") > _SMALL_GROUP_BLOCKS),
            ["group"],
            "semi",
            spread_by=["node"],
        )
        large_bucket_texts = _join_texts(
            _join_node_attributes(
                large_bucket_nodes.select("node").distinct(), nodes, "key"
            ),
            docs,
        )
        outliers, proxies = group_outlier_candidates(
            large_bucket_texts, similarity, nodes_per_block
        )
        nodes = join_lookup(
            nodes.drop("aloof"),
            outliers.withColumn("aloof", lit(True)),
            ["node"],
            "left",
            ["key"],
        )
        nodes = nodes.fillna(False, ["aloof"])
        banded = _explode_lsh_bands(nodes, similarity).unionByName(
            settle(proxies.withColumn("node", bitwise_not("node")))
        )
        buckets, max_blocks = _compute_bucket_blocks(banded, nodes_per_block)

    candidates = _join_node_attributes(
        join_lookup(banded, buckets, ["group"], spread_by=["node"]),
        nodes,
        "signature",
        "copies",
    )
    pruning = _Comparison(
        "signature",
        similarity.usual_signature,
        similarity.agree_with,
        partial(_find_candidate_edges, similarity=similarity),
    )
    candidate_edges = _link_groups(candidates, max_blocks, pruning, nodes_per_block)

    members = _join_node_attributes(
        _find_components(candidate_edges),
        nodes,
        "key",
        "signature",
        "copies",
        "size",
        "aloof",
    )
    members = settle(members.withColumn("aloof", col("aloof") & (col("node") >= 0)))
    groups, max_blocks = _compute_group_blocks(members, nodes_per_block)
    texts = _join_texts(
        join_lookup(members, groups, ["group"], spread_by=["node"]).drop("size"), docs
    )
    verification = _Comparison(
        "text",
        similarity.usual_shingles,
        similarity.close_to,
        partial(_verify_links, similarity=similarity),
    )
    links = _link_groups(texts, max_blocks, verification, nodes_per_block)
    return settle(
        links.withColumns(
            {endpoint: _original_node_id(endpoint) for endpoint in ("src", "dst")}
        )
    )


def _cluster_documents(docs: DataFrame, similarity: Similarity) -> DuplicateRows:
    """Cluster the documents, returning ``class_id``, ``n_links`` and ``is_first`` for each document ``key``."""
    ship_package(docs.sparkSession)
    text = text_or_empty()
    sketches = stash(
        docs.select(
            struct(
                col("doc_id").isNull().alias("unnamed"),
                "doc_id",
                doc_key().alias("key"),
            ).alias("doc"),
            digest(text).alias("digest"),
            octet_length(text).alias("size"),
            arrow_udf(lambda texts: similarity.signatures(texts), "binary")(
                "text"
            ).alias("signature"),
        )
    )
    nodes = sketches.groupBy("digest", "size", "signature").agg(
        F.min("doc").alias("doc"), count("*").alias("copies")
    )
    nodes = stash(
        nodes.select("*", "doc.key", monotonically_increasing_id().alias("node"))
    )

    links = _links(docs, nodes, similarity)
    link_counts = links.groupBy(col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = settle(
        _find_components(links)
        .join(link_counts, "node")
        .join(nodes.drop("signature"), "node")
    )
    linked = join_lookup(
        linked,
        linked.groupBy("group").agg(F.min("doc").alias("first")),
        ["group"],
        spread_by=["node"],
    )
    clusters = (
        union_tables(linked, nodes.filter("copies > 1"))
        .groupBy("digest")
        .agg(
            F.min(coalesce("first", "doc")).alias("first"),
            (total("links") + F.max("copies") - 1).alias("n_links"),
        )
    )
    representative = coalesce("first", "doc")
    distinct_docs = sketches.groupBy("doc", "digest").agg(count("*").alias("repeats"))
    clustered = join_lookup(
        distinct_docs, clusters, ["digest"], "left", spread_by=["doc"]
    ).select(
        "doc.key",
        representative["doc_id"].alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        (representative["key"] == col("doc.key")).alias("is_first"),
        "repeats",
    )
    clustered, metrics = materialize_with_metrics(clustered, most=F.max("repeats"))
    return DuplicateRows(clustered, metrics["most"] or 0)


def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Add ``n_links`` (count of other similar rows), ``class_id`` (cluster) and ``is_first`` (cluster representative).

    A cluster is a connected component of linked documents, identified by its minimum ``doc_id``, or null if all
    its ids are null. The similarity threshold is inclusive. Identical texts, including duplicate rows, are always
    linked, as are all texts without words, null or not. Ties on id are broken by digest. Long texts are MinHashed
    in chunks. Exact verification loads two 4 MB blocks, or two longer texts, and uses about 10 times that in memory.
    """
    clustered = _cluster_documents(docs, similarity)
    return clustered.annotate(docs, clustered.counts.drop("repeats"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per :func:`jaccard_join` cluster: its representative document."""
    key_col = temp_column_name()
    clustered = _cluster_documents(docs, similarity)
    representatives = clustered.counts.filter("is_first").select(
        col("key").alias(key_col)
    )
    return (
        clustered.once(docs.withColumn(key_col, doc_key()), key_col)
        .join(representatives, key_col, "semi")
        .drop(key_col)
    )
