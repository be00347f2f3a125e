"""Merkle manifests: a root digest for a whole dataset and an inclusion proof for each row.

Each group of rows has its own tree, and the groups' subroots are the leaves of a top-level tree. All internal nodes
live in one content-addressed store, as records mapping a digest to its children. A proof request traverses from
the root to a leaf. Each digit of the leaf's rank selects a child, whose siblings form that level's proof step.
Steps are collected top-down and reversed at the end.

Records are stored in multi-level *pages* keyed by the page's root digest, so one join advances a request through
a whole *tier* of levels, and four tiers cover billions of rows. Requests for the same page are batched, so the
root is not a hot key, and full proofs are only assembled after the last shuffle. Everything runs in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    reverse,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from padron.folders import Folder, Location
from padron.functions.numbers import int_div
from padron.llm.repeated_rows import DuplicateRows
from padron.llm.totals import add_running_totals
from padron.operators.filters import holds
from padron.operators.tables import create_global_group, union_tables
from padron.session import settle, stash
from padron.sources.tables import escape_glob_path

# Identical pages are stored once per range of this many pages, so heavily duplicated rows do not create a hot key.
_PAGES_PER_RANGE = 16

_PAGE_KEY = ["digest", "height", "stretch"]
_PATH_TYPE = "array<struct<before array<string>, after array<string>>>"
_RECORDS_TYPE = "array<struct<digest string, children array<string>>>"
_TABLES = ("entries", "groups", "pages")
_SUMMARY_FILE = "manifest.json"


def sha256_concat(*parts: Column) -> Column:
    """Return the lowercase hex SHA-256 of the concatenated strings or string arrays."""
    return sha2(concat_ws("", *parts), 256)


@dataclass(frozen=True)
class TreeLayout:
    """Merkle tree settings: the ``fields`` hashed into each leaf, the ``group_by`` column and the ``fan_out``.

    ``page_levels`` is the page height. It affects the storage layout but not the digests.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fan_out: int = 2
    page_levels: int = 9

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.page_levels < 1 or self.page_leaves > 4096:
            raise ValueError(
                "A node needs at least 2 children, and a page from 1 level to 4,096 leaves"
            )

    @property
    def page_leaves(self) -> int:
        return self.fan_out**self.page_levels

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as ``-`` if null and ``<byte length>:<text>`` otherwise."""
        values = (col(name).cast("string") for name in self.fields)
        return sha256_concat(
            *(
                coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
                for text in values
            )
        )

    def tiers(self, n_leaves: int) -> int:
        """Return the number of pages on a leaf-to-root path in a tree with ``n_leaves`` leaves."""
        return next(
            n_tiers for n_tiers in range(1, 65) if self.page_leaves**n_tiers >= n_leaves
        )

    def height(self, n_leaves: Column, tier: int) -> Column:
        """Return the page height in a tier: full below the root page, possibly less at it, and zero above it."""
        subtree_sizes = (
            self.fan_out ** (tier * self.page_levels + level)
            for level in range(self.page_levels)
        )
        return sum(
            (n_leaves > size).cast("int") for size in subtree_sizes if size < 2**63
        )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so it is evaluated once, however often ``func`` references it."""
    return transform(array(value), func)[0]


def _fold_page(nodes: Column, height: Column, fan_out: int) -> Column:
    """Hash nodes up ``height`` levels, returning the remaining ``top`` nodes and the ``records`` in top-down order."""

    def build_parent_level(page: Column, _: Column) -> Column:
        def prepend_level(records: Column) -> Column:
            return struct(
                records["digest"].alias("top"),
                concat(records, page["records"]).alias("records"),
            )

        starts = sequence(lit(1), F.size(page["top"]), lit(fan_out))
        child_groups = transform(
            starts, lambda start: F.slice(page["top"], start, fan_out)
        )
        level = transform(
            child_groups,
            lambda children: struct(
                sha256_concat(children).alias("digest"), children.alias("children")
            ),
        )
        return _bind_once(level, prepend_level)

    initial = struct(nodes, array()).cast(
        f"struct<top array<string>, records {_RECORDS_TYPE}>"
    )
    return aggregate(array_repeat(lit(0), height), initial, build_parent_level)


def _build_merkle_trees(
    leaves: DataFrame, max_leaves: int, layout: TreeLayout
) -> tuple[DataFrame, DataFrame]:
    """Build tree roots and pages from each leaf's ``tree``, ``rank``, ``digest`` and ``n_leaves``."""
    nodes, pages = leaves, []
    sorted_digests = sort_array(collect_list(struct("rank", "digest")))["digest"].alias(
        "nodes"
    )
    for tier in range(layout.tiers(max_leaves)):
        by_page = nodes.groupBy(
            "tree", "n_leaves", int_div(col("rank"), layout.page_leaves).alias("rank")
        )
        by_page = _locate(by_page.agg(sorted_digests), tier, layout)
        hashed_pages = by_page.select(
            "*", inline(array(_fold_page(col("nodes"), col("height"), layout.fan_out)))
        )
        nodes = stash(
            hashed_pages.withColumn("digest", col("top")[0]).drop("nodes", "top")
        )
        pages.append(
            nodes.filter("height > 0").select(
                lit(tier).alias("tier"), *_PAGE_KEY, "records"
            )
        )
    return nodes.select("tree", "n_leaves", "digest"), union_tables(*pages)


def _locate(page_roots: DataFrame, tier: int, layout: TreeLayout) -> DataFrame:
    """Add ``height`` and ``stretch`` to a tier's page roots. Together with ``digest`` they form the page key."""
    height = layout.height(col("n_leaves"), tier)
    range_id = int_div(col("rank"), _PAGES_PER_RANGE)
    return page_roots.withColumns({"height": height, "stretch": range_id})


def _traverse_page(request: Column, layout: TreeLayout) -> Column:
    """Traverse a page by the rank's low-order digits. Return the request, ``digest`` reached and proof ``steps``."""

    def descend(acc: Column, subtree_size: Column) -> Column:
        def select_child(children: Column) -> Column:
            before = F.slice(children, 1, child_index)
            after = F.slice(children, child_index + 2, layout.fan_out)
            steps = array_append(
                acc["steps"], struct(before.alias("before"), after.alias("after"))
            )
            return struct(
                get(children, child_index).alias("digest"), steps.alias("steps")
            )

        child_index = (int_div(request["rank"], subtree_size) % layout.fan_out).cast(
            "int"
        )
        return _bind_once(
            get("children", array_position("digests", acc["digest"]).cast("int") - 1),
            select_child,
        )

    subtree_sizes = lit([layout.fan_out**level for level in range(layout.page_levels)])
    initial = struct("digest", array()).cast(
        f"struct<digest string, steps {_PATH_TYPE}>"
    )
    result = aggregate(
        reverse(F.slice(subtree_sizes, 1, col("height"))), initial, descend
    )
    return struct(request.alias("request"), result.alias("found"))


def _lookup_proof_paths(
    roots: DataFrame,
    requests: DataFrame,
    max_leaves: int,
    pages: DataFrame,
    layout: TreeLayout,
) -> DataFrame:
    """Add the leaf ``digest`` and root-to-leaf ``path`` to each request for a ``rank`` in a ``tree``.

    ``roots`` has each tree's ``n_leaves`` and its root's ``rank`` (0), ``digest`` and ``path``. Other columns of both
    inputs are passed through. Requests must be unique per leaf, which bounds the number of requests per page.
    """
    passthrough_cols = roots.drop("rank", "digest", "path").columns
    frontier = roots
    for tier in reversed(range(layout.tiers(max_leaves))):
        ancestor_rank = int_div(col("rank"), layout.page_leaves**tier).alias("rank")
        tier_requests = (
            requests.select("tree", ancestor_rank).distinct() if tier else requests
        )
        request_list = collect_list(struct(*tier_requests.drop("tree").columns)).alias(
            "requests"
        )
        by_page = tier_requests.groupBy(
            "tree", int_div(col("rank"), layout.page_leaves).alias("rank")
        ).agg(request_list)
        tier_pages = pages.filter(col("tier") == tier).dropDuplicates(_PAGE_KEY)
        tier_pages = tier_pages.selectExpr(
            *_PAGE_KEY, "records.digest AS digests", "records.children"
        )
        joined = _locate(frontier.join(by_page, ["tree", "rank"]), tier, layout).join(
            tier_pages, _PAGE_KEY, "left"
        )
        traversed = joined.select(
            *passthrough_cols,
            "path",
            inline(
                transform("requests", lambda request: _traverse_page(request, layout))
            ),
        )
        frontier = traversed.select(
            *passthrough_cols,
            "request.*",
            "found.digest",
            concat("path", "found.steps").alias("path"),
        )
    return frontier


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root by hashing a leaf with the ``before`` and ``after`` siblings at each proof step."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha256_concat(step["before"], node, step["after"]),
    )


def _build_leaves(docs: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return each row's ``tree``, ``leaf`` digest and ``name`` (its ID and occurrence index within that ID)."""
    # Wrapping a value in an array or struct makes equality null-safe, and nulls still sort first.
    tree = array(col(layout.group_by).cast("string")).alias("tree")
    leaves = stash(
        docs.select(col("doc_id").cast("long"), tree, layout.leaf().alias("leaf"))
    )
    counts = leaves.groupBy("doc_id").agg(count("*").alias("repeats"))
    numbered = DuplicateRows(
        counts, counts.agg(F.max("repeats")).first()[0] or 0
    ).number(leaves, "doc_id", "turn")
    return numbered.select(
        struct("doc_id", col("turn").cast("long").alias("turn")).alias("name"),
        "tree",
        "leaf",
    )


@dataclass(frozen=True, eq=False)
class Manifest:
    """A dataset's Merkle ``root`` and the tables needed to generate an inclusion proof for any row.

    ``entries`` maps each row's ``name`` to its ``tree`` and ``rank``, ``groups`` holds the ``rank`` of each tree's
    subroot, and ``pages`` stores the internal nodes. Only the root needs to be trusted.
    """

    layout: TreeLayout
    root: str | None
    n_groups: int
    largest_group: int
    entries: DataFrame
    groups: DataFrame
    pages: DataFrame

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add ``leaf``, ``subroot`` and the leaf-to-root ``proof`` to a subset of ``entries``."""
        root = settle(
            create_global_group(requests.sparkSession).withColumns(
                {
                    "tree": lit(0),
                    "rank": lit(0),
                    "n_leaves": lit(self.n_groups),
                    "digest": lit(self.root).cast("string"),
                    "path": array().cast(_PATH_TYPE),
                }
            )
        )
        groups = self.groups.selectExpr(
            "0 AS tree", "rank", "struct(tree, n_leaves) AS group"
        )
        subroots = _lookup_proof_paths(
            root, groups, self.n_groups, self.pages.filter("over_groups"), self.layout
        )
        subroots = subroots.selectExpr(
            "group.*", "0 AS rank", "digest AS subroot", "digest", "path"
        )
        paths = _lookup_proof_paths(
            subroots,
            requests,
            self.largest_group,
            self.pages.filter("NOT over_groups"),
            self.layout,
        )
        return paths.selectExpr(
            *requests.columns, "digest AS leaf", "subroot", "reverse(path) AS proof"
        )

    def write(self, output_dir: Location) -> None:
        """Write the manifest to a new directory. The summary file is written last and acts as the commit marker."""
        folder = Folder.at(self.entries.sparkSession, output_dir)
        for name in _TABLES:
            getattr(self, name).write.parquet((folder / name).uri)
        summary = {
            name: value for name, value in vars(self).items() if name not in _TABLES
        }
        folder.publish(_SUMMARY_FILE, json.dumps(summary, default=asdict).encode())

    @classmethod
    def read(cls, spark: SparkSession, input_dir: Location) -> Manifest:
        folder = Folder.at(spark, input_dir)
        summary = json.loads(folder.read(_SUMMARY_FILE))
        layout = TreeLayout(
            **summary["layout"] | {"fields": tuple(summary["layout"]["fields"])}
        )
        tables = {
            name: spark.read.parquet(escape_glob_path(folder / name))
            for name in _TABLES
        }
        return cls(**summary | {"layout": layout}, **tables)


def build_manifest(docs: DataFrame, layout: TreeLayout = TreeLayout()) -> Manifest:
    """Build a manifest by hashing every row, every group and the whole table. Columns not in the layout are ignored.

    Within a group, leaves are sorted by ``doc_id``, nulls last, with ties broken by digest. Each duplicate row gets
    its own leaf. Each set of siblings is hashed, even a trailing singleton, until one node remains, so a group's
    only leaf is also its subroot. Groups are sorted by their UTF-8 bytes, nulls first. Null and empty fields hash
    differently, and texts are never truncated. An empty table has no root.
    """
    leaves = _build_leaves(docs, layout).withColumns(
        {"unnamed": col("name.doc_id").isNull(), "n": lit(1)}
    )
    ranked = add_running_totals(
        leaves, ["n"], ["unnamed", "name.doc_id", "leaf", "name.turn"], ["tree"]
    )
    entries = stash(
        ranked.selectExpr(
            "name", "tree", "n_before AS rank", "n_all AS n_leaves", "leaf AS digest"
        )
    )
    n_groups, max_leaves = entries.agg(
        count_if(col("rank") == 0), zeroifnull(F.max("n_leaves"))
    ).first()
    subroots, group_pages = _build_merkle_trees(entries, max_leaves, layout)

    ranked = add_running_totals(subroots.withColumn("n", lit(1)), ["n"], ["tree"])
    groups = stash(ranked.selectExpr("tree", "n_before AS rank", "n_leaves", "digest"))
    roots, top_pages = _build_merkle_trees(
        groups.withColumns({"tree": lit(0), "n_leaves": lit(n_groups)}),
        n_groups,
        layout,
    )
    pages = union_tables(
        *(
            df.withColumn("over_groups", lit(df is top_pages))
            for df in (group_pages, top_pages)
        )
    )
    root = roots.first()["digest"] if n_groups else None
    return Manifest(
        layout,
        root,
        n_groups,
        max_leaves,
        entries.select("name", "tree", "rank"),
        groups,
        pages,
    )


def audit_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Mark each row as ``verified`` if its current fields and its proof reproduce the manifest's root.

    Also returns ``doc_id``, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``, and the recomputed
    ``folded_root``. The input may be any subset of the dataset. Rows missing from the manifest have no proof and
    fail verification. Rows with duplicate or null IDs are matched to entries in order of a hash of their leaves.
    If one of them is modified or missing, the others may also fail, but a modified row never passes.
    """
    current_leaves = _build_leaves(docs, manifest.layout).select(
        "name", col("leaf").alias("present")
    )
    requests = stash(current_leaves.join(manifest.entries, "name", "left"))
    with_proofs = union_tables(
        manifest.prove(requests.filter("rank IS NOT NULL")),
        requests.filter("rank IS NULL"),
    )
    with_roots = with_proofs.select(
        "name.doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        "proof",
        compute_root_from_proof(col("present"), col("proof")).alias("folded_root"),
    )
    return with_roots.withColumn("verified", holds(col("folded_root") == col("root")))


def summarize_proofs(audit_results: DataFrame) -> DataFrame:
    """Replace ``proof`` with ``proof_sha256``, a digest of all its siblings in leaf-to-root order."""
    siblings = flatten(
        transform("proof", lambda step: concat(step["before"], step["after"]))
    )
    digest = when(col("proof").isNotNull(), sha256_concat(siblings))
    return audit_results.withColumn("proof", digest).withColumnRenamed(
        "proof", "proof_sha256"
    )


def find_missing_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the ``doc_id`` of each manifest entry that has no matching row in ``docs``."""
    return manifest.entries.select("name.doc_id").exceptAll(
        docs.select(col("doc_id").cast("long"))
    )
