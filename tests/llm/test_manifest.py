import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from padron.llm.manifest import (
    Manifest,
    TreeLayout,
    audit_documents,
    build_manifest,
    find_missing_documents,
    summarize_proofs,
)
from padron.llm.queries import audit_report, manifest_report
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_rows, uses_python_udf
from tests.support import read_rows

pytestmark = pytest.mark.side_by_side


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc):
    values = (doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(leaves, fan_out):
    """Return the Merkle root and each leaf's inclusion proof as (left siblings, right siblings) per level."""
    proofs, nodes, leaves_per_node = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, pos = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    sibling_groups[group_index][:pos],
                    sibling_groups[group_index][pos + 1 :],
                )
            )
        nodes, leaves_per_node = [
            sha256_hex(*group) for group in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def brute_force_audit(docs, fan_out=2, transform=lambda doc: doc):
    """Return the expected audit summary for the transformed documents, building Merkle trees level by level."""
    groups = defaultdict(list)
    for doc in sorted(
        docs, key=lambda doc: (doc["doc_id"] is None, doc["doc_id"], leaf_of(doc))
    ):
        groups[doc["lang"]].append(doc)
    groups = [
        groups[lang]
        for lang in sorted(
            groups, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    trees = [build_merkle_tree(list(map(leaf_of, group)), fan_out) for group in groups]
    root, group_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    rows = Counter()
    for group, (subroot, leaf_proofs), group_proof in zip(groups, trees, group_proofs):
        for doc, leaf_proof in zip(group, leaf_proofs):
            digest, siblings = leaf_of(transform(doc)), []
            for left, right in leaf_proof + group_proof:
                digest = sha256_hex(*left, digest, *right)
                siblings = siblings + left + right
            rows[
                doc["doc_id"],
                leaf_of(doc),
                subroot,
                root,
                sha256_hex(*siblings),
                digest,
                digest == root,
            ] += 1
    return rows


def doc(doc_id, text, lang, source="a"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def table(spark, docs):
    extra_columns = dict.fromkeys(
        ["tree", "leaf", "name", "rank", "turn", "digest", "proof", "a.b"], lit("mine")
    )
    return (
        spark.createDataFrame(pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA))
        .repartition(3)
        .withColumns(extra_columns)
    )


def collect_audit_summary(docs_df, manifest):
    return Counter(
        map(tuple, summarize_proofs(audit_documents(docs_df, manifest)).collect())
    )


@pytest.mark.parametrize(
    "layout",
    [TreeLayout(), TreeLayout(page_levels=2), TreeLayout(fan_out=3, page_levels=2)],
)
def test_audit_matches_brute_force_across_group_sizes(spark, layout):
    def edit_document(doc):
        return doc | {"text": "edited"} if doc["doc_id"] % 5 == 0 else doc

    sizes = {
        None: 3,
        "": 1,
        "en": 65,
        "de": 64,
        "Z": 2,
        "é": 17,
        "\uffff": 4,
        "😀": 5,
        "fr": 9,
        "es": 10,
        "it": 16,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    docs = [doc(n * 37 % 199 - 20, f"text {n}", lang) for n, lang in enumerate(langs)]
    manifest = build_manifest(table(spark, docs), layout)
    expected = brute_force_audit(docs, layout.fan_out, edit_document)
    assert (
        collect_audit_summary(table(spark, list(map(edit_document, docs))), manifest)
        == expected
    )
    assert all(row[-1] == (row[0] % 5 > 0) for row in expected)


@pytest.mark.parametrize("task_rows", [100_000, 20])
def test_edge_case_and_heavily_duplicated_rows(as_if_huge, task_rows):
    docs = [
        doc(doc_id, text, source, source)
        for doc_id, text, source in make_edge_case_rows()
    ] + [doc(7, "again", "a")] * 150
    docs_df = table(as_if_huge(task_rows), docs)
    assert collect_audit_summary(
        docs_df, build_manifest(docs_df, TreeLayout(page_levels=3))
    ) == brute_force_audit(docs)


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark):
    single_row_df = table(spark, [doc(1, None, None)])
    empty_df = table(spark, [])
    leaf = leaf_of(doc(1, None, None))
    empty_manifest = build_manifest(empty_df)
    assert list(
        collect_audit_summary(single_row_df, build_manifest(single_row_df))
    ) == [(1, leaf, leaf, leaf, sha256_hex(), leaf, True)]
    assert empty_manifest.root is None and not collect_audit_summary(
        empty_df, empty_manifest
    )
    assert list(collect_audit_summary(single_row_df, empty_manifest)) == [
        (1, None, None, None, None, None, False)
    ]


def test_stored_manifest_detects_changed_added_and_missing_rows(spark, tmp_path):
    docs = [
        doc(n, "" if n == 4 else f"text {n}", ["en", "de"][n % 2]) for n in range(40)
    ]
    build_manifest(table(spark, docs), layout := TreeLayout(page_levels=3)).write(
        tmp_path / "manifest"
    )
    manifest = Manifest.read(spark, tmp_path / "manifest")
    modified_df = table(
        spark,
        [
            *docs[6:],
            docs[3] | {"lang": "en"},
            docs[4] | {"text": None},
            doc(99, "new", "en"),
            docs[9],
        ],
    )
    audit = audit_documents(modified_df, manifest)
    assert manifest.layout == layout and not uses_python_udf(audit)
    assert sorted(row.doc_id for row in audit.filter("NOT verified").collect()) == [
        3,
        4,
        9,
        99,
    ]
    assert sorted(
        row.doc_id for row in find_missing_documents(modified_df, manifest).collect()
    ) == [0, 1, 2, 5]


def test_missing_page_fails_verification_only_for_its_subtree(spark):
    docs_df = table(spark, docs := [doc(n, f"text {n}", "en") for n in range(16)])
    manifest = build_manifest(docs_df, TreeLayout(page_levels=2))
    missing_digest, _ = build_merkle_tree(list(map(leaf_of, docs[4:8])), 2)
    corrupt_manifest = Manifest(
        **vars(manifest)
        | {"pages": manifest.pages.filter(col("digest") != missing_digest)}
    )
    actual = sorted(
        audit_documents(docs_df, corrupt_manifest)
        .select("doc_id", "verified")
        .collect()
    )
    assert actual == [(n, n not in range(4, 8)) for n in range(16)]


def test_reports(spark, sample, tmp_path):
    expected = brute_force_audit(read_rows(sample, "documents"))
    assert {row[:4] for row in manifest_report(spark, sample, tmp_path).collect()} == {
        row[:4] for row in expected
    }
    assert (
        Counter(
            map(tuple, audit_report(spark, sample, tmp_path / "manifest").collect())
        )
        == expected
    )
