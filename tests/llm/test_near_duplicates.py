from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from padron.llm.crowds import group_outlier_candidates
from padron.llm.minhash import Similarity
from padron.llm.near_duplicates import drop_near_duplicates, jaccard_join
from padron.llm.queries import near_duplicate_report
from padron.session import ship_package
from tests.llm.corpora import (
    collect_and_check,
    documents,
    make_edge_case_rows,
    make_prose,
    replace_words,
    split_words,
)
from tests.support import reference_connected_components, read_rows

pytestmark = pytest.mark.side_by_side


def brute_force_clusters(rows):
    """Map each (doc_id, text) pair to its cluster ID and link count by comparing all pairs of rows."""

    def get_shingles(text):
        words = split_words((text or "").lower())
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    def is_similar(left, right):
        min_size, max_size = sorted((len(left), len(right)))
        return 5 * min_size >= 4 * max_size and 9 * len(left & right) >= 4 * (
            min_size + max_size
        )

    shingle_sets = [get_shingles(row[1]) for row in rows]
    links = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if is_similar(*(shingle_sets[n] for n in pair))
    ]
    components = reference_connected_components(links)
    link_counts = np.bincount(np.array(links, int).ravel(), minlength=len(rows))
    member_ids = [
        [
            rows[member][0]
            for member in components.get(n, [n])
            if rows[member][0] is not None
        ]
        for n in range(len(rows))
    ]
    return {
        tuple(row[:2]): (min(member_ids[n], default=None), link_counts[n])
        for n, row in enumerate(rows)
    }


def make_near_duplicate_rows():
    """Build a large near-threshold group, exact duplicates, a transitive chain, and pairs at and just below the threshold."""
    base = make_prose("base", 150)
    chain_text = make_prose("chain", 200)
    words = make_prose("edge", 54, 100).split(" ")
    rows = [(n, replace_words(base, n, n % 4)) for n in range(120)] + [
        (200 + n, make_prose("copied", 30)) for n in range(100)
    ]
    for n in range(25):
        rows.append((400 - n, chain_text := replace_words(chain_text, n, 3)))
    rows += [
        (500, " ".join(words)),
        (501, " ".join(words[:44]).upper()),
        (502, " ".join(words[11:])),
    ]
    return [
        *rows,
        (600, "two words"),
        (601, "Two\n words"),
        (602, "words two"),
        (None, base),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("task_rows", [100_000, 25, 12])
def test_matches_brute_force_with_and_without_tiling(as_if_huge, task_rows):
    rows = make_near_duplicate_rows()
    actual = collect_and_check(
        jaccard_join(documents(as_if_huge(task_rows), rows, "class_id")), rows
    )
    assert {
        (row.doc_id, row.text): (row.class_id, row.n_links) for row in actual
    } == brute_force_clusters(rows)
    assert {row.doc_id: row.class_id for row in actual if row.doc_id in (501, 502)} == {
        501: 500,
        502: 502,
    }


def test_fully_connected_group_needs_no_tiling(as_if_huge):
    rows = [(n, f"{make_prose('form', 100)} page{n // 2}") for n in range(500)]
    actual = collect_and_check(jaccard_join(documents(as_if_huge(50), rows)), rows)
    assert {(row.class_id, row.n_links) for row in actual} == {(0, 499)}


def page(seed, n_body_words):
    return f"{make_prose('template', 160)} {make_prose(seed, n_body_words)}"


def test_templated_pages_match_brute_force(as_if_huge):
    texts = [page(n, 30) for n in range(200)] + [
        page(f"varied {n}", n) for n in range(1, 60)
    ]
    texts += [page(n, 30) + " more" * (1 + n % 3) for n in range(20)] + [
        page(n, n - 15) for n in range(20, 60)
    ]
    rows = list(
        enumerate([*texts, *texts[:3], *(page("long", 39 + n) for n in range(3))])
    )
    actual = collect_and_check(
        jaccard_join(documents(as_if_huge(25), rows, "aloof")), rows
    )
    assert {
        (row.doc_id, row.text): (row.class_id, row.n_links) for row in actual
    } == brute_force_clusters(rows)


def test_templated_pages_are_grouped_only_by_non_template_content(spark):
    texts = [
        *(page(n, 30) for n in range(1000)),
        page(7, 30) + " more",
        page("nearly bare", 5),
    ]
    ship_package(spark)
    outliers, groups = group_outlier_candidates(
        spark.createDataFrame(enumerate(texts), "node long, text string"),
        Similarity(),
        100,
    )
    assert sorted(row.node for row in outliers.collect()) == list(range(1001))
    assert {row.node for row in groups.collect()} == {7, 1000}


def test_texts_close_to_centroid_are_pairwise_linked():
    similarity = Similarity()
    base = make_prose(4, 200)
    texts = [
        replace_words(base, n, n % 4)[: len(base) - n % 50] + " more" * (n % 3)
        for n in range(200)
    ]
    is_close = similarity.close_to(
        pa.array(texts), similarity.usual_shingles(pa.array(texts[:20]))
    )
    core_rows = [(n, texts[n]) for n in np.flatnonzero(is_close)]
    assert 80 < len(core_rows) < 160 and {
        n_links for _, n_links in brute_force_clusters(core_rows).values()
    } == {len(core_rows) - 1}
    assert not similarity.close_to(pa.array(texts), b"").any()


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_prose(1, 200)
    unrelated_text = make_prose(2, 200)
    rows = [
        (7, text),
        (3, replace_words(text, 1, 1)),
        (None, text),
        (5, unrelated_text),
        (5, unrelated_text),
        (5, "other"),
        (None, "nameless"),
    ]
    collect_and_check(
        drop_near_duplicates(documents(spark, rows)), [rows[1], *rows[4:]]
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    similarity = Similarity()
    base = make_prose(3, 300)
    texts = [
        base,
        *(replace_words(base, n, 6) for n in range(100)),
        *(replace_words(base, n, 35) for n in range(100)),
    ]
    signatures = np.array(
        [list(value) for value in similarity.signatures(pa.array(texts)).to_pylist()],
        np.uint8,
    )
    _, candidates = similarity.prune(signatures, np.zeros(200, int), np.arange(1, 201))
    assert candidates.tolist() == list(range(1, 101))
    assert (
        similarity.chance_of_link(10, 32)
        < 1e-6
        < similarity.chance_of_link(20, 32)
        < 0.5
    )


def test_multi_megabyte_texts_are_compared_without_truncation(spark):
    head = make_prose("head", 350_000)
    tail = make_prose("tail", 100_000)
    rows = [
        (1, f"{head} {tail}"),
        (2, f"{head} {replace_words(tail, 1, 2_000)}"),
        (3, f"{head} {make_prose('other', 10_000)}"),
    ]
    result_df = jaccard_join(documents(spark, rows)).select(
        "doc_id", "class_id", "n_links"
    )
    assert sorted(result_df.collect()) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]


def test_no_documents(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_report(spark, sample):
    expected = brute_force_clusters(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(sample, "documents")]
    )
    actual = near_duplicate_report(spark, sample).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, *result) for (doc_id, _), result in expected.items()
    )
