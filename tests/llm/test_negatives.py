import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from padron.llm.cover_tree import BASE, CoverTree, TopKSearch, augment_to_unit_sphere
from padron.llm.negatives import Mining, _ForestIndex, mine_hard_negatives
from padron.llm.queries import hard_negative_report
from tests.support import read_rows

pytestmark = pytest.mark.side_by_side


def brute_force_triplets(rows, is_anchor, config=Mining()):
    """Compute the expected triplets for (id, embedding, label) rows by exhaustive scoring with exact Python integers."""
    valid_rows = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            entry = label, [math.floor(config.scale * x) for x in embedding]
            if math.hypot(*entry[1]) < 2**31:
                valid_rows[vec_id] = min(entry, valid_rows.get(vec_id, entry))
    triplets = []
    for anchor in filter(is_anchor, valid_rows):
        anchor_label, anchor_vector = valid_rows[anchor]
        scores = {
            other: sum(x * y for x, y in zip(anchor_vector, vector))
            for other, (_, vector) in valid_rows.items()
        }
        ranked = sorted(
            valid_rows.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [
            other for other in ranked if valid_rows[other][0] == anchor_label
        ][: config.positives]:
            low, high = (
                config.min_pct * scores[positive],
                config.max_pct * scores[positive],
            )
            negatives = [
                n
                for n in ranked
                if valid_rows[n][0] != anchor_label and low <= 100 * scores[n] <= high
            ]
            triplets += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(negatives[: config.negatives], 1)
            ]
    return sorted(triplets)


def collect_mined_triplets(spark, rows, anchor_step, config=Mining()):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)
    df = df.withColumns(
        dict.fromkeys(
            ["vector", "is_anchor", "tree", "score", "rank", "a.b"], lit("mine")
        )
    )
    return sorted(
        map(
            tuple,
            mine_hard_negatives(df, col("vec_id") % anchor_step == 0, config).collect(),
        )
    )


def make_clustered_vectors(rng, n_rows, width):
    """Generate vectors with widely varying norms, clustered around a few centres."""
    centres = rng.normal(size=(12, width))[rng.integers(12, size=n_rows)]
    return (centres + rng.normal(size=(n_rows, width)) / 3) * rng.lognormal(
        size=(n_rows, 1), sigma=0.3
    )


@pytest.mark.parametrize("width", [1, 3, 40])
def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(width):
    vectors = (
        make_clustered_vectors(np.random.default_rng(width), 3000, width) * 100
    ).astype(np.int16)
    vectors[::5] = vectors[0]
    tree = CoverTree.from_bytes(
        CoverTree.build(np.arange(3000), np.zeros(3000, int), vectors).to_bytes()
    )
    points = augment_to_unit_sphere(tree.vectors)
    assert (
        np.allclose(np.linalg.norm(points, axis=1), 1)
        and (tree.vectors == vectors[tree.ids]).all()
    )
    assert tree.sizes[tree.n_children == 0].sum() == len(set(tree.ids)) == 3000
    for node, (start, size, level) in enumerate(
        zip(tree.starts, tree.sizes, tree.levels)
    ):
        max_distance = np.linalg.norm(
            points[start : start + size] - points[start], axis=1
        ).max()
        assert (
            max_distance == pytest.approx(tree.radii[node], abs=1e-6)
            and max_distance <= 2 / BASE**level + 1e-6
        )
        children = tree.first_children[node] + np.arange(tree.n_children[node])
        if len(children):
            centres = points[tree.starts[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert (
                tree.starts[children[0]] == start
                and (tree.levels[children] > level).all()
            )
            assert (distances > 2 / BASE ** tree.levels[children[0]] - 1e-6).all()


def test_search_prunes_nodes_above_and_below_score_range():
    rng = np.random.default_rng(1)
    ids = np.arange(20_000)
    vectors = (make_clustered_vectors(rng, len(ids), 3) * 1000).astype(np.int64)
    scores = vectors @ vectors[0]
    low, high = (np.array([[int(bound)]]) for bound in np.percentile(scores, [40, 60]))
    search = TopKSearch(
        ids[:1], np.array([1]), vectors[:1], low, high, k=10, same_label=False
    )
    (tree := CoverTree.build(ids, np.zeros_like(ids), vectors)).descend(search)
    assert (
        search.best()[3].tolist()
        == sorted(ids[1:][scores[1:] <= high.item()], key=lambda n: (-scores[n], n))[
            :10
        ]
    )
    # Leaves whose score bounds overlap the range from the tenth-best score to the upper limit cannot be pruned.
    centre_scores = scores[tree.ids[tree.starts]]
    margins = (
        tree.radii * np.linalg.norm(vectors[0]) * np.linalg.norm(vectors, axis=1).max()
    )
    must_visit = (
        (tree.n_children == 0)
        & (centre_scores + margins >= search.floors.item())
        & (centre_scores - margins <= high.item())
    )
    assert search.n_verified <= tree.sizes[must_visit].sum() < len(ids) / 3


@pytest.mark.parametrize(
    ("width", "task_rows"), [(2, 100_000), (24, 100_000), (5, 150), (5, 20)]
)
def test_matches_brute_force_with_single_tree_and_multiple_tiles(
    as_if_huge, width, task_rows
):
    rng = np.random.default_rng(width)
    rows = [
        (n - 50, vector, int(rng.integers(4)))
        for n, vector in enumerate(make_clustered_vectors(rng, 1200, width).tolist())
    ]
    expected = brute_force_triplets(rows, lambda n: n % 25 == 0)
    assert (
        collect_mined_triplets(as_if_huge(task_rows), rows, 25) == expected
        and len(expected) > 2000
    )


def test_matches_brute_force_with_skewed_labels(as_if_huge):
    rng = np.random.default_rng(4)
    labels = np.where(rng.random(600) < 1 / 3, 7, rng.integers(-60, 60, 600)).tolist()
    rows = list(zip(range(600), make_clustered_vectors(rng, 600, 4).tolist(), labels))
    expected = brute_force_triplets(rows, lambda n: n % 4 == 0)
    assert (
        collect_mined_triplets(as_if_huge(60), rows, 4) == expected
        and len(expected) > 2000
    )


def test_positive_search_replicates_trees_and_anchors_only_within_labels(as_if_huge):
    vectors = (
        as_if_huge(50)
        .range(500)
        .selectExpr(
            "id AS vec_id",
            "id % 100 AS label",
            "array(id % 7, id % 11) AS vector",
            "true AS is_anchor",
        )
    )
    forest = _ForestIndex.over(vectors)
    anchors = forest.anchors.withColumns(dict.fromkeys(["lows", "highs"], lit([0])))
    n_trees, n_anchors = (df.count() for df in forest.tiled(anchors, same_label=True))
    assert (
        forest.blocks > 10
        and n_trees <= 3 * forest.trees.count()
        and 500 <= n_anchors <= 550
    )


@pytest.mark.parametrize("same_label", [True, False])
def test_queries_skip_single_label_tree_that_cannot_match(same_label):
    vectors = np.random.default_rng(5).integers(-99, 99, (50, 8))
    ids = np.arange(50)
    upper_bounds = np.full((3, 1), 2**62)
    search = TopKSearch(
        ids[:3],
        np.array([0, 1, 1]),
        vectors[:3],
        -upper_bounds,
        upper_bounds,
        50,
        same_label,
    )
    CoverTree.build(ids, np.zeros_like(ids), vectors).descend(search)
    assert set(search.best()[0]) == (
        {0} if same_label else {1, 2}
    ) and search.n_verified == (50 if same_label else 100)


@pytest.mark.parametrize("largest", [1_670, 1_675, 2_400, 38_000_000, 39_000_000])
def test_scores_are_exact_at_dtype_boundaries(largest):
    vectors = np.random.default_rng(largest).integers(largest - 9, largest, (300, 3))
    ids = np.arange(300)
    scores = vectors @ vectors[0]
    low, high = np.sort(scores)[[100, 200]]
    search = TopKSearch(
        ids[:1],
        np.array([1]),
        vectors[:1],
        np.array([[low]]),
        np.array([[high]]),
        300,
        same_label=False,
    )
    CoverTree.build(ids, np.zeros_like(ids), vectors).descend(search)
    expected = sorted((-scores[n], n) for n in ids[1:] if low <= scores[n] <= high)
    assert [(-score, n) for score, n in search.best()[2:].T] == expected


def test_handles_ties_duplicates_and_inclusive_score_bounds(as_if_huge):
    rng = np.random.default_rng(2)
    config = Mining(positives=3, negatives=70, min_pct=50, max_pct=75, scale=1)
    rows = [
        (
            n,
            [1.0, 1.0] if n % 3 else rng.integers(-2, 3, 2).astype(float).tolist(),
            n % 4,
        )
        for n in range(600)
    ]
    expected = brute_force_triplets(rows, lambda n: n % 9 == 0, config)
    assert collect_mined_triplets(as_if_huge(200), rows, 9, config) == expected
    assert {(4, 2), (4, 3), (0, 0)} <= {triplet[4:] for triplet in expected}


def test_handles_edge_case_rows(spark):
    rows = [(n, [math.cos(n), math.sin(n), 0.1], n % 2) for n in range(1, 60)]
    rows += [
        (100, None, 0),
        (101, [1.0, None, 0.0], 0),
        (102, [math.nan, 0.0], 1),
        (103, [-math.inf], 1),
        (104, [1.0, 0.0, 0.0], None),
        (None, [1.0, 0.0, 0.0], 1),
        (105, [], 0),
        (106, [0.0] * 3, 1),
        (107, [0.7], 0),
        (108, [0.5] * 300, 1),
        (109, [1e300, 0.0], 0),
        (110, [0.6, 0.6, 0.0], 9),
        (5, [0.1, 0.9], 0),
        *[rows[0]] * 3,
        (-(2**63), [0.9, 0.1], 0),
        (2**63 - 1, [0.9, 0.1], 1),
        (111, [1.0, 1.0], 7),
        (112, [-1.0, -1.0], 7),
    ]
    expected = brute_force_triplets(rows, lambda _: True)
    assert collect_mined_triplets(spark, rows, 1) == expected
    assert {triplet[0] for triplet in expected} & set(range(100, 113)) == {
        105,
        106,
        107,
        108,
    }


def test_scores_are_exact_beyond_double_precision(spark):
    rng = np.random.default_rng(3)
    rows = [
        (n, vector, n % 3)
        for n, vector in enumerate(rng.uniform(1e6, 4e6, (200, 3)).tolist())
    ]
    expected = brute_force_triplets(rows, lambda n: n % 20 == 0)
    assert (
        collect_mined_triplets(spark, rows, 20) == expected
        and max(triplet[5] for triplet in expected) > 2**60
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], 0), (2, [0.5], 1)], [(0, [1.0], 0), (2, [0.5], 1)], [(0, [], 0)]],
)
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert collect_mined_triplets(spark, rows, 100) == []


def test_hard_negative_report_matches_brute_force(spark, sample):
    expected = brute_force_triplets(
        map(dict.values, read_rows(sample, "embeddings")), lambda n: n % 100 == 0
    )
    assert sorted(map(tuple, hard_negative_report(spark, sample).collect())) == expected
