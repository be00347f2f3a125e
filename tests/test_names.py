"""Tests for the spelling and surname jobs against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from padron.land import queries as land
from padron.land import sql
from padron.land.owners import estimate_distinct_owners
from padron.population.queries import profession_spelling_map
from padron.rolls import queries as rolls
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    normalize_text,
    is_one_edit_apart,
    read_rows,
    run_sql,
)

pytestmark = pytest.mark.side_by_side
parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "awkward"])


@pytest.fixture(scope="module")
def cases(spark, sample, as_if_huge, awkward):
    """Map each dataset name to (session, folder). The edge-case dataset uses the large-table code paths."""
    return {"sample": (spark, sample), "awkward": (as_if_huge(task_rows=30), awkward)}


def folded_surname(line):
    return normalize_text(((line["name"] or "").split() or [""])[-1])


@parametrize_datasets
def test_owner_spellings_cluster_transitively_by_edit_distance(cases, tables):
    session, folder = cases[tables]
    ares_by_source = defaultdict(dict)
    for row in run_sql(folder, sql.NAME_TOTALS_SQL):
        ares_by_source[row["source"]][row["name"]] = row["hundredths"]
    expected = []
    for source, ares_by_name in ares_by_source.items():
        clusters = reference_connected_components(
            pair for pair in combinations(ares_by_name, 2) if is_one_edit_apart(*pair)
        )
        for name, ares in ares_by_name.items():
            cluster = clusters.get(name, {name})
            expected.append(
                {
                    "source": source,
                    "name": name,
                    "hectares": ares / 100,
                    "cluster_name": min(cluster),
                    "spellings": len(cluster),
                    "cluster_hectares": sum(map(ares_by_name.get, cluster)) / 100,
                }
            )
    assert any(row["spellings"] > 2 for row in expected)
    assert_same_rows(land.owner_spelling_clusters(session, folder), expected)


@parametrize_datasets
def test_professions_map_to_dominant_spelling_within_one_edit(cases, tables):
    session, folder = cases[tables]
    counts = Counter(
        filter(
            None,
            (
                normalize_text(row["profession"] or "")
                for row in read_rows(folder, "persons")
            ),
        )
    )
    spelling_map, totals = {}, Counter()
    for spelling, count in counts.items():
        candidates = [
            other
            for other in counts
            if counts[other] >= 10 * count and is_one_edit_apart(spelling, other)
        ]
        spelling_map[spelling] = min(
            candidates, key=lambda other: (-counts[other], other), default=spelling
        )
        totals[spelling_map[spelling]] += count
    expected = [
        {
            "spelling": spelling,
            "people": counts[spelling],
            "standard": standard,
            "standard_people": totals[standard],
        }
        for spelling, standard in spelling_map.items()
    ]
    assert_same_rows(profession_spelling_map(session, folder), expected)


@parametrize_datasets
def test_frequent_surnames_are_counted_exactly(cases, tables):
    session, folder = cases[tables]
    counts = Counter(filter(None, map(folded_surname, read_rows(folder, "roll_lines"))))
    total = counts.total()
    expected = [
        {"surname": name, "people_estimate": n, "total": total}
        for name, n in counts.items()
        if n * 500 >= total
    ]
    assert_same_rows(rolls.frequent_surnames(session, folder), expected)


@parametrize_datasets
def test_marriage_network_rank_matches_reference_pagerank(cases, tables):
    session, folder = cases[tables]
    sorted_lines = sorted(
        read_rows(folder, "roll_lines"),
        key=lambda line: (line["source"], line["row_pos"]),
    )
    couples = [
        (folded_surname(man), folded_surname(woman))
        for man, woman in pairwise(sorted_lines)
        if man["source"] == woman["source"]
        and (man["sex"], woman["sex"]) == ("Male", "Female")
        and man["marital_status"] == woman["marital_status"] == "Married"
    ]
    edges = [
        edge
        for pair in couples
        if all(pair) and pair[0] != pair[1]
        for edge in (pair, pair[::-1])
    ]
    degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(20):
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += scores[src] / degree[src]
        scores = {
            name: 0.15 / len(degree) + 0.85 * contributions[name] for name in degree
        }
    expected = [
        {"surname": name, "couples": degree[name], "score": score}
        for name, score in scores.items()
    ]
    assert_same_rows(rolls.marriage_network_rank(session, folder), expected)


@parametrize_datasets
def test_distinct_owner_estimate_is_exact_at_low_cardinality(cases, tables):
    session, folder = cases[tables]
    exact_count_sql = f"""
        SELECT source, count(*) AS parcels, count(DISTINCT owner) AS owners_estimate
        FROM ({sql.VALID_PARCELS_SQL}) WHERE owner <> '- -' GROUP BY ROLLUP (source)"""
    assert_same_rows(
        land.distinct_owners_estimate(session, folder), run_sql(folder, exact_count_sql)
    )


def test_distinct_owner_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    parcels_df = spark.range(300_000).selectExpr(
        "if(id < 200000, 'a', 'b') AS source", "string(id % 250000) AS owner"
    )
    estimates, estimates_with_duplicates = (
        dict(estimate_distinct_owners(df).select("source", "owners_estimate").collect())
        for df in (parcels_df, parcels_df.union(parcels_df).repartition(3))
    )
    assert (
        estimates
        == estimates_with_duplicates
        == pytest.approx({"a": 200_000, "b": 100_000, None: 250_000}, rel=0.03)
    )
