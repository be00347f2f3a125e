"""Tests for model accuracy on held-out rows and on synthetic data with known ground truth."""

import math
import random
from collections import Counter
from statistics import mean, median, mode

import numpy as np
import pytest

from padron.farms import queries as farms
from padron.farms.sql import COUNTED_FARMS_SQL, NORMALIZED_FARMS_SQL
from padron.linkage.queries import census_record_linkage
from padron.population.models import has_unique_fit
from padron.population.queries import minor_literacy_model
from padron.population.sql import TYPED_PERSONS_SQL
from padron.rolls.queries import roll_sex_imputation
from padron.sources.tables import CROPS
from tests.support import lines, read_rows, run_sql, write_tables

pytestmark = pytest.mark.side_by_side

HAS_CROP = f"greatest({', '.join(CROPS)}) > 0"


def filter_by_role(rows, role):
    return [row for row in rows if row.role == role]


def keys(rows):
    return sorted((row["source"], row["row_pos"]) for row in rows)


def test_tenure_imputation_is_accurate_and_calibrated(spark, sample):
    rows = farms.farm_tenure_imputation(spark, sample).collect()
    test_rows = filter_by_role(rows, "test")
    majority_class = mode(row.tenure for row in filter_by_role(rows, "train"))
    accuracy = mean(row.predicted == row.tenure for row in test_rows)
    assert (
        len(test_rows) >= 500
        and accuracy >= mean(row.tenure == majority_class for row in test_rows) + 0.3
    )
    assert mean(row.probability for row in test_rows) == pytest.approx(
        accuracy, abs=0.05
    )


def test_area_imputation_outperforms_median_baseline(spark, sample):
    rows = farms.farm_area_imputation(spark, sample).collect()
    test_rows = filter_by_role(rows, "test")
    median_area = median(row.area for row in filter_by_role(rows, "train"))
    error = mean(abs(math.log(row.predicted_area / row.area)) for row in test_rows)
    assert len(test_rows) >= 500 and error <= 0.4 * mean(
        abs(math.log(median_area / row.area)) for row in test_rows
    )
    assert mean(
        math.log(row.predicted_area) for row in filter_by_role(rows, "unknown")
    ) == pytest.approx(math.log(median_area), abs=0.3)


def test_five_farm_types_explain_most_crop_share_variance(spark, sample):
    rows = farms.farm_typology(spark, sample).collect()
    shares = np.array([row[2:7] for row in rows])
    types = np.array([row.farm_type for row in rows])
    inertia = sum(
        shares[types == n].var(axis=0).sum() * (types == n).sum() for n in range(1, 6)
    )
    assert set(types) == {1, 2, 3, 4, 5} and shares.sum(axis=1) == pytest.approx(1)
    assert inertia <= 0.25 * shares.var(axis=0).sum() * len(rows)
    assert len({row[2:] for row in rows}) == len({row[2:7] for row in rows})


def test_sex_imputation_from_name_is_accurate(spark, sample):
    test_rows = filter_by_role(roll_sex_imputation(spark, sample).collect(), "test")
    assert (
        len(test_rows) >= 500
        and mean(row.predicted == row.sex for row in test_rows) >= 0.98
    )


@pytest.mark.parametrize(
    ("job", "table", "cell", "swaps", "prediction"),
    [
        (
            farms.farm_tenure_imputation,
            "farm_returns",
            "tenure",
            {"P": "M", "propietario": "M", "a": "P"},
            "probability",
        ),
        (
            farms.farm_area_imputation,
            "farm_returns",
            "area",
            {"10": "77777", "100": "3", "250": "1"},
            "predicted_area",
        ),
        (roll_sex_imputation, "roll_lines", "sex", {"Female": "Male"}, "predicted"),
    ],
    ids=["tenure", "area", "sex"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward, tmp_path, job, table, cell, swaps, prediction
):
    original = read_rows(awkward, table)
    altered = [
        (
            row | {cell: swaps.get(row[cell], row[cell])}
            if row["row_pos"] % 5 == 0
            else row
        )
        for row in original
    ]
    assert altered != original
    before, after = (
        {row[:2]: row[prediction] for row in job(spark, folder).collect()}
        for folder in (awkward, write_tables(tmp_path, **{table: altered}))
    )
    assert before == pytest.approx(after)
    assert all(
        value in ("Male", "Female") or 0 < value < math.inf for value in before.values()
    )
    eligible = {
        "tenure": run_sql(
            awkward,
            f"FROM ({NORMALIZED_FARMS_SQL}) WHERE holder IS NOT NULL AND area >= 0",
        ),
        "area": run_sql(
            awkward,
            f"FROM ({NORMALIZED_FARMS_SQL}) WHERE holder IS NOT NULL AND {HAS_CROP}",
        ),
        "sex": [row for row in original if (row.get("name") or "").split()],
    }
    assert sorted(before) == keys(eligible[cell])


def test_typology_covers_all_edge_case_farms_with_crops(spark, awkward):
    rows = farms.farm_typology(spark, awkward).collect()
    assert keys(rows) == keys(
        run_sql(awkward, f"FROM ({COUNTED_FARMS_SQL}) WHERE {HAS_CROP}")
    )
    assert all(1 <= row.farm_type <= 5 for row in rows)


def test_models_handle_single_training_example(spark, tmp_path):
    returns = lines(
        "norte",
        "holder tenure area wheat",
        ("Ana", "A", "10", "5"),
        ("Eva", "P", "20", "5"),
    )
    write_tables(tmp_path, farm_returns=returns)
    assert [
        row.predicted for row in farms.farm_tenure_imputation(spark, tmp_path).collect()
    ] == ["P", "P"]
    assert [
        row.predicted_area
        for row in farms.farm_area_imputation(spark, tmp_path).collect()
    ] == pytest.approx([20, 20])
    assert [
        row.farm_type for row in farms.farm_typology(spark, tmp_path).collect()
    ] == [1, 1]


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "awkward"])
def test_literacy_model_matches_maximum_likelihood_fit(
    spark, data_root, awkward, tables
):
    folder = awkward if tables == "awkward" else data_root / tables
    children = run_sql(
        folder,
        f"""
        SELECT literate = 'si' AS y, 1 AS intercept, years AS age, in_school = 'si' AS in_school, sex = 'Mujer' AS girl,
            setting IS NOT DISTINCT FROM 'Rural' AS rural
        FROM ({TYPED_PERSONS_SQL}) p
        WHERE years >= 6 AND years < 14 AND literate IN ('si', 'no') AND p.in_school IN ('si', 'no')
        AND sex IN ('Mujer', 'Varón')""",
    )
    outcome, design = np.hsplit(
        np.array([list(child.values()) for child in children], dtype=float), [1]
    )
    coefficients = np.zeros((5, 1))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        coefficients += np.linalg.solve(
            design.T @ (design * probs * (1 - probs)), design.T @ (outcome - probs)
        )
    rows = minor_literacy_model(spark, folder).collect()
    assert {row.term: row.coefficient for row in rows} == pytest.approx(
        dict(zip(list(children[0])[1:], coefficients.ravel())), abs=1e-9
    )
    assert all(
        row.children == len(children)
        and row.odds_ratio == pytest.approx(math.exp(row.coefficient))
        for row in rows
    )


@pytest.mark.parametrize(
    ("ages", "outcomes", "expected"),
    [
        ((6, 7, 8, 9), (0, 1, 0, 1), True),
        ((6, 7, 8, 9), (0, 0, 1, 1), False),
        ((6, 7, 7, 9), (0, 0, 1, 1), False),
        ((6, 7, 8, 9), (1, 1, 1, 1), False),
        ((7, 7, 7, 7), (0, 1, 0, 1), False),
    ],
    ids=[
        "overlapping",
        "separated",
        "separated but for a tie",
        "one outcome",
        "collinear",
    ],
)
def test_unique_fit_requires_overlapping_outcomes_and_full_rank(
    ages, outcomes, expected
):
    assert (
        has_unique_fit(np.array([(1.0, age) for age in ages]), np.array(outcomes))
        == expected
    )


def test_literacy_model_returns_null_coefficients_when_all_students_are_literate(
    spark, tiny, tmp_path
):
    persons = [
        row | {"literate": "si"} if row["in_school"] == "si" else row
        for row in read_rows(tiny, "persons")
    ]
    rows = minor_literacy_model(
        spark, write_tables(tmp_path, persons=persons)
    ).collect()
    assert len(rows) == 5 and all(
        row.coefficient is None and row.odds_ratio is None and row.children > 0
        for row in rows
    )


def test_record_linkage_finds_known_matches_with_calibrated_probabilities(
    spark, tmp_path
):
    # Synthetic population: some people own land in 1914 under a misspelled name, an initial or in another district.
    rng = random.Random(0)

    def generate_names(count):
        return [
            "".join(
                rng.choice("bcdfglmnprstvz") + rng.choice("aeiou") for _ in range(4)
            ).title()
            for _ in range(count)
        ]

    given_names = generate_names(40)
    surnames = generate_names(250)
    districts = generate_names(8)

    def generate_person():
        district, (first_name,) = rng.choice(districts), rng.choices(
            given_names, range(40, 0, -1)
        )
        return district, first_name, rng.choices(surnames, range(300, 50, -1))[0]

    people = [generate_person() for _ in range(4000)]
    owners = {generate_person(): (None, "newcomer") for _ in range(700)}
    for pos in rng.sample(range(len(people)), 1000):
        district, first_name, last_name = people[pos]
        kind = rng.choices(["same", "misspelt", "initial", "moved"], [7, 1, 1, 1])[0]
        district = (
            rng.choice([other for other in districts if other != district])
            if kind == "moved"
            else district
        )
        first_name = f"{first_name[0]}." if kind == "initial" else first_name
        last_name = last_name[:2] + last_name[3:] if kind == "misspelt" else last_name
        owners[district, first_name, last_name] = pos, kind

    write_tables(
        tmp_path,
        roll_lines=[
            {"source": d, "row_pos": n, "name": f"{g} {s}", "sex": "Male", "age": "30"}
            for n, (d, g, s) in enumerate(people)
        ],
        farm_returns=[
            {"source": d, "row_pos": n, "holder": f"{g} {s} y Hnos."}
            for n, (d, g, s) in enumerate(people[:2000])
        ],
        parcels=[
            {
                "source": "f",
                "row_pos": n,
                "district": d,
                "first_name": g,
                "last_name": s,
            }
            for n, (d, g, s) in enumerate(owners)
        ],
    )
    links = census_record_linkage(spark, tmp_path).collect()

    def get_label(link):
        return owners[link.district, link.first_name, link.last_name]

    for origin in ("roll", "farm"):
        origin_links = [link for link in links if link.origin == origin]
        assert len(
            {(link.district, link.first_name, link.last_name) for link in origin_links}
        ) == len(origin_links)
        for group in (
            [link for link in origin_links if link.probability >= 0.5],
            [link for link in origin_links if link.probability < 0.5],
        ):
            precision = mean(get_label(link)[0] == link.row_pos for link in group)
            assert mean(link.probability for link in group) == pytest.approx(
                precision, abs=0.07
            )
    matched = Counter(
        get_label(link)[1]
        for link in links
        if link.origin == "roll" and get_label(link)[0] == link.row_pos
    )
    totals = Counter(kind for _, kind in owners.values())
    min_recall = {"same": 0.9, "misspelt": 0.8, "initial": 0.8, "moved": 0.6}
    assert all(
        matched[kind] >= recall * totals[kind] for kind, recall in min_recall.items()
    ), (matched, totals)
    assert all(0 < link.probability < 1 for link in links)
    assert all(
        link.probability <= 0.5
        for link in links
        if link.namesakes > 1 and link.agreement == "exact"
    )
