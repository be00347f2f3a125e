"""Tests for family, household and kinship inference on census rolls with known results. All people are fictional."""

import random
from collections import Counter

import pytest

from padron.rolls import queries as rolls
from padron.rolls import sql
from padron.rolls.families import Rolls, find_child_spans, label_families
from padron.rolls.kinship import count_household_types, infer_kinship
from tests.awkward import roll
from tests.support import (
    assert_same_rows,
    make_df,
    lines,
    collect_dicts,
    run_sql,
    write_tables,
)

pytestmark = pytest.mark.side_by_side

COLUMNS = "name sex marital_status age children expected"
SEXES = ("Female", "Male")

LABELLED_LINES = lines(
    "norte",
    COLUMNS,
    ("Eva Sosa", "Female", "Married", "50", "2", ""),
    ("Juan Perez", "Male", "Married", "40", None, "Perez"),
    ("Ana Gomez", "Female", "Married", "35", "3", "Perez"),
    ("Luis Perez", "Male", "Single", "10", None, "Perez"),
    ("Rosa Perez", "Female", "Single", "3 meses", None, ""),
    ("Tito Perez", "Male", "Single", "2", None, ""),
    ("Raul Diaz", "Male", "Married", "30", None, "Diaz"),
    ("Ines Luna", "Female", "Married", "25", "0", ""),
    ("Olga Ruiz", "Female", "Widowed", "60", "4", "Ruiz"),
    ("Sara Ruiz", "Female", "Single", "30", "1", "Ruiz"),
    ("Nora Ruiz", "Female", "Single", "19", "1", "Ruiz"),
    ("Beto Ruiz", "Male", "Single", "1", None, "Ruiz"),
    ("Hugo Ruiz", "Male", "Single", "20", None, "Ruiz"),
    ("Ciro Ruiz", "Male", "Single", "30", None, ""),
    ("Jose Maria Perez", "Male", "Married", "45", None, "Perez"),
    ("Lia Vega", "Female", "Married", "40", "2", "Vega"),
    ("Ema Perez", "Female", "Single", "20", "1", "Vega"),
    ("Leo Vega", "Male", "Single", "1", None, "Vega"),
)

KINSHIP_LINES = lines(
    "norte",
    COLUMNS,
    ("Juan Pérez", "Male", "Married", "45", None, "head"),
    ("Ana Gómez de Pérez", "female", "Married ", "40", "5", "spouse"),
    ("Luis PEREZ", "M", "Single", "10 años", None, "child"),
    ("Luis PEREZ", "M", "Single", "10 años", None, "repeated_line"),
    ("Rosa id.", "Female", None, "3 meses", None, "child"),
    ("Pérez, Ema", "Female", "Single", "20", "1", "child"),
    ("Leo Pérez", "Male", "Single", "1", None, "grandchild"),
    ("Tito Gómez", "Male", "Single", "16", None, "stepchild"),
    ("Raul Pérez [ver dorso]", "Male", "Single", "41", None, "sibling"),
    ("Eva Gómez", "Female", "Single", "35", None, "sibling_in_law"),
    ("Olga Ruiz", "Female", "Widowed", "70", "6", "parent"),
    ("Nora Luna", "Female", "Single", "17", None, "servant"),
    ("Ciro Vega", "Male", "Married", "50", None, "lodger"),
    (None, None, None, None, None, "unknown"),
    ("Lia Sosa", None, "Widowed", "30", "2", "head"),
    ("Beto Diaz", "Male", "Single", "8", None, "child"),
    ("Ines Diaz", "Female", "Single", "9 días", None, "child"),
    ("Hugo Paz", "Male", "Widowed", "60", None, "head"),
    ("Sara Paz", "Female", "Single", "25", None, "child"),
)


@pytest.mark.parametrize("task_rows", [2, 3, 100])
def test_family_labels_are_independent_of_block_boundaries(as_if_huge, task_rows):
    labels = label_families(
        Rolls.of(make_df(as_if_huge(task_rows), "roll_lines", LABELLED_LINES[::-1]))
    )
    assert dict(labels.select("row_pos", "family").collect()) == {
        row["row_pos"]: row["expected"] for row in LABELLED_LINES
    }


def test_spans_propagate_across_multiple_block_levels(as_if_huge, tmp_path):
    session = as_if_huge(task_rows=4)
    write_tables(
        tmp_path,
        roll_lines=roll(random.Random(0), "norte", 600, stay=0.997, gaps=False),
    )
    expected = run_sql(tmp_path, sql.CHILD_SPANS_SQL)
    assert max(row["children_found"] for row in expected) > 4 * 6
    assert_same_rows(rolls.roll_child_spans(session, tmp_path), expected)
    assert_same_rows(
        rolls.roll_family_labels(session, tmp_path),
        run_sql(tmp_path, sql.FAMILY_LABELS_SQL),
    )


def test_fully_nested_child_spans_avoid_quadratic_join(spark):
    row_count = 250_000
    descending_ages_df = spark.range(row_count).selectExpr(
        "'norte' AS source",
        "id AS row_pos",
        "'Ana Paz' AS name",
        "'Female' AS sex",
        "'Single' AS marital_status",
        f"string({row_count} - id) AS age",
        "'1' AS children",
    )
    spans = find_child_spans(Rolls.of(descending_ages_df))
    assert spans.selectExpr(
        "count(*)", f"count_if(children_found = {row_count - 1} - row_pos)"
    ).first() == (row_count - 1, row_count - 1)


@pytest.mark.parametrize("task_rows", [3, 100])
def test_kinship_assigns_head_and_relation_to_every_row(as_if_huge, task_rows):
    actual = sorted(
        infer_kinship(
            Rolls.of(make_df(as_if_huge(task_rows), "roll_lines", KINSHIP_LINES))
        ).collect()
    )
    assert [row.relation for row in actual] == [
        row["expected"] for row in KINSHIP_LINES
    ]
    assert [row.head_pos for row in actual] == [0] * 14 + [14] * 3 + [17] * 2
    assert (actual[4].age, actual[14].widowed) == (0.25, True)


def generate_households(rng, household_count):
    """Yield rows for synthetic households of several types, with ground-truth relations. About 5% of ages are null."""

    def make_person(surname, sex, status, age, relation, children=None):
        return (
            f"N {surname}",
            sex,
            status,
            str(age) if rng.random() > 0.05 else None,
            children,
            relation,
        )

    for _ in range(household_count):
        (
            family_surname,
            wife_surname,
            parent_surname,
            servant_surname,
            lodger_surname,
        ) = (f"Apellido{rng.randrange(300)}" for _ in range(5))
        (household_type,) = rng.choices(["couple", "widow", "alone"], [7, 1, 2])
        age, sex = rng.randint(28, 48), rng.choice(SEXES)
        if household_type == "alone":
            yield make_person(
                family_surname,
                sex,
                rng.choice(["Widowed", "Single"]),
                rng.randint(35, 65),
                "head",
            )
            continue
        if household_type == "couple":
            yield make_person(
                family_surname, "Male", "Married", age + rng.randint(0, 8), "head"
            )
        status, relation = (
            ("Married", "spouse") if household_type == "couple" else ("Widowed", "head")
        )
        yield make_person(wife_surname, "Female", status, age, relation, "3")
        for child_age in sorted(
            rng.sample(range(age - 18), rng.randint(household_type == "widow", 5)),
            reverse=True,
        ):
            yield make_person(
                family_surname, rng.choice(SEXES), "Single", child_age, "child"
            )
        optional_members = (
            make_person(family_surname, sex, "Single", age + 2, "sibling"),
            make_person(parent_surname, "Female", "Widowed", age + 30, "parent", "5"),
            make_person(servant_surname, sex, "Single", rng.randint(12, 28), "servant"),
            make_person(
                lodger_surname, "Male", "Single", rng.randint(30, 46), "lodger"
            ),
        )
        yield from (
            member
            for member in optional_members
            if household_type == "couple" and rng.random() < 0.15
        )


def test_kinship_meets_recall_thresholds_and_detects_single_person_households(spark):
    rows = lines("norte", COLUMNS, *generate_households(random.Random(0), 1500))
    kinship_df = infer_kinship(Rolls.of(make_df(spark, "roll_lines", rows)))
    confusion_matrix = Counter(
        (rows[row.row_pos]["expected"], row.relation) for row in kinship_df.collect()
    )
    totals = Counter(row["expected"] for row in rows)
    min_recall = dict(
        head=0.85,
        spouse=0.99,
        child=0.97,
        sibling=0.85,
        parent=0.8,
        servant=0.85,
        lodger=0.8,
    )
    assert not {
        name: recall
        for name in totals
        if (recall := confusion_matrix[name, name] / totals[name]) < min_recall[name]
    }
    assert (
        count_household_types(kinship_df)
        .filter("household_type = 'no_family'")
        .first()
        .households
        >= 200
    )


def test_households_are_classified_by_relations_to_head(spark, tmp_path):
    south_rows = lines(
        "sur",
        COLUMNS,
        ("Leo Sosa", "Male", "Single", "50"),
        *[("Juan Paz", "Male", "Married", "25")] * 2,
    )
    wife = {**KINSHIP_LINES[1], "source": "sur", "row_pos": 9}
    actual = rolls.household_types(
        spark, write_tables(tmp_path, roll_lines=[*KINSHIP_LINES, *south_rows, wife])
    )
    assert sorted(actual.collect()) == [
        ("norte", "extended", 1, 13, 1),
        ("norte", "lone_parent", 2, 5, 0),
        ("sur", "couple", 1, 2, 0),
        ("sur", "no_family", 1, 1, 0),
    ]


def test_sample_keeps_whole_households_and_is_independent_of_partitioning(
    spark, as_if_huge, sample
):
    household_sizes = {
        (row["source"], row["first_pos"]): row["people"]
        for row in run_sql(sample, sql.HOUSEHOLDS_SQL)
    }
    household_counts = Counter(source for source, _ in household_sizes)
    expected_counts = {
        source: -(-count // 20) for source, count in household_counts.items()
    }
    sampled_rows = collect_dicts(rolls.household_sample(spark, sample, seed=7))
    sampled_sizes = Counter((row["source"], row["first_pos"]) for row in sampled_rows)
    assert sampled_sizes.items() <= household_sizes.items()
    assert Counter(source for source, _ in sampled_sizes) == expected_counts
    assert all(
        row["weight"]
        == household_counts[row["source"]] / expected_counts[row["source"]]
        for row in sampled_rows
    )
    assert sum(row["weight"] for row in sampled_rows) == pytest.approx(
        sum(household_sizes.values()), rel=0.15
    )
    assert_same_rows(
        rolls.household_sample(as_if_huge(task_rows=500), sample, seed=7), sampled_rows
    )
    assert {
        (row.source, row.first_pos)
        for row in rolls.household_sample(spark, sample, seed=8).collect()
    } != set(sampled_sizes)
