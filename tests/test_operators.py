"""Tests for the shared operators against brute-force references, on groups far above the per-task row limit."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from padron.operators.graphs import connected_components
from padron.operators.joins import join_lookup, find_hot_keys
from padron.operators.ordered import Blocks, at, rank_values
from padron.operators.runs import find_run_ends, mark_runs
from padron.operators.spelling import explode_one_edit_patterns
from padron.operators.tables import sum_tables
from tests.support import reference_connected_components, is_one_edit_apart

pytestmark = pytest.mark.side_by_side


def table(session, **columns):
    return session.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


@pytest.mark.parametrize("task_rows", [11, 700, 100_000])
def test_run_ends_match_linear_search(as_if_huge, task_rows):
    rng = random.Random(0)
    series_by_source = {
        "random": [rng.choice([*range(30), math.inf]) for _ in range(1500)],
        "falling": range(1500, 0, -1),
        "valley": [abs(n - 800) for n in range(1500)],
        "wandering": accumulate(rng.randint(-3, 3) for _ in range(1500)),
        "lone": [],
    }
    rows = []
    expected_ends = {}
    expected_in_run = set()
    for source, series in series_by_source.items():
        levels = [*map(float, series), math.inf]
        for n, level in enumerate(levels):
            limit = (
                level + rng.randrange(3)
                if level < math.inf and rng.random() < 0.3
                else None
            )
            rows.append((source, n * 2, level, limit))
            if limit is not None:
                end = next(i for i in range(n + 1, len(levels)) if levels[i] >= limit)
                expected_ends[source, n] = end, end * 2
                expected_in_run.update((source, i) for i in range(n + 1, end + 1))

    lines_df = table(
        as_if_huge(task_rows),
        **dict(zip(("source", "row_pos", "level", "limit"), zip(*rows))),
    )
    blocks = Blocks.measure(lines_df)
    numbered_df = lines_df.withColumns(
        {"line_no": expr("row_pos div 2"), "opens": col("limit").isNotNull()}
    )
    neighbours_df = blocks.with_neighbours(numbered_df, ["level"], [1])
    run_ends = find_run_ends(neighbours_df, blocks, "opens").collect()
    assert {
        (row.source, row.line_no): (row.end_line, row.end_pos) for row in run_ends
    } == expected_ends
    marked = mark_runs(neighbours_df, blocks).collect()
    assert (
        len(marked) == len(rows)
        and {(row.source, row.line_no) for row in marked if row.in_run}
        == expected_in_run
    )


def test_line_numbering_lag_lead_and_forward_fill_handle_position_gaps(as_if_huge):
    rng = random.Random(0)
    positions = [
        -(2**63),
        *accumulate(rng.choice([1, 1, 1, 7, 10**12]) for _ in range(9000)),
        2**63 - 1,
    ]
    marks = [pos if n in (5, 8500) else None for n, pos in enumerate(positions)]
    lines_df = table(
        as_if_huge(task_rows=4000),
        source=["a"] * len(positions),
        row_pos=positions,
        mark=marks,
    )
    blocks = Blocks.measure(lines_df)
    neighbours_df = blocks.with_neighbours(
        blocks.carry_forward(blocks.number(lines_df), "mark"), ["row_pos"], (-1, 2)
    )
    actual = sorted(
        neighbours_df.select(
            "line_no", "row_pos", at("row_pos", -1), at("row_pos", 2), "mark"
        ).collect()
    )
    filled_marks = accumulate(marks, lambda last, mark: last if mark is None else mark)
    assert actual == list(
        zip(
            range(len(positions)),
            positions,
            [None, *positions],
            [*positions[2:], None, None],
            filled_marks,
        )
    )


def test_rank_values_counts_and_sums_smaller_values(spark):
    rng = random.Random(0)
    values = [
        rng.choice(
            [5e-324, 0.5, 1.0, 1e300, rng.uniform(1, 1.01), rng.lognormvariate(0, 3)]
        )
        for _ in range(500)
    ]
    for row in rank_values(table(spark, value=values), "value").collect():
        smaller = [value for value in values if value < row.value]
        assert (row.n, row.n_before, row.n_all) == (
            values.count(row.value),
            len(smaller),
            len(values),
        )
        assert row.amount_before == pytest.approx(sum(smaller))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_huge, how):
    session = as_if_huge(task_rows=10)
    keys = ["hot"] * 95 + ["unmatched"] * 30 + [None] * 20 + list("abcde")
    df = table(session, key=keys, row_pos=range(len(keys)))
    lookup_df = table(session, key=["hot", "a", "z"], value=[1, 2, 3])
    assert Counter(join_lookup(df, lookup_df, ["key"], how).collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_only_keys_above_task_row_limit_are_salted(as_if_huge):
    df = table(as_if_huge(task_rows=10), key=["hot"] * 95 + ["cold"] * 10)
    assert find_hot_keys(df, ["key"]).collect() == [("hot", 10)]


def test_strings_share_pattern_iff_one_edit_apart(spark):
    rng = random.Random(0)
    long_text = "".join(rng.choices("abc ", k=5000))
    texts = {"".join(rng.choices("aab😀", k=rng.randrange(11))) for _ in range(600)}
    texts |= {
        long_text,
        long_text[:-1] + "x",
        long_text[:2500] + long_text[2501:],
        "x" + long_text,
        "x" + long_text + "x",
    }
    texts_by_pattern = defaultdict(set)
    for text, pattern in (
        explode_one_edit_patterns(table(spark, text=texts), "text")
        .select("text", F.hex("pattern"))
        .collect()
    ):
        texts_by_pattern[pattern].add(text)
    actual = {
        pair
        for group in texts_by_pattern.values()
        for pair in combinations(sorted(group), 2)
    }
    assert actual == {
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    }


def test_connected_components_handles_long_chains_and_star_graphs(as_if_huge):
    rng = random.Random(0)
    edges = [
        *(("a", n, n + 1) for n in range(900)),
        *(("a", 1000, n) for n in range(1001, 1300)),
        *(("b", rng.randrange(300), rng.randrange(300)) for _ in range(150)),
    ]
    session = as_if_huge(task_rows=400)
    actual = defaultdict(set)
    edges_df = table(session, **dict(zip(("group", "src", "dst"), zip(*edges))))
    for row in connected_components(edges_df, ["group"]).collect():
        actual[row.group, row.component].add((row.group, row.node))
    expected = reference_connected_components(
        ((group, src), (group, dst)) for group, src, dst in edges
    )
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_sum_tables_aligns_by_key_and_column_name(spark):
    left_df = table(spark, key=[1, 2], a=[10, 20])
    right_df = table(spark, key=[2, 3], b=[5, 6], a=[1, None])
    assert sorted(sum_tables(left_df, right_df, keys=["key"]).collect()) == [
        (1, 10, 0),
        (2, 21, 5),
        (3, 0, 6),
    ]
