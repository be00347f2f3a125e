import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from padron.llm.propagation import MIN_GAIN, ShardQuotas, propagate_labels
from padron.llm.queries import shard_report
from padron.llm.sharding import assign_shards, place_large_units, find_shared_line_links
from tests.llm.corpora import (
    collect_and_check,
    documents,
    make_edge_case_rows,
    make_prose,
)
from tests.support import read_rows

pytestmark = pytest.mark.side_by_side


def get_checked_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the total size per shard."""
    slots, loads = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return loads


@pytest.mark.parametrize(
    ("linked", "turns", "cut_share"),
    [(600, 0, (0.6, 1)), (600, 6, (0, 0.1)), (1200, 6, (0, 0.1))],
)
def test_propagation_reduces_edge_cut_and_keeps_shards_balanced(
    spark, linked, turns, cut_share
):
    rng = random.Random(6)
    rows = [(n, make_prose(n, 10)) for n in range(1200)]
    links = [
        (n, neighbour)
        for n in range(linked)
        for neighbour in range(n - n % 5, n)
        if rng.random() < 0.8
    ]
    links_df = spark.createDataFrame(
        [*links, (1, None), (2, 99_999), (3, 3)], "src long, dst long"
    )
    actual = assign_shards(
        documents(spark, rows), links_df, 4, slack=0.05, turns=turns
    ).collect()
    assignments = {row.doc_id: row.shard for row in actual}
    loads = get_checked_shard_sizes(actual)
    assert (
        cut_share[0]
        <= sum(assignments[src] != assignments[dst] for src, dst in links) / len(links)
        <= cut_share[1]
    )
    assert (
        sorted(loads) == [0, 1, 2, 3]
        and max(loads.values()) <= 1.05 * loads.total() / 4
    )


def test_full_shards_swap_units_to_colocate_small_groups(spark):
    rows = [(n, make_prose(n, 5 + n % 30)) for n in range(4000)]
    links = [
        pair
        for start in range(0, 4000, 5)
        for pair in combinations(range(start, start + 5), 2)
    ]
    actual = assign_shards(
        documents(spark, rows), spark.createDataFrame(links, "src long, dst long"), 8
    ).collect()
    assignments = {row.doc_id: row.shard for row in actual}
    loads = get_checked_shard_sizes(actual)
    assert sum(assignments[src] != assignments[dst] for src, dst in links) < 0.05 * len(
        links
    )
    assert all(abs(loads[n] / loads.total() * 8 - 1) <= 0.02 for n in range(8))


def simulate_round(assignments, sizes, links, quotas, round_index):
    """Simulate one round of label propagation serially and return the new shard assignments."""

    def compute_loads(labels):
        return [
            sum(size for unit, size in enumerate(sizes) if labels[unit] == n)
            for n in range(quotas.shards)
        ]

    def compute_deficits(loads):
        return [
            max(math.ceil(quotas.even * (1 - quotas.slack)) - load, 0) for load in loads
        ]

    hashes = [
        xxhash.xxh64_intdigest(unit.to_bytes(8, "little"), 42)
        for unit in range(len(sizes))
    ]
    hashes = [
        xxhash.xxh64_intdigest(round_index.to_bytes(4, "little"), unit_hash)
        for unit_hash in hashes
    ]
    priorities = [
        math.log(((unit_hash >> 32) + 1) / 2**32) / links[unit].total()
        for unit, unit_hash in enumerate(hashes)
    ]
    moves = defaultdict(list)
    for unit, source in enumerate(assignments):
        candidates = {source: (0, priorities[unit], source)}
        for neighbour, weight in links[unit].items():
            votes, priority, _ = candidates.get(
                assignments[neighbour], (0, -math.inf, None)
            )
            candidates[assignments[neighbour]] = (
                votes + weight,
                max(priority, priorities[neighbour]),
                assignments[neighbour],
            )
        (source_votes, source_priority, _), (votes, priority, target) = candidates.pop(
            source
        ), max(candidates.values(), default=(-1, 0, 0))
        if votes >= source_votes and priority > source_priority:
            gain_bucket = math.floor(
                math.log2((votes - source_votes + 0.3) / sizes[unit])
            )
            moves[gain_bucket, hashes[unit] % quotas.tickets, source, target].append(
                unit
            )
    loads_before = compute_loads(assignments)
    while True:
        new_assignments = dict(enumerate(assignments)) | {
            unit: move[3] for move, units in moves.items() for unit in units
        }
        loads_after = compute_loads(new_assignments)
        excess = [
            new - max(old, quotas.most) for old, new in zip(loads_before, loads_after)
        ]
        deficit_deltas = [
            new - old
            for old, new in zip(
                compute_deficits(loads_before), compute_deficits(loads_after)
            )
        ]
        if max(excess) > 0:
            del moves[
                min(move for move in moves if move[3] == excess.index(max(excess)))
            ]
        elif sum(compute_deficits(loads_after)) > max(
            quotas.free, sum(compute_deficits(loads_before))
        ):
            del moves[
                min(
                    move
                    for move in moves
                    if move[2] == deficit_deltas.index(max(deficit_deltas))
                )
            ]
        else:
            return list(new_assignments.values())


def test_propagation_matches_serial_reference(as_if_huge):
    spark = as_if_huge(20)
    rng = random.Random(7)
    links = defaultdict(Counter)
    sizes, assignments = [7 * rng.randint(1, 9) for _ in range(150)], [
        unit % 3 for unit in range(150)
    ]
    for unit in range(1, 150):
        for neighbour in (
            rng.randrange(max(unit - 4, 0), unit),
            unit - 1 if unit % 5 else 0,
        ):
            links[unit][neighbour] = links[neighbour][unit] = rng.randint(1, 3)
    labels = [
        (unit, sizes[unit], links[unit].total(), assignments[unit])
        for unit in range(150)
    ]
    edges = [(unit, *link) for unit in links for link in links[unit].items()]
    result = propagate_labels(
        spark.createDataFrame(labels, "unit long, size long, degree long, shard int"),
        spark.createDataFrame(edges, "src long, dst long, weight long"),
        quotas := ShardQuotas(3, sum(sizes) / 3, 0.03),
        30,
    )
    history = []
    while len(history) < 2 or history[-2][0] - history[-1][0] >= MIN_GAIN * sum(
        edge[2] for edge in edges
    ):
        history.append(
            (
                sum(
                    weight
                    for src, dst, weight in edges
                    if assignments[src] != assignments[dst]
                ),
                -len(history),
                assignments,
            )
        )
        assignments = simulate_round(
            assignments, sizes, links, quotas, len(history) - 1
        )
    assert [row.shard for row in sorted(result.collect())] == min(history)[2] and min(
        history
    )[0] < history[0][0] / 2


def test_quotas_admit_cyclic_moves_and_reject_lowest_priority_first():
    loads = np.full(3, 100.0)
    cyclic_moves = (
        np.array([0, 0, 1, 2]),
        np.array([1, 1, 2, 0]),
        np.array([9, 30, 30, 30]),
    )
    assert ShardQuotas(3, 100, 0.05).admit(loads, *cyclic_moves).tolist() == [
        False,
        True,
        True,
        True,
    ]
    outgoing_moves = np.array([0, 0]), np.array([1, 2]), np.array([5, 5])
    assert ShardQuotas(3, 100, 0.05).admit(loads, *outgoing_moves).tolist() == [
        False,
        True,
    ]
    assert ShardQuotas(3, 100, 0.05, free=5).admit(loads, *outgoing_moves).all()


def test_splits_only_units_that_fit_in_no_shard():
    assert place_large_units(
        {1: 102, 2: 60, 3: 150, 4: 41}, ShardQuotas(4, 100, 0.02)
    ) == {3: [(0, 100), (1, 50)], 1: [(2, 102)], 2: [(3, 60)], 4: [(1, 41)]}


def test_colocates_duplicate_texts_up_to_shard_capacity(spark):
    group_sizes = {"s" * 50: 120, "l" * 50: 300, "m" * 50: 200}
    rows = list(
        enumerate(
            [*Counter(group_sizes).elements(), *(f"{n:050}" for n in range(1780))]
        )
    )
    docs = documents(spark, rows)
    actual = assign_shards(docs, find_shared_line_links(docs), 8).collect()
    assert (
        len({(row.text, row.shard) for row in actual if row.text in group_sizes}) == 3
    )
    assert all(
        abs(load / (300 * 51) - 1) <= 0.02
        for load in get_checked_shard_sizes(actual).values()
    )


def test_slots_follow_order_by_column(spark):
    rows = [(n % 100, make_prose(n % 100, 10), str(n * 37 % 200)) for n in range(200)]
    docs = documents(spark, rows).withColumn("order", col("source").cast("int"))
    actual = collect_and_check(
        assign_shards(docs, find_shared_line_links(docs), 3, order_by="order"), rows
    )
    assert (
        len(get_checked_shard_sizes(actual)) == 3
        and len({(row.doc_id, row.shard) for row in actual}) == 100
    )
    assert sorted(actual, key=lambda row: (row.shard, row.slot)) == sorted(
        actual, key=lambda row: (row.shard, row.order)
    )


def test_shards_stay_balanced_with_large_duplicate_group_and_high_degree_node(
    as_if_huge,
):
    shared_line = make_prose("common", 25)
    rows = [
        (
            n,
            [
                make_prose("copied", 40),
                f"{shared_line}\n{make_prose(n, 15)}",
                make_prose(n, 40),
            ][n % 3],
        )
        for n in range(1500)
    ]
    docs = documents(as_if_huge(50), rows)
    links = find_shared_line_links(docs)
    loads = get_checked_shard_sizes(assign_shards(docs, links, 8).collect())
    assert links.count() == 2 * 499
    assert len(loads) == 8 and max(loads.values()) <= 1.03 * loads.total() / 8


def test_duplicate_rows_exceeding_task_limit_get_consecutive_slots(as_if_huge):
    rows = [(n, make_prose(n, 10)) if n % 3 else (None, None) for n in range(450)] + [
        (1, make_prose(1, 10))
    ]
    docs = documents(as_if_huge(50), rows, "row", "number", "repeats", "slot")
    result = assign_shards(docs, find_shared_line_links(docs), 3, turns=0)
    actual = collect_and_check(result, rows)
    assert (
        result.columns == [*docs.drop("slot").columns, "size", "shard", "slot"]
        and len(get_checked_shard_sizes(actual)) == 3
    )
    placements = sorted((row.shard, row.slot) for row in actual if row.doc_id is None)
    assert placements == [(placements[0][0], placements[0][1] + n) for n in range(150)]


def test_edge_case_rows_are_sharded_deterministically(spark):
    placements_by_run = []
    for rows in (make_edge_case_rows(), make_edge_case_rows()[::-1]):
        docs = documents(spark, rows, "shard", "slot", "size")
        actual = collect_and_check(
            assign_shards(docs, find_shared_line_links(docs), 3), rows
        )
        assert set(get_checked_shard_sizes(actual)) <= {0, 1, 2}
        assert len({(row.text or "", row.shard) for row in actual}) == len(
            {row.text or "" for row in actual}
        )
        placements_by_run.append({(row.shard, row.slot): row.doc_id for row in actual})
    assert placements_by_run[0] == placements_by_run[1]


@pytest.mark.parametrize("rows", [[], [(1, "one")]])
def test_handles_single_shard(spark, rows):
    docs = documents(spark, rows)
    actual = assign_shards(docs, find_shared_line_links(docs), 1).collect()
    assert [(row.shard, row.slot) for row in actual] == [(0, 0)] * len(rows)


def test_shard_report_is_complete_and_balanced(spark, sample):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_rows(sample, "documents")
    }
    rows = shard_report(spark, sample).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts.items()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = get_checked_shard_sizes(rows)
    assert all(abs(loads[shard] / loads.total() * 8 - 1) < 0.06 for shard in range(8))
