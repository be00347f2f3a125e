import random
import re
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, inline

from padron.llm.decontamination import decontaminate, find_leaks, unsearchable_items
from padron.llm.passages import MatchRules, PassageIndex
from padron.llm.queries import contamination_report
from tests.llm.corpora import (
    collect_and_check,
    documents,
    make_edge_case_rows,
    make_prose,
)
from tests.support import read_rows

pytestmark = pytest.mark.side_by_side


def plain(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def edit_distance_matrix(passage, text):
    """Return the minimum edit distance from each passage prefix to a substring ending at each text position."""
    matrix = [[0] * (len(text) + 1)]
    for row, char in enumerate(passage, 1):
        prev_costs, costs = matrix[-1], [row]
        for pos, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[pos] + (char != text_char),
                    prev_costs[pos + 1] + 1,
                    costs[-1] + 1,
                )
            )
        matrix.append(costs)
    return matrix


def min_edit_distance(passage, text):
    return min(edit_distance_matrix(passage, text)[-1])


def min_edit_distance_with_changed_word(passage, text, rules):
    """Return the minimum edit distance allowing one whole-word edit, trying every word and text position."""
    prefix_costs = edit_distance_matrix(passage, text)
    suffix_costs = [
        costs[::-1] for costs in edit_distance_matrix(passage[::-1], text[::-1])[::-1]
    ]
    text_word_spans = [
        word.span()
        for word in re.finditer(r"\S+", text)
        if len(word[0]) <= rules.max_word_chars
    ]
    total_costs = list(prefix_costs[-1])
    for start, end in (word.span() for word in re.finditer(r"\S+", passage)):
        total_costs += [
            prefix_costs[end][low - 1] + 1 + suffix_costs[end][high]
            for low, high in text_word_spans
            if low
        ]
        if (
            end - start <= rules.max_word_chars
            and (remaining_chars := len(passage) - (end - start)) >= rules.min_chars
        ):
            word_cost = (
                1 + rules.max_edits(len(passage)) - rules.max_edits(remaining_chars)
            )
            total_costs += [
                prefix_costs[start][low] + word_cost + suffix_costs[end][high]
                for low, high in text_word_spans
            ]
            if end < len(passage):
                total_costs += [
                    prefix + word_cost + suffix
                    for prefix, suffix in zip(
                        prefix_costs[start], suffix_costs[end + 1]
                    )
                ]
    return min(total_costs)


def corrupt_text(text, rng, n_edits):
    """Apply up to ``n_edits`` random character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "c"]) + text[pos + rng.randrange(2) :]
    return text


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_matches(items, texts, rules, expected):
    """Check search results against ``expected``, the edit counts of matching passages per (text, item) pair."""
    for every_passage in (True, False):
        index = PassageIndex(
            pa.array(items), replace(rules, every_passage=every_passage)
        )
        rows, item_indices, matches = index.search(pa.array(texts))
        short_item_matches = {
            (row, item_index): (0, 1)
            for row, text in enumerate(texts)
            for item_index, item in enumerate(items)
            if rules.q <= len(item) < rules.min_chars and f" {item} " in f" {text} "
        }
        assert dict(
            zip(zip(rows, item_indices), zip(matches["edits"], matches["passages"]))
        ) == short_item_matches | {
            pair: (min(edits), len(edits) if every_passage else edits.count(min(edits)))
            for pair, edits in expected.items()
        }


def test_filtered_search_matches_full_alignment():
    rng = random.Random(4)
    rules = MatchRules(passage_chars=24, min_chars=12, max_edit_pct=13, q=4)

    def make_random_text(length_limit):
        return "".join(rng.choices("abc", k=rng.randrange(length_limit)))

    items = [make_random_text(45) for _ in range(10)]
    texts = [
        make_random_text(8)
        + corrupt_text(rng.choice(items) + "abcabcabc"[:6], rng, rng.randrange(6))[:-5]
        for _ in range(120)
    ]
    expected = {}
    for item_index, item in enumerate(items):
        last_start = max(len(item) - 24, 0)
        passages = [
            item[start : start + 24]
            for start in range(last_start + 1)
            if len(item) >= 12
        ]
        for row, text in enumerate(texts):
            edits = [
                n
                for passage in passages
                if (n := min_edit_distance(passage, text)) <= len(passage) * 13 // 100
            ]
            if edits:
                expected[row, item_index] = edits
    assert_matches(items, texts, rules, expected)
    assert set(map(min, expected.values())) == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "rules",
    [
        MatchRules(),
        MatchRules(
            passage_chars=24, min_chars=12, max_edit_pct=13, q=4, max_word_chars=9
        ),
    ],
)
def test_word_and_character_edits_match_full_alignment_at_every_offset(rules):
    rng, size = random.Random(5), rules.passage_chars

    def make_word():
        return "".join(
            rng.choices(
                "abcd", k=rng.choice([1, 2, 3, 4, 5, 7, size // 3, size // 2 + 1])
            )
        )

    for _ in range(12):
        words = [make_word() for _ in range(rng.randint(3, 10))]
        texts = []
        for _ in range(8):
            pos = rng.randrange(len(words))
            edited_words = (
                words[:pos]
                + [make_word()][: rng.randrange(3)]
                + words[pos + rng.randrange(2) :]
            )
            texts.append(
                plain(
                    corrupt_text(
                        " ".join(
                            [make_word(), *edited_words][rng.randrange(3) :] + ["dd"]
                        ),
                        rng,
                        pos % 3,
                    )
                )
            )
        item, expected = " ".join(words), {}
        passages = [
            item[start : start + size] for start in range(max(len(item) - size, 0) + 1)
        ]
        for row, text in enumerate(texts if len(item) >= rules.min_chars else []):
            edits = [
                min_edit_distance_with_changed_word(passage, text, rules)
                for passage in passages
            ]
            if edits := [n for n in edits if n <= rules.max_edits(len(passages[0]))]:
                expected[row, 0] = edits
        assert_matches([item], texts, rules, expected)


def test_finds_verbatim_passage_at_any_offset():
    item = plain(make_prose("item", 60))
    texts = [f"xx{item[start:start + 64]}xx" for start in range(len(item) - 63)]
    rows, _, matches = PassageIndex(pa.array([item]), MatchRules()).search(
        pa.array(texts)
    )
    assert rows.tolist() == list(range(len(texts))) and not matches["edits"].any()


@pytest.mark.parametrize(
    "middle", ["", "x ", "wwxxyyzzwwxxyyzzwwxxyyzz ", "gulomunaperi wwxxyyzz "]
)
def test_finds_short_item_with_word_deleted_replaced_or_inserted(middle):
    head = "bace difo guha jekilo muna peri "
    tail = "sotu vaba cedifo hajeki lomu nape"
    index = PassageIndex(pa.array([f"{head}gulomunaperi {tail}"]), MatchRules())
    rows, _, matches = index.search(
        pa.array([f"yy zz {head}{middle}{tail} zz", head + middle, middle + tail])
    )
    assert list(zip(rows, matches["start"], matches["end"])) == [
        (0, 6, 6 + len(head + middle + tail))
    ]


@pytest.mark.parametrize("block_chars", [400, 1_000_000])
def test_detects_injected_passages_despite_perturbations(as_if_huge, block_chars):
    spark = as_if_huge(10)
    item = make_prose("item", 40)
    other_item = make_prose("other", 40)
    prefix = "😀 " + make_prose(1, 50) + " "
    contaminated = [
        prefix + item + " " + make_prose(2, 50),
        item.upper().replace(" ", "!! "),
        corrupt_text(item, random.Random(1), 5),
        make_prose(3, 30_000) + " " + item[40:150],
        other_item + item,
    ]
    rows = [
        *enumerate(contaminated),
        (None, item),
        (None, item),
        (20, item[:40]),
        (21, item[40:80]),
        *make_edge_case_rows(),
    ]
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, other_item),
            (3, None),
            (4, ""),
            (5, "la la"),
            (6, make_prose(9, 90)),
        ],
    )
    actual = collect_and_check(
        find_leaks(documents(spark, rows, "leaks"), items, block_chars=block_chars),
        rows,
    )
    leaks = {row.text: row.leaks for row in actual if row.leaks}
    assert {
        text: [leak.item_id for leak in entries] for text, entries in leaks.items()
    } == {**{text: [1] for text in (*contaminated, item)}, other_item + item: [None, 1]}
    assert (leaks[contaminated[0]][0].start, leaks[contaminated[0]][0].end) == (
        len(prefix),
        len(prefix) + len(item) - 1,
    )
    collect_and_check(
        decontaminate(documents(spark, rows), items),
        [row for row in rows if row[1] not in leaks],
    )


def test_matches_short_items_on_word_boundaries_and_reports_unsearchable_items(spark):
    question = "Who wrote the novel Moby Dick?"
    items = benchmark(
        spark, [(1, question), (2, "Yes, it is!"), (3, None), (4, "la la la la la")]
    )
    rows = list(
        enumerate(
            [
                f"{make_prose(1, 90)} {question} {make_prose(2, 90)}",
                question.upper(),
                f"x{question} {question}",
                "la " * 40,
                "Who wrote the novel Moby Dickens?",
                "Who wrote the novel Moby Duck?",
                "Yes, it is!",
                "Who wrote the",
                "novel",
            ]
        )
    )
    actual = sorted(
        find_leaks(documents(spark, rows), items)
        .select("doc_id", "leaks.item_id")
        .collect()
    )
    assert [item_ids for _, item_ids in actual] == [
        [1],
        [1],
        [1],
        [4],
        [],
        [],
        [],
        [],
        [],
    ]
    assert sorted(row.item_id for row in unsearchable_items(items).collect()) == [2, 3]


@pytest.mark.parametrize(
    ("block_chars", "filter_bytes"),
    [(300, 2**20), (10**6, 2**20), (2_000, 2**14), (10**6, 1)],
)
def test_single_scan_matches_unchunked_search(spark, block_chars, filter_bytes):
    def make_excerpt():
        return corrupt_text(
            rng.choice(items)[rng.randrange(9) :][: rng.randint(50, 150)],
            rng,
            rng.randrange(5),
        )

    def count_scanned_rows(texts):
        scanned_rows.add(len(texts))
        return texts

    rng = random.Random(6)
    items = [*(make_prose(f"item {n}", 4 + n) for n in range(30)), "tu va " * 30]
    texts = [
        " ".join(
            make_prose(5 * n + k, rng.randrange(60)) + make_excerpt()
            for k in range(n % 5)
        )
        for n in range(300)
    ]
    rows, item_indices, matches = PassageIndex(pa.array(items), MatchRules()).search(
        pa.array(texts)
    )
    scanned_rows = spark.sparkContext.accumulator(0)
    docs = documents(spark, enumerate(texts)).withColumn(
        "text", arrow_udf(count_scanned_rows, "string")("text")
    )
    leaks_df = find_leaks(
        docs,
        benchmark(spark, enumerate(items)),
        MatchRules(),
        block_chars,
        filter_bytes,
    )
    assert scanned_rows.value == len(texts) and set(matches["edits"]) == {0, 1, 2, 3}
    assert sorted(leaks_df.select("doc_id", inline("leaks")).collect()) == list(
        zip(rows, item_indices, *matches.values())
    )


def test_prefix_shared_by_all_items_skips_alignment():
    shared_prefix = make_prose("instruction", 16)
    index = PassageIndex(
        pa.array([f"{shared_prefix} {make_prose(n, 20)}" for n in range(2000)]),
        MatchRules(),
    )
    index._align = None
    _, item_indices, matches = index.search(
        pa.array([f"{make_prose('a', 150)} {shared_prefix} x"])
    )
    assert item_indices.tolist() == list(range(2000)) and not matches["edits"].any()


def test_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, [(1, make_prose(1, 30))])
        ).collect()
        == []
    )
    collect_and_check(
        decontaminate(documents(spark, make_edge_case_rows()), benchmark(spark, [])),
        make_edge_case_rows(),
    )


def test_report(spark, sample):
    items = [plain(item["text"]) for item in read_rows(sample, "benchmark")]
    texts = {
        doc["doc_id"]: plain(doc["text"]) for doc in read_rows(sample, "documents")
    }
    report = {
        row.doc_id: row.contaminated
        for row in contamination_report(spark, sample).collect()
    }
    assert report == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
