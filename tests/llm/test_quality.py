import random
import re
from collections import Counter

import pytest

from padron.llm.corpus import read_corpus
from padron.llm.quality import (
    BOILERPLATE_PHRASES,
    NAVIGATION_LABELS,
    QualityRules,
    assess_quality,
    clean_documents,
)
from padron.llm.queries import quality_report
from tests.llm.corpora import (
    collect_and_check,
    documents,
    make_edge_case_rows,
    make_prose,
    uses_python_udf,
    split_words,
)

pytestmark = pytest.mark.side_by_side


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "😀", " ", " ", " ", "\n", "\r", "\x0b", "\xa0", "|"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(400)))) for n in range(200)
    ] + make_edge_case_rows()
    for row in collect_and_check(
        assess_quality(documents(spark, rows, "kept", "n_words")), rows
    ):
        expected = measures(row.text)
        assert {name: row[name] for name in expected} == expected
        assert not (row.kept and row.base_failed)


def reference_clean_text(text):
    """Check each line in order and return the text without the lines that violate a quality rule."""
    valid_lines, seen_lines = [], set()
    for line in text.split("\n"):
        n_menu_items = len(re.split(r" [|»›>·•/] ", line))
        n_repeated_punctuation = sum(map(len, re.findall("[!?]{2,}", line)))
        violations = (
            n_menu_items >= 3
            and len(split_words(line)) - (n_menu_items - 1) <= 4 * n_menu_items,
            len(line) <= 200
            and re.sub(r"(?a)\A\W+|\W+\Z", "", line).lower() in NAVIGATION_LABELS,
            not any(
                word.rstrip("\"'”’»)]").endswith(tuple(".!?…:"))
                for word in split_words(line)
            ),
            100 * (sum(map(line.count, "#*$%&<>{}^~")) + n_repeated_punctuation)
            > 15 * len(line),
            line in seen_lines
            or len(line) <= 200
            and any(phrase in line.lower() for phrase in BOILERPLATE_PHRASES),
        )
        valid_lines += [] if split_words(line) and any(violations) else [line]
        seen_lines.add(line)
    return "\n".join(valid_lines)


def test_assessment_matches_brute_force_including_multi_megabyte_text(spark):
    def make_line():
        return rng.choice(["", " ", " | "]).join(
            rng.choices([make_prose(rng.random(), 8), *fragments], k=rng.randrange(4))
        )

    rng = random.Random(2)
    fragments = [
        make_prose(1, 12),
        make_prose(2, 9)[:-1],
        "Home",
        "READ MORE.",
        "Terms of use.",
        "!?",
        "$$$",
        "«so?»",
        " ",
    ]
    rows = [
        (n, "\n".join(make_line() for _ in range(rng.randrange(25))))
        for n in range(300)
    ] + [(300, make_prose(3, 500_000))]
    actual = collect_and_check(assess_quality(documents(spark, rows)), rows)
    for row in actual:
        expected = measures(row.text) | {"clean_text": reference_clean_text(row.text)}
        expected["kept"] = not expected["base_failed"] and 2 * len(
            expected["clean_text"]
        ) >= len(row.text)
        assert {name: row[name] for name in expected} == expected
    assert {(row.base_failed, row.kept) for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_each_rule_removes_only_matching_lines(spark):
    first = make_prose(1, 60, 100)
    second = make_prose(2, 60, 100) + " Call +1 555 0100"
    lines = [
        ("Home | News | About us | Shop.", "navigation"),
        (first, None),
        ("", None),
        ("Read more...", "navigation"),
        ("a heading without an end", "punctuation"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ("one### two$$$ three.", "punctuation"),
        ("This site uses cookies.", "boilerplate"),
        ("", None),
        (second, None),
        ("«Really?»", None),
        ("«Really?»", "boilerplate"),
        ("It costs $5, or 10% more!", None),
    ]
    row = assess_quality(
        documents(spark, [(1, "\n".join(line for line, _ in lines))])
    ).first()
    assert [tuple(entry) for entry in row.removed_lines] == [
        (n, rule) for n, (_, rule) in enumerate(lines) if rule
    ]
    assert row.clean_text == "\n".join(line for line, rule in lines if not rule)
    assert row.kept


def test_rejects_document_when_removed_text_exceeds_threshold(spark):
    valid_text = make_prose(3, 60)
    rows = [
        (0, valid_text),
        (1, f"{valid_text}\n{'x' * (len(valid_text) - 1)}"),
        (2, f"{valid_text}\n{'x' * len(valid_text)}"),
        (3, make_prose(4, 49)),
    ]
    docs = documents(spark, [*rows, (4, None)], "kept", "clean_text")
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    assert sorted(
        (row.doc_id, row.text, row.n_chars, row.kept) for row in cleaned_df.collect()
    ) == [
        (0, valid_text, len(valid_text), "mine"),
        (1, valid_text, len(valid_text), "mine"),
    ]
    assert (
        clean_documents(
            docs, QualityRules(max_lost_pct=0, min_words=10, boilerplate_phrases=())
        ).count()
        == 2
    )


def test_quality_report_matches_labels_without_python_udf_or_shuffle(spark, sample):
    report = quality_report(spark, sample)
    rows = (
        report.filter("NOT base_failed")
        .join(read_corpus(spark, sample, "labels"), "doc_id")
        .collect()
    )
    assert all(row.kept == (row.quality == 1) for row in rows)
    assert not uses_python_udf(report)
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_input(spark):
    assert (
        assess_quality(documents(spark, [])).collect()
        == clean_documents(documents(spark, [])).collect()
        == []
    )
