import math
import random
import re

import pyarrow.parquet as pq
import pytest

from padron.llm.licenses import KEY_PHRASES, NOTICES, find_phrases, scan_licenses
from padron.llm.queries import license_report
from tests.llm.corpora import (
    collect_and_check,
    documents,
    make_documents_table,
    make_edge_case_rows,
    make_prose,
)

pytestmark = pytest.mark.side_by_side


def brute_force_license_matches(text, templates, threshold):
    def get_bigrams(value):
        return list(zip(value.split(), value.split()[1:]))

    stride = 2 * max(len(template.split()) for _, template in templates)
    matches = set()
    for start in range(0, len(get_bigrams(text)), stride):
        block = list(enumerate(get_bigrams(text)))[start : start + 2 * stride]
        for label, template in templates:
            template_bigrams = set(get_bigrams(template))
            hits = [
                (pos, bigram) for pos, bigram in block if bigram in template_bigrams
            ]
            if (overlap := len({bigram for _, bigram in hits})) >= math.ceil(
                threshold * len(template_bigrams) - 1e-9
            ):
                matches.add(
                    (
                        label,
                        overlap / len(template_bigrams),
                        hits[0][0],
                        hits[-1][0] + 1,
                    )
                )
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_scan_matches_brute_force(as_if_huge, threshold):
    spark, rng = as_if_huge(100), random.Random(7)

    def make_random_text(min_words, max_words):
        return " ".join(
            rng.choices(
                "abcdefg", weights=range(7, 0, -1), k=rng.randint(min_words, max_words)
            )
        )

    templates = [(f"t{n}", make_random_text(4, 12)) for n in range(12)]
    rows = [(n, make_random_text(0, 120)) for n in range(80)]
    ignored_templates = [templates[0], ("x", None), ("y", "a"), (None, "a b")]
    templates_df = spark.createDataFrame(
        templates + ignored_templates, "label string, text string"
    )
    actual = scan_licenses(documents(spark, rows), templates_df, threshold).collect()
    assert all(
        row.notices == brute_force_license_matches(row.text, templates, threshold)
        for row in actual
    )
    assert any(row.notices for row in actual)


def test_phrases_match_brute_force(spark):
    rng = random.Random(8)
    fragments = [
        "cc",
        "CC",
        " by",
        "-By",
        "all rights",
        " Reserved",
        "general\npublic_license",
        *"  .é@[`1\u212a😀\xa0",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(500)
    ]
    actual = collect_and_check(find_phrases(documents(spark, rows)), rows)
    for row in actual:
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row.text.encode().lower()
        )
        assert (row.n_words, row.phrases) == (
            len(words),
            [
                (pos, label)
                for pos in range(len(words))
                for phrase, label in KEY_PHRASES.items()
                if words[pos : pos + len(phrase.split())] == phrase.encode().split()
            ],
        )
    assert {label for row in actual for _, label in row.phrases} == set(
        KEY_PHRASES.values()
    )


def test_finds_notice_at_end_of_multi_megabyte_text(spark):
    row = scan_licenses(
        documents(spark, [(1, f"{make_prose(1, 500_000)} CC BY-SA")])
    ).first()
    assert (row.n_words, row.phrases) == (500_003, [(500_000, "cc-by")])
    assert row.notices == [("cc-by-sa", 1, 500_000, 500_002)]


def test_report_matches_expected_values(spark, tmp_path):
    mit_notice = max((text for label, text in NOTICES if label == "mit"), key=len)
    cases = {
        "Under CC BY-NC 4.0; ALL rights\nreserved, cc by": (
            11,
            3,
            1,
            9,
            "cc-by,reserved",
            "cc-by,cc-by-nc,reserved",
            1,
        ),
        "GNU General Public License, version 3.": (6, 1, 1, 1, "gpl", "gpl,gpl-3.0", 1),
        "Released under the MIT License.": (5, 0, None, None, "", "mit", 1),
        "cc\xa0by acc by all rİghts reserved, license the under mit": (
            10,
            0,
            None,
            None,
            "",
            "",
            0,
        ),
        make_prose(1, 700)
        + mit_notice.replace("person", "\n * entity"): (
            729,
            0,
            None,
            None,
            "",
            "mit",
            25 / 27,
        ),
        None: (0, 0, None, None, "", "", 0),
    }
    pq.write_table(
        make_documents_table(enumerate(cases)), tmp_path / "documents.parquet"
    )
    assert [
        row[1:] for row in sorted(license_report(spark, tmp_path).collect())
    ] == list(cases.values())


@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_rows(),
            (None, "CC BY-SA"),
            (None, "CC BY-SA"),
            (9006, "CC BY-SA"),
        ],
        [],
    ],
)
def test_edge_case_rows(spark, rows):
    for row in collect_and_check(
        scan_licenses(documents(spark, rows, "notices", "phrases")), rows
    ):
        expected = (
            ([(0, "cc-by")], [("cc-by-sa", 1, 0, 2)])
            if row.text == "CC BY-SA"
            else ([], [])
        )
        assert (row.phrases, row.notices) == expected
