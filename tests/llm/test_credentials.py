"""Tests for secret scanning. All credentials here are fake."""

import hashlib
import random
import string
from itertools import takewhile

import pyarrow.parquet as pq
import pytest

from padron.llm.credentials import scan_secrets
from padron.llm.queries import secret_report
from tests.llm.corpora import (
    collect_and_check,
    documents,
    make_documents_table,
    make_edge_case_rows,
)

pytestmark = pytest.mark.side_by_side

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
HEX = "0123456789abcdef01234567"


def test_known_patterns_match_expected_spans(spark, tmp_path):
    cases = {
        f'😀 TOKEN" : "{HEX}"': "assign:2:36,hex:12:36",
        "password=12345 passwd=123456": "assign:15:28",
        "secret=token: abcdefgh": "",
        "ſecret=abcdefgh to\u212aen=abcdefgh": "",
        "ApiKey:a.b-c_d api_key\t=abcdefgh": "assign:0:14",
        "AKIA" + "A" * 15 + " AKIA" + "B" * 16: "access:20:40",
        f"{HEX[1:]} {HEX.upper()}": "",
        None: "",
    }
    pq.write_table(
        make_documents_table(enumerate(cases)), tmp_path / "documents.parquet"
    )
    for row, spans in zip(
        sorted(secret_report(spark, tmp_path).collect()), cases.values(), strict=True
    ):
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(spans.count, ("assign", "access", "hex"))
        )


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(spark):
    rows = [(1, "my api_key = AKIA" + "B" * 16), (2, "password = 'abcde'")]
    actual = {
        row.doc_id: row.secrets
        for row in scan_secrets(documents(spark, rows), VOCABULARY_FILE).collect()
    }
    assert actual == {1: [("assign", 3, 33), ("access", 13, 33)], 2: []}


def known_spans(text):
    """Return the spans of known secret patterns, using a reference scan without regular expressions."""

    def find_run_end(start, alphabet, max_length=None):
        return start + len(
            list(takewhile(alphabet.__contains__, text[start:][:max_length]))
        )

    def match_assignment(pos):
        keywords = ("password", "passwd", "secret", "token", "api_key", "apikey")
        keyword = next(
            (
                keyword
                for keyword in keywords
                if text[pos:].encode().lower().startswith(keyword.encode())
            ),
            None,
        )
        operator_pos = find_run_end(
            find_run_end(pos + len(keyword or ""), "\"'", 1), " "
        )
        start = find_run_end(find_run_end(operator_pos + 1, " "), "\"'", 1)
        value_chars = string.ascii_letters + string.digits + "+/_.=-"
        return start, find_run_end(
            start,
            (
                value_chars
                if keyword and text[operator_pos : operator_pos + 1] in (":", "=")
                else ""
            ),
        )

    def match_access_key(pos):
        return pos, find_run_end(
            pos,
            (
                string.ascii_uppercase + string.digits
                if text.startswith("AKIA", pos)
                else ""
            ),
        )

    matchers = (
        ("assign", match_assignment, 6),
        ("access", match_access_key, 20),
        ("hex", lambda pos: (pos, find_run_end(pos, HEX)), 24),
    )
    spans = []
    for order, (kind, match, min_length) in enumerate(matchers):
        pos = 0
        while pos < len(text):
            start, end = match(pos)
            spans += (
                [(pos, order, f"{kind}:{pos}:{end}")]
                if end - start >= min_length
                else []
            )
            pos = end if end > start else pos + 1
    return [span for *_, span in sorted(spans)]


def test_known_patterns_match_brute_force_on_random_text(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "Token",
        "passwd=",
        "API_KEY :",
        "secret",
        "AKIA",
        "Q7" * 4,
        "0a1b2c3d" * 2,
        *"=:'\" é😀.x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]
    pq.write_table(
        make_documents_table(enumerate(texts)), tmp_path / "documents.parquet"
    )
    actual = sorted(secret_report(spark, tmp_path).collect())
    for row, spans in zip(actual, map(known_spans, texts), strict=True):
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert all(
        any(row[name] for row in actual) for name in ("n_assign", "n_access", "n_hex")
    )


def test_detects_random_strings_by_token_count(spark):
    rng = random.Random(3)
    keys = [
        prefix + "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for prefix in ["", "sk_"] * 100
    ]
    rows = [(n, f"Él usó {key}, sin más.") for n, key in enumerate(keys)]
    actual = scan_secrets(documents(spark, rows), VOCABULARY_FILE).collect()
    assert (
        sum(row.secrets == [("random", 7, 7 + len(keys[row.doc_id]))] for row in actual)
        >= 198
    )


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize(
    "form", ["#" * 16, "####-####-####-####", "sk_" + "#" * 24, "7" + "#" * 18 + "42"]
)
def test_detects_single_case_random_keys(spark, letters, form):
    rng = random.Random(3)
    keys = [
        "".join(rng.choice(letters) if char == "#" else char for char in form)
        for _ in range(200)
    ]
    rows = [(n, f"Él usó {key}, sin más.") for n, key in enumerate(keys)]
    actual = scan_secrets(documents(spark, rows), VOCABULARY_FILE).collect()
    assert (
        sum(row.secrets == [("random", 7, 7 + len(keys[row.doc_id]))] for row in actual)
        >= 190
    )


def test_ignores_single_case_words_and_placeholders(spark):
    text = (
        "electroencefalografista geschwindigkeitsbegrenzung usr/lib/jvm/jdk/bin x86_64-linux-gnu-gcc "
        "read-only-user-name xxxx-xxxx-xxxx-xxxx qqqqqqqqqqqqqqqq fbcdaefb-cdfb-fcbd-dfcb-bdfcbfdcebfa"
    )
    assert (
        scan_secrets(documents(spark, [(1, f"{text} {text.upper()}")]), VOCABULARY_FILE)
        .first()
        .secrets
        == []
    )


def test_ignores_digests_identifiers_and_words(spark):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        hashlib.sha1(b"x").hexdigest().upper(),
        "4111111111111111",
        "sha512-Zm9vYmFyQmF6UXV4MTIzNDU2Nzg5MA==",
        "getElementsByTagNameNS",
        "XMLHttpRequestUpload",
        "MAX_RETRY_COUNT_V2",
        "org/apache/spark/sql/v2",
        "Donaudampfschifffahrt",
        "2024-03-01_backup_0007",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
    ]
    assert (
        scan_secrets(documents(spark, [(1, " ".join(non_secrets))]), VOCABULARY_FILE)
        .first()
        .secrets
        == []
    )


def test_edge_case_rows(spark):
    for rows in ([*make_edge_case_rows(), (1, "a-" * 100_000 + "a")], []):
        actual = collect_and_check(
            scan_secrets(documents(spark, rows, "secrets"), VOCABULARY_FILE), rows
        )
        assert all(row.secrets == [] for row in actual)
