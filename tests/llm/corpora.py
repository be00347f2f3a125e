"""Small test corpora. All texts, words and credentials in these tests are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va ñe ór".split()

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "digest",
    "hash",
    "node",
    "group",
    "unit",
    "words",
    "token",
    "tags",
    "queue",
    "count",
    "a.b",
)


def make_prose(seed, n_words, words_per_line=30):
    """Generate deterministic synthetic text with ten words per sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = (
        ".\n" if pos % words_per_line == 0 else ". " if pos % 10 == 0 else " "
        for pos in range(1, n_words)
    )
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_words(text, seed, n_replacements):
    """Replace ``n_replacements`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_replacements):
        words[pos] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering null, empty and very long texts, null and extreme IDs, and duplicate IDs and rows."""
    duplicate_text = make_prose("twice", 80)
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \n\t\r\n", "b"),
        (9004, "é", "ñ"),
        (9005, "😀 中文 \x00 İK", "a"),
        (None, make_prose("no id", 70), "a"),
        (None, None, None),
        (9006, duplicate_text, "b"),
        (9006, duplicate_text, "b"),
        (9006, make_prose("same id", 60), None),
        (-(2**63), make_prose("least", 55), "a"),
        (2**63 - 1, duplicate_text, "Z"),
        (9007, make_prose("long", 60_000), "b"),
        (9008, "la " * 30_000, "a"),
        (9009, "z" * 5_000, "a"),
    ]


def make_documents_table(rows):
    """Build an Arrow documents table from ``(doc_id, text[, source])`` tuples."""
    records = (
        (doc_id, text, None, (*rest, "a")[0], text and len(text) or None)
        for doc_id, text, *rest in rows
    )
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in records], DOCUMENTS_SCHEMA
    )


def documents(spark, rows, *extra_names):
    """Build a multi-partition documents DataFrame with extra columns that expose column name collisions."""
    extra_columns = {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_names)}
    return (
        spark.createDataFrame(make_documents_table(rows))
        .repartition(3)
        .withColumns(extra_columns)
    )


def collect_and_check(result_df, expected_rows):
    """Collect the result, asserting one row per expected row, unchanged extra columns and unique column names."""
    actual = result_df.collect()
    assert sorted(repr((row.doc_id, row.text)) for row in actual) == sorted(
        repr(tuple(row[:2])) for row in expected_rows
    )
    assert all(row[name] == "mine" for row in actual for name in CONFLICTING_COLUMNS)
    assert len(set(result_df.columns)) == len(result_df.columns)
    return actual


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Arrow(?!BatchRDD)|Pandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
