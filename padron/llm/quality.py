"""Line-level quality filtering: remove lines that violate a rule, then reject documents that lose too much text.

Everything is a per-row JVM expression, so there is no shuffle. Duplicates are found by sorting each text's
lines and word trigrams, which takes O(n log n) time however repetitive the text is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from padron.llm.corpus import WORD_PATTERN, RowIntermediates, text_or_empty

SYMBOL = r"[#*$%&|<>]"

# Patterns for terminal punctuation (including colons), symbols that are rare in prose, and menu separators.
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*+(?!\S)|[。！？؟।]"""
_NOISE = r"[#*$%&<>{}^~]|[!?](?=[!?])|(?<=[!?])[!?]"
_MENU_SEPARATOR = r" [|»›>·•/] "

# Common navigation link labels and web page boilerplate phrases.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds. Ratios are percentages."""

    max_noise_pct: int = 15
    max_menu_entry_words: int = 4
    max_boilerplate_chars: int = 200
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_pct: int = 50
    min_words: int = 50
    max_repeat_words_pct: int = 50


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def find_violated_rule(
    line: Column, is_duplicate: Column, rules: QualityRules
) -> Column:
    """Return the first rule that a line violates, or null. Blank lines always pass.

    * ``navigation``: three or more short entries between separators, or just a link label.
    * ``punctuation``: the line has no terminal punctuation, or too many symbols and repeated punctuation marks.
    * ``boilerplate``: the line duplicates an earlier one, or is short and contains a boilerplate phrase.
    """
    is_short = length(line) <= rules.max_boilerplate_chars
    n_entries = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
    is_menu = (n_entries >= 3) & (
        regexp_count(line, lit(WORD_PATTERN)) - (n_entries - 1)
        <= n_entries * rules.max_menu_entry_words
    )
    is_nav_label = is_short & line.rlike(
        rf"\A\W*+{_build_phrase_pattern(rules.navigation_labels)}\W*+\z"
    )
    is_noisy = regexp_count(line, lit(_NOISE)) * 100.0 > length(line) * float(
        rules.max_noise_pct
    )
    is_boilerplate = is_short & line.rlike(
        _build_phrase_pattern(rules.boilerplate_phrases)
    )
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu | is_nav_label, "navigation")
        .when(
            ~line.rlike(_SENTENCE_END) | (line.rlike(r"[#*$%&<>{}^~!?]") & is_noisy),
            "punctuation",
        )
        .when(is_duplicate | is_boilerplate, "boilerplate")
    )


def _evaluate_lines(steps: RowIntermediates, rules: QualityRules) -> Column:
    """Return the text's lines in order, each with its index (``place``), ``repeated`` flag and violated ``rule``."""
    lines = steps.let(split(text_or_empty(), "\n"))
    positions = sequence(lit(0), size(lines) - 1)
    sorted_lines = steps.let(
        sort_array(arrays_zip(lines.alias("line"), positions.alias("place")))
    )

    def evaluate_line(entry: Column, index: Column) -> Column:
        line = entry["line"]
        is_duplicate = line.eqNullSafe(
            get(sorted_lines, index - 1)["line"]
        ) & line.rlike(WORD_PATTERN)
        rule = find_violated_rule(line, is_duplicate, rules).alias("rule")
        return struct(
            entry["place"].alias("place"),
            line.alias("line"),
            is_duplicate.alias("repeated"),
            rule,
        )

    return steps.let(sort_array(transform(sorted_lines, evaluate_line)))


def _count_repeat_words(steps: RowIntermediates, words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    shifted_words = [
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    ]
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("place")
    trigrams = steps.let(sort_array(arrays_zip(*shifted_words, positions)))

    def get_duplicate_positions(trigram: Column, index: Column) -> Column:
        previous = get(trigrams, index - 1)
        same_third, same_second, same_first = (
            trigram[name] == previous[name] for name in ("word3", "word2", "word1")
        )
        word_positions = (
            entry["place"] + offset
            for entry in (trigram, previous)
            for offset in range(3)
        )
        return when(same_third & same_second & same_first, array(*word_positions))

    return steps.let(
        size(
            array_distinct(
                flatten(array_compact(transform(trigrams, get_duplicate_positions)))
            )
        )
    )


def _compute_quality_metrics(
    steps: RowIntermediates, rules: QualityRules
) -> dict[str, Column]:
    words = steps.let(regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0))
    n_words = steps.let(size(words).cast("long"))
    word_chars = steps.let(length(concat_ws("", words)).cast("long"))
    n_repeat_words = _count_repeat_words(steps, words).cast("long")
    lines = _evaluate_lines(steps, rules)
    clean_text = steps.let(
        concat_ws("\n", F.filter(lines, lambda entry: entry["rule"].isNull())["line"])
    )
    n_chars = length(text_or_empty()).cast("long")
    lost_chars = n_chars - length(clean_text)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_words_pct * n_words
    )
    removed_lines = F.filter(lines, lambda entry: entry["rule"].isNotNull())
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": regexp_count(text_or_empty(), lit(SYMBOL)).cast("long"),
        "n_dup_lines": size(F.filter(lines, lambda entry: entry["repeated"])).cast(
            "long"
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (100 * lost_chars <= rules.max_lost_pct * n_chars),
        "lost_chars": lost_chars,
        "removed_lines": transform(
            removed_lines, lambda entry: entry.dropFields("line", "repeated")
        ),
        "clean_text": clean_text,
    }


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, ``removed_lines`` with their violated rules, the quality metrics and the ``kept`` flag.

    A document is ``base_failed`` if it has too few words or too many words in repeated trigrams,
    both counted on the original text. Otherwise it is kept if cleaning removes at most the allowed
    percentage of its characters (inclusive). Null and empty texts have no words, so they are rejected. Each
    row is evaluated on its text alone, so null ids and duplicate rows have no effect. A task sorts each text's
    word trigrams in memory, which takes about 60 times the text's size in the JVM.
    """
    steps = RowIntermediates(docs)
    return steps.finish(_compute_quality_metrics(steps, rules))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with ``text`` cleaned and any ``n_chars`` updated."""
    steps = RowIntermediates(docs)
    metrics = _compute_quality_metrics(steps, rules)
    updated_columns = {"text": when(metrics["kept"], metrics["clean_text"])}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = length(metrics["clean_text"]).cast("long")
    return (
        steps.finish(updated_columns)
        .filter(col("text").isNotNull())
        .to(docs.schema.toNullable())
    )
