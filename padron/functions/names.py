"""Lenient parsing of personal names, for inference jobs rather than those that reproduce published results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    left,
    length,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from padron.functions.text import lower_and_strip_accents

# Transcriber annotations and nicknames, and the normalized keywords that indicate a company or an estate.
_ANNOTATION_PATTERN = r'\[[^\]]*+\]?|<[^>]*+>?|\([^)]*+\)?|"[^"]*+"'
_COMPANY_PATTERN = "cia|hnos|hermanos|e hijos"
_ESTATE_PATTERN = "sucesion|viuda|vda"

_NAME_NOISE_PATTERN = rf"{_ANNOTATION_PATTERN}|(?:\by )?\b(?:{_COMPANY_PATTERN})\b\.?|\b(?:{_ESTATE_PATTERN})\b\.?(?: de\b)?"
_CLEAN_NAME_PATTERN = rf"\A(?:(?!{_COMPANY_PATTERN}|{_ESTATE_PATTERN})[a-z]++ ?)++\z"


def with_normalized_name(df: DataFrame, output_col: str, name: Column) -> DataFrame:
    """Add the name in lower case, without accents, annotations, titles or punctuation.

    For example, 'Paz, Ana' becomes 'ana paz'.
    """
    text = col(output_col)
    stripped = regexp_replace(
        regexp_replace(text, r"(?U)\s+", " "), _NAME_NOISE_PATTERN, " "
    )
    reordered = regexp_replace(stripped, r"\A([^,]*+),(.*+)", "$2 $1")
    normalized = when(text.rlike(_CLEAN_NAME_PATTERN), text).otherwise(
        regexp_replace(reordered, r"[^\p{L}\d]++", " ")
    )
    return df.withColumn(output_col, lower_and_strip_accents(name)).withColumn(
        output_col, trim(normalized)
    )


def first_word(words: Column) -> Column:
    return substring_index(words, " ", 1)


def last_word(words: Column) -> Column:
    return substring_index(words, " ", -1)


def drop_last_word(words: Column) -> Column:
    return left(words, length(words) - length(last_word(words)) - 1)
