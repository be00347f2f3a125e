"""Normalization and parsing of names and codes in manually entered cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    regexp_substr,
    rtrim,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

MISSING_NAME = "-"
MISSING_TENURE = "N"

# Spark SQL has no Unicode normalization function, so use the ICU library that ships with it.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _has_non_ascii(text: Column) -> Column:
    return octet_length(text) > length(text)


def _decompose_unicode(text: Column) -> Column:
    return java_method(lit(_NORMALIZER), lit("decompose"), text, lit(False))


def lower_and_strip_accents(text: Column) -> Column:
    """Lowercase the text and remove combining marks."""
    return lower(
        when(
            _has_non_ascii(text), regexp_replace(_decompose_unicode(text), r"\p{M}", "")
        ).otherwise(text)
    )


def fold(text: Column) -> Column:
    """Normalize the text for matching: lowercase it, strip accents, and collapse and trim whitespace."""
    return trim(regexp_replace(lower_and_strip_accents(text), r"(?U)\s+", " "))


def normalize_case(text: Column) -> Column:
    """Normalize case and Unicode form, as some file systems do when comparing names."""
    return lower(when(_has_non_ascii(text), _decompose_unicode(text)).otherwise(text))


def tenure_code(cell: Column) -> Column:
    """Return the first character in upper case, without trimming, or 'N' for a null or empty cell."""
    return when(cell != "", upper(substring(cell, 1, 1))).otherwise(MISSING_TENURE)


def owner_key(last_name: Column, first_name: Column) -> Column:
    """Concatenate the raw last and first names, using '-' for nulls. Parcels with neither share the key '- -'."""
    return concat_ws(
        " ",
        coalesce(last_name, lit(MISSING_NAME)),
        coalesce(first_name, lit(MISSING_NAME)),
    )


def given_name(name: Column) -> Column:
    """Return everything before the last ASCII space, or the whole name if it has none."""
    last_space_pos = length(name) - length(substring_index(name, " ", -1))
    return when(name.contains(" "), substring(name, 1, last_space_pos - 1)).otherwise(
        name
    )


def surname(name: Column) -> Column:
    """Return the last word, delimited by any Unicode whitespace, or null for a blank name."""
    last_token = substring_index(rtrim(name), " ", -1)
    # Fast path: the last word nearly always follows an ASCII space, which avoids a regex scan of the whole name.
    return when(last_token.rlike(r"(?U)\A\S++\z"), last_token).otherwise(
        regexp_substr(name, lit(r"(?U)(?<!\S)\S++(?=\s*+\z)"))
    )
