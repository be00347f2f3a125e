"""Detect license notices with an exact set-similarity join between text blocks and templates.

Tokens are word bigrams. A block matches a template if it contains a given fraction of the template's tokens.
Tokens are sorted by ascending corpus frequency, and prefix filtering generates the candidate pairs. Length
and positional filters then prune most comparisons (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection", 2008). The filters produce no false negatives.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    array_min,
    arrays_overlap,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    md5,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from padron.functions.numbers import int_div
from padron.llm.corpus import RowIntermediates, annotate, doc_key, text_or_empty
from padron.operators.joins import join_lookup
from padron.session import settle, materialize_with_metrics, stash

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
LICENSE_WORD = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"
_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases that explicitly identify a license, mapped to their labels.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and opening text of common public licenses, as (label, text) pairs.
NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "Apache License, Version 2.0, January 2004"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gfdl", "GNU Free Documentation License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    ("gpl-2.0", "General Public License, version 2"),
    ("gpl-3.0", "General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``label`` and ``text`` columns."""
    entries = (
        struct(lit(label).alias("label"), lit(text).alias("text"))
        for label, text in NOTICES
    )
    return spark.range(0, 1, numPartitions=1).select(inline(array(*entries)))


def _extract_words() -> Column:
    return regexp_extract_all(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        lit(LICENSE_WORD),
        0,
    )


def find_phrases(
    docs: DataFrame, phrases: Mapping[str, str] = KEY_PHRASES
) -> DataFrame:
    """Add ``n_words`` and ``phrases``, which lists the zero-based start ``word`` and ``label`` of each match.

    The search phrases must be lowercase.
    """
    intermediates = RowIntermediates(docs)
    tokenized_phrases = [
        (list(filter(None, re.split(_WORD_SEPARATOR, phrase))), label)
        for phrase, label in phrases.items()
    ]
    # Few texts contain any phrase, so prefilter with a regex before lowercasing and tokenizing.
    pattern = "|".join(
        f"{_WORD_SEPARATOR}++".join(terms) for terms, _ in tokenized_phrases
    )
    words = intermediates.let(
        when(text_or_empty().rlike(f"(?i){pattern}"), _extract_words())
    )

    def find_occurrences(terms: list[str], label: str) -> Column:
        def matches_at(pos: Column) -> Column:
            return reduce(
                operator.and_,
                (get(words, pos + offset) == term for offset, term in enumerate(terms)),
            )

        starts = F.filter(sequence(lit(0), size(words)), matches_at)
        label_col = lit(label).alias("label")
        occurrences = transform(
            starts, lambda pos: struct(pos.cast("long").alias("word"), label_col)
        )
        return when(array_contains(words, terms[0]), occurrences).otherwise(array())

    empty_matches = array().cast("array<struct<word long, label string>>")
    matches = concat(
        empty_matches,
        *(
            find_occurrences(terms, label)
            for terms, label in tokenized_phrases
            if terms
        ),
    )
    n_words = regexp_count(text_or_empty(), lit(LICENSE_WORD)).cast("long")
    return intermediates.finish({"n_words": n_words, "phrases": sort_array(matches)})


def _extract_bigrams(texts: DataFrame, owner: Column) -> DataFrame:
    """Return one row per word bigram, with its ``owner``, position (``place``) and ``token``."""
    words = texts.select(
        owner.alias("owner"), explode(array(_extract_words())).alias("words")
    )
    next_words = F.slice("words", 2, size("words")).alias("next")
    pairs = words.select(
        "owner", posexplode(arrays_zip("words", next_words)).alias("place", "pair")
    )
    token = concat("pair.words", lit(" "), "pair.next")
    return pairs.filter(col("pair.next").isNotNull()).select(
        "owner", "place", token.alias("token")
    )


def _explode_prefix_tokens(
    token_sets: DataFrame, min_overlap: Column, rank_col: str
) -> DataFrame:
    """Explode each set's prefix tokens. Any overlap of ``min_overlap`` tokens must include one of them."""
    prefix = F.slice("tokens", 1, size("tokens") - min_overlap + 1)
    return token_sets.select("*", posexplode(prefix).alias(rank_col, "token"))


def match_templates(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return ``key``, ``label``, ``containment``, ``first_word`` and ``last_word`` for each block-template match.

    Blocks are four times as long as the longest template and overlap by half, so a notice is fully contained
    in one block even if insertions have doubled its length.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    template_tokens = _extract_bigrams(
        templates.filter(col("label").isNotNull()), struct("label", md5("text"))
    )
    template_tokens, length_metrics = materialize_with_metrics(
        template_tokens, words=F.max("place") + 2
    )
    stride = 2 * (length_metrics["words"] or 1)
    # Tokens absent from every template cannot contribute to an overlap, so drop them during the scan.
    hits = stash(
        join_lookup(
            _extract_bigrams(docs, doc_key()),
            template_tokens.select("token").distinct(),
            ["token"],
            "semi",
            ["owner"],
        )
    )
    token_counts = (
        hits.select("token")
        .union(template_tokens.select("token"))
        .groupBy("token")
        .agg(count("*").alias("frequency"))
    )
    token_counts = settle(token_counts)
    sorted_tokens = sort_array(collect_set(struct("frequency", "token")))[
        "token"
    ].alias("tokens")

    template_sets = (
        template_tokens.join(token_counts, "token")
        .groupBy(col("owner").alias("template"))
        .agg(sorted_tokens)
    )
    template_sets = template_sets.withColumn(
        "needed", greatest(ceil(size("tokens") * threshold - 1e-9), lit(1)).cast("int")
    )
    template_sets, overlap_metrics = materialize_with_metrics(
        template_sets, needed=F.min("needed")
    )
    min_overlap = lit(overlap_metrics["needed"] or 1)
    prefix_index = _explode_prefix_tokens(
        template_sets, col("needed"), "wanted_rank"
    ).withColumnRenamed("tokens", "wanted")

    last_block = int_div(col("place"), stride)
    blocks = (
        join_lookup(hits, token_counts, ["token"], spread_by=["owner"])
        .withColumn(
            "block", explode(sequence(greatest(last_block - 1, lit(0)), last_block))
        )
        .groupBy("owner", "block")
        .agg(sorted_tokens, collect_set(struct("place", "token")).alias("hits"))
        .filter(size("tokens") >= min_overlap)
    )
    candidates = join_lookup(
        _explode_prefix_tokens(blocks, min_overlap, "rank"),
        prefix_index,
        ["token"],
        spread_by=["owner"],
    )
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("rank") >= col("needed")
    is_first_shared_token = ~arrays_overlap(
        F.slice("tokens", 1, col("rank")), F.slice("wanted", 1, col("wanted_rank"))
    )
    overlap = size(array_intersect("tokens", "wanted"))
    positions = F.filter("hits", lambda hit: array_contains("wanted", hit["token"]))[
        "place"
    ]
    return candidates.filter(
        length_filter
        & positional_filter
        & is_first_shared_token
        & (overlap >= col("needed"))
    ).select(
        col("owner").alias("key"),
        "template.label",
        (overlap / size("wanted")).alias("containment"),
        array_min(positions).cast("long").alias("first_word"),
        (array_max(positions) + 1).cast("long").alias("last_word"),
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, threshold: float = 0.8
) -> DataFrame:
    """Add ``notices``, the distinct matches from :func:`match_templates`, to the output of :func:`find_phrases`.

    ``templates`` has ``label`` and ``text`` columns. Templates with a null label or fewer than two words are
    ignored. The containment threshold is inclusive. Null and empty texts have no words, phrases or notices.
    Results depend only on each row's text, so null IDs and duplicate rows do not affect them. A task holds
    all words of one text in memory, which takes about 25 times the text's size in the JVM.
    """
    matches = match_templates(
        docs,
        load_default_templates(docs.sparkSession) if templates is None else templates,
        threshold,
    )
    notices = matches.groupBy("key").agg(
        sort_array(collect_set(struct(*matches.columns[1:]))).alias("notices")
    )
    return annotate(find_phrases(docs), notices, sparse=True).withColumn(
        "notices", coalesce("notices", array())
    )
