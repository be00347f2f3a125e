"""Infer each person's relation to the head of their household.

The family rules label only couples and the children listed directly after a mother. This module parses values
leniently (ages in months, 'id.' for the previous surname, case-insensitive codes), finds the first line of each
household, and classifies the other lines by comparing their surname and age with those of the head and wife.
The rolls do not record relations, so these are inferred from the order in which enumerators listed people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from padron.functions.names import last_word, with_normalized_name, drop_last_word
from padron.functions.numbers import replace_decimal_commas, sum_columns
from padron.operators.filters import holds
from padron.operators.joins import materialize_and_check_broadcast
from padron.operators.ordered import at
from padron.operators.tables import union_tables
from padron.population.analysis import OLDEST_AGE
from padron.rolls.families import Rolls
from padron.session import repartition_scan, stash
from padron.sources.tables import ROLL_CELLS

# Transcribers' markers for "same surname as above", with punctuation removed.
DITTO_MARKS = ("id", "idem")

# In years: the minimum and maximum age gap between mother and child, and the age range in which an
# unrelated single person is classified as a servant rather than a foster child or lodger.
MIN_GENERATION_GAP = 14
MAX_CHILDBEARING_AGE = 50
SERVANT_AGE_RANGE = (10, 29)

# Minimum age at which a never-married person is assumed to head their own household.
MIN_HOUSEHOLDER_AGE = 45


def lenient_age(cell: Column) -> Column:
    """Parse an age into years, accepting '3 meses', '9 días', '40 años' or '7,5'. Invalid ages become null."""
    text = lower(replace_decimal_commas(cell))
    amount = regexp_substr(text, lit(r"\A\s*\d+(?:\.\d+)?")).try_cast("double")
    units_per_year = (
        when(text.rlike(r"\d\s*m(?:es|\b)"), 12)
        .when(text.rlike(r"\d\s*d[ií]"), 365)
        .otherwise(1)
    )
    # Fast path: nearly all values are one or two digits and can skip the regexes above.
    whole_years = when(cell.rlike(r"\A\d\d?\z"), cell.try_cast("double"))
    return whole_years.when(
        amount / units_per_year <= OLDEST_AGE, amount / units_per_year
    )


def _is_ditto() -> Column:
    return last_word(col("words")).isin(*DITTO_MARKS)


def _own_surname() -> Column:
    words = col("words")
    birth_name = when(
        words.contains(" de "), regexp_replace(words, r"\A(\S++ .+?) de \S++\z", "$1")
    ).otherwise(words)
    return when(~_is_ditto(), last_word(birth_name)).alias("surname")


def _expand_ditto() -> Column:
    words = col("words")
    return when(
        _is_ditto(), trim(concat_ws(" ", drop_last_word(words), "surname"))
    ).otherwise(words)


def _normalize_lines(rolls: Rolls, *columns: Column | str) -> DataFrame:
    normalized = with_normalized_name(rolls.lines, "words", coalesce("name", lit("")))
    return Rolls(normalized, rolls.blocks).numbered("words", *columns)


def resolve_ditto_names(rolls: Rolls, *columns: Column | str) -> DataFrame:
    """Return ``columns`` for each line, with its normalized name (``words``) and resolved ``surname``.

    Ditto marks are forward-filled with the previous surname. A married name like 'Ana Paz de Sosa' yields 'paz'.
    """
    people = _normalize_lines(
        Rolls(repartition_scan(rolls.lines), rolls.blocks), _own_surname(), *columns
    )
    return rolls.blocks.carry_forward(people, "surname").withColumns(
        {"words": _expand_ditto(), "surname": nullif("surname", lit(""))}
    )


def resolve_ditto_words(rolls: Rolls, *columns: Column | str) -> DataFrame:
    """Compute the same ``words`` as :func:`resolve_ditto_names`, for jobs that do not need line order downstream.

    Only lines with a ditto mark and their immediate predecessors are sorted.
    """
    lines = stash(_normalize_lines(rolls, *columns))
    dittos = lines.filter(_is_ditto())
    non_dittos = lines.filter(~_is_ditto())
    # Hash collisions are harmless: the semi join still keeps the nearest preceding line.
    predecessor_keys, can_broadcast = materialize_and_check_broadcast(
        dittos.select(F.hash(*rolls.blocks.by, col("line_no") - 1).alias("_line"))
    )
    surnames = non_dittos.select(*rolls.blocks.by, "line_no", _own_surname())
    join_condition = F.hash(*rolls.blocks.by, "line_no") == col("_line")
    predecessors = surnames.join(
        broadcast(predecessor_keys) if can_broadcast else predecessor_keys,
        join_condition,
        "left_semi",
    )
    filled = rolls.blocks.carry_forward(
        union_tables(dittos, predecessors), "surname"
    ).filter("words IS NOT NULL")
    return union_tables(non_dittos, filled.withColumn("words", _expand_ditto())).drop(
        "line_no", "surname"
    )


def _parse_people(rolls: Rolls) -> DataFrame:
    def parse_code(column: str, valid_codes: str) -> Column:
        first_letter = lower(substring(trim(column), 1, 1))
        return when(first_letter.isin(*valid_codes), first_letter).otherwise("")

    people = resolve_ditto_names(
        rolls,
        parse_code("sex", "fm").alias("sex"),
        parse_code("marital_status", "msw").alias("status"),
        lenient_age(col("age")).alias("age"),
        col("children").isNotNull().alias("asked_children"),
        xxhash64(*ROLL_CELLS).alias("cells"),
    )
    return people.withColumns(
        {
            "woman": expr("sex = 'f' OR (sex = '' AND asked_children)"),
            "adult": coalesce(
                col("age") > MIN_GENERATION_GAP,
                col("status").isin("m", "w") | col("asked_children"),
            ),
        }
    )


def _find_household_heads(rolls: Rolls, people: DataFrame) -> DataFrame:
    """Derive columns from neighbouring lines and set the ``home`` struct on the first line of each household."""

    def is_couple(husband_offset: int) -> Column:
        statuses = concat(
            at("status", husband_offset), at("status", husband_offset + 1)
        )
        both_adults = at("adult", husband_offset) & at("adult", husband_offset + 1)
        return holds(
            ~at("woman", husband_offset)
            & at("woman", husband_offset + 1)
            & both_adults
            & statuses.isin("mm", "m")
        )

    is_woman = col("woman")
    next_surname_matches = at("surname", 1) == at("surname", 0)
    age_gap = at("age", 0) - at("age", 1)
    child_follows = at("status", 1).isin("s", "") & coalesce(
        age_gap >= MIN_GENERATION_GAP, ~at("adult", 1)
    )
    # A widow's children have her late husband's surname, so also accept any young child or pair of siblings.
    is_plausible_child = coalesce(age_gap <= MAX_CHILDBEARING_AGE, lit(True)) & (
        next_surname_matches | ~at("adult", 1) | (at("surname", 1) == at("surname", 2))
    )
    is_resident_daughter = holds(
        (at("surname", 0) == at("surname", -1)) & (col("status") == "s")
    )
    is_lone_mother = (
        is_woman
        & (col("asked_children") | col("status").isin("m", "w"))
        & is_plausible_child
        & ~is_resident_daughter
    )
    is_lone_father = ~is_woman & col("status").isin("m", "w") & next_surname_matches
    is_lone_parent = holds(
        col("adult") & child_follows & (is_lone_mother | is_lone_father)
    ) & ~is_couple(-1)

    def get_mother_value(column: str) -> Column:
        return when(is_couple(0), at(column, 1)).when(is_woman, at(column, 0))

    household = struct(
        col("row_pos").alias("head_pos"),
        col("surname").alias("head_surname"),
        col("age").alias("head_age"),
        when(is_lone_parent & is_woman, at("surname", 1))
        .otherwise(at("surname", 0))
        .alias("child_surname"),
        get_mother_value("surname").alias("mother_surname"),
        get_mother_value("age").alias("mother_age"),
    )
    follows_single_mother = (
        at("asked_children", -1)
        & (at("status", -1) == "s")
        & (at("surname", -1) == at("surname", -2))
        & (at("age", -1) - at("age", 0) >= MIN_GENERATION_GAP)
    )
    # The second of two identical lines is the duplicate, except for a husband, who must stay adjacent to his wife.
    is_duplicate = (at("cells", 0) == at("cells", -1)) | (
        (at("cells", 0) == at("cells", 1)) & is_couple(1)
    )
    neighbour_columns = [
        "surname",
        "status",
        "age",
        "woman",
        "adult",
        "asked_children",
        "cells",
    ]
    return rolls.blocks.with_neighbours(
        people, neighbour_columns, (-2, -1, 1, 2)
    ).select(
        *rolls.blocks.keys,
        *("row_pos", "line_no", "surname", "status", "age", "woman"),
        when((col("line_no") == 0) | is_couple(0) | is_lone_parent, household).alias(
            "home"
        ),
        household.alias("own_home"),
        at("surname", 1).alias("next_surname"),
        is_couple(-1).alias("wife"),
        (holds(is_duplicate) & col("surname").isNotNull()).alias("repeated"),
        holds(follows_single_mother).alias("after_single_mother"),
    )


def _relation_to_head() -> Column:
    surname = col("surname")
    age = col("age")
    household = col("home")
    head_age_gap = household["head_age"] - age
    mother_age_gap = household["mother_age"] - age
    never_married = col("status").isin("s", "")

    def classify_by_generation(
        age_gap: Column, if_younger: Column | str, if_same: str, if_older: str
    ) -> Column:
        is_younger = coalesce(age_gap >= MIN_GENERATION_GAP, never_married)
        return (
            when(is_younger, if_younger)
            .when(age_gap <= -MIN_GENERATION_GAP, if_older)
            .otherwise(if_same)
        )

    descendant_label = when(
        (mother_age_gap > MAX_CHILDBEARING_AGE) | col("after_single_mother"),
        "grandchild",
    ).otherwise("child")
    head_relative_label = classify_by_generation(
        head_age_gap, descendant_label, "sibling", "parent"
    )
    wife_relative_label = classify_by_generation(
        mother_age_gap, "stepchild", "sibling_in_law", "parent_in_law"
    )
    return (
        when(col("row_pos") == household["head_pos"], "head")
        .when(col("wife"), "spouse")
        .when(col("repeated"), "repeated_line")
        .when(surname.isNull(), "unknown")
        .when(
            surname.isin(household["head_surname"], household["child_surname"]),
            head_relative_label,
        )
        .when(surname == household["mother_surname"], wife_relative_label)
        .when(
            col("woman")
            & (col("status") == "w")
            & (head_age_gap <= -MIN_GENERATION_GAP),
            "parent",
        )
        .when(
            (age < SERVANT_AGE_RANGE[0])
            & mother_age_gap.between(MIN_GENERATION_GAP, MAX_CHILDBEARING_AGE),
            "stepchild",
        )
        .when(age < SERVANT_AGE_RANGE[0], "foster_child")
        .when(never_married & (age <= SERVANT_AGE_RANGE[1]), "servant")
        .otherwise("lodger")
    )


def _is_separate_household() -> Column:
    """Check whether a person classified as a lodger should start a separate household instead.

    Applies to widowed and older single people, unless the next line has the current household's surname.
    """
    is_independent = (col("status") == "w") | (
        (col("status") == "s") & (col("age") >= MIN_HOUSEHOLDER_AGE)
    )
    household_continues = col("next_surname").isin(
        col("home.head_surname"), col("home.child_surname")
    )
    return (
        (_relation_to_head() == "lodger") & is_independent & ~holds(household_continues)
    )


def infer_kinship(rolls: Rolls) -> DataFrame:
    """Return each line with its household's ``head_pos``, its ``relation`` to that head, and its age in years."""
    families = rolls.blocks.carry_forward(
        _find_household_heads(rolls, _parse_people(rolls)), "home"
    )
    is_head = (col("row_pos") == col("home.head_pos")) | _is_separate_household()
    members = rolls.blocks.carry_forward(
        families.withColumn("home", when(is_head, col("own_home"))), "home"
    )
    return members.select(
        "source",
        "row_pos",
        "home.head_pos",
        _relation_to_head().alias("relation"),
        "age",
        (col("status") == "w").alias("widowed"),
    )


def count_household_types(kinship: DataFrame) -> DataFrame:
    """Count inferred households, people and servants by source and household type."""

    def count_members(*relations: str) -> Column:
        return count_if(col("relation").isin(*relations))

    has_spouse = count_members("spouse") > 0
    has_children = count_members("child", "stepchild") > 0
    household_type = (
        when(
            count_members(
                "grandchild", "parent", "parent_in_law", "sibling", "sibling_in_law"
            )
            > 0,
            "extended",
        )
        .when(has_spouse & has_children, "couple_with_children")
        .when(has_spouse, "couple")
        .when(has_children, "lone_parent")
        .otherwise("no_family")
    )
    households = (
        kinship.filter("relation != 'repeated_line'")
        .groupBy("source", "head_pos")
        .agg(
            household_type.alias("household_type"),
            count("*").alias("people"),
            count_members("servant").alias("servants"),
        )
    )
    return households.groupBy("source", "household_type").agg(
        count("*").alias("households"), *sum_columns("people", "servants")
    )
