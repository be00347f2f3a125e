"""Probabilistic record linkage between people in the 1895 census and landowners in the 1914 census.

An owner is either a newcomer, whose name is drawn from the name distribution of the time, or a person from
1895, who stayed or moved and whose name matches exactly or approximately. The likelihood ratio of each match
hypothesis is the weight of the matching people over the probability that a newcomer has that name, so rare
names are stronger evidence than common ones, and people with the same name split the odds. The prior of each
hypothesis is estimated by expectation-maximisation. This is the Fellegi-Sunter model with term frequency
adjustments, except that no record pairs are generated: people are aggregated by name before joining to owners.

Names are compared on all their tokens. Different names match only if one is a shortened form of the other,
so 'J. M. Luro' and 'Jose Luro' both match 'Jose Maria Luro', and 'Jose Antonio Luro' does not.

Each name has many forms, and each form belongs to several candidate pools. These are never shuffled or stored.
Names are shuffled by blocking key (surname and first initial), then expanded and aggregated within each bucket.
"""

from __future__ import annotations

from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_replace,
    rint,
    sequence,
    size,
    struct,
    substr,
    substring,
    trim,
    when,
    xxhash64,
)

from padron.functions.names import (
    first_word,
    last_word,
    with_normalized_name,
    drop_last_word,
)
from padron.functions.numbers import total
from padron.functions.text import fold
from padron.linkage.pools import MATCH_COLUMNS, meet_pools
from padron.operators.filters import add_pushdown_barrier
from padron.operators.joins import (
    join_lookup,
    join_sized_lookup,
    materialize_and_check_broadcast,
)
from padron.operators.spelling import standardize_spellings
from padron.operators.tables import expand_domains, union_tables
from padron.rolls.families import FEMALE, Rolls
from padron.rolls.kinship import lenient_age, resolve_ditto_words
from padron.session import (
    settle,
    materialize_with_metrics,
    ship_package,
    stash,
    apply_with_checkpoints,
    choose_num_partitions,
    task_rows,
)

ORIGINS = ("farm", "roll")

# Name agreement levels, from strongest to weakest.
AGREEMENT_LEVELS = ("exact", "respelled", "initial", "partial")

# A word is treated as a typo of another at edit distance 1 that is TYPO_RATIO times as frequent. Words in at most
# RARE_NAMES names are rare, and two rare words at edit distance 1 are merged regardless of relative frequency.
TYPO_RATIO = 4
RARE_NAMES = 10

# Frequency of names recorded with words omitted, relative to names recorded in full.
PARTIAL_RATE = 0.1

# Priors for owning land in 1914: a woman's weight relative to a man's, the age in 1895 with 50% survival
# to 1914, and the scale of the logistic survival curve in years.
FEMALE_WEIGHT = 0.2
HALF_SURVIVAL_AGE = 50
SURVIVAL_SCALE = 10

# Name particles, which the sources include or omit inconsistently.
_PARTICLES = r" ++(?:(?:de|del|la|las|los) )*+"

# Likelihood ratios are binned by rounded log2 and clamped to this range, which bounds the histogram size.
_LOG_RATIO_RANGE = (-2, 12)
_ITERATIONS = 200

# Number of name buckets per task. A task holds only one in memory at a time.
_BUCKETS_PER_TASK = 3

_OWNER_KEY = ["district", "last_name", "first_name"]
_LINE_KEY = ["on_roll", "district_no", "row_pos"]

# A lookup table and whether it is small enough to broadcast.
_SizedDataFrame = tuple[DataFrame, bool]


def _build_district_lookup(
    roll_lines: DataFrame, returns: DataFrame, parcels: DataFrame
) -> _SizedDataFrame:
    """Map each raw district name to an order-preserving ``district_no`` and a ``place`` key shared by its spellings."""
    sources = (df.selectExpr("source AS district") for df in (roll_lines, returns))
    raw_districts = (
        union_tables(*sources, parcels.select("district"))
        .dropna()
        .distinct()
        .orderBy("district")
    )
    key_columns = {
        "district_no": monotonically_increasing_id(),
        "place": xxhash64(fold(col("district"))),
    }
    return materialize_and_check_broadcast(raw_districts.withColumns(key_columns))


def _unknown_place_key() -> Column:
    return xxhash64(lit(""))


def _with_place_key(
    df: DataFrame, districts: _SizedDataFrame, spread_by: str
) -> DataFrame:
    joined = join_sized_lookup(df, districts, ["district"], "left", [spread_by])
    return joined.withColumn("place", coalesce("place", _unknown_place_key()))


def _join_districts(df: DataFrame, districts: _SizedDataFrame) -> DataFrame:
    """Look up ``district`` and ``place`` by ``district_no``."""
    joined = join_sized_lookup(df, districts, ["district_no"], "left", ["row_pos"])
    return joined.withColumn("place", coalesce("place", _unknown_place_key()))


def _distinct_owners(parcels: DataFrame, districts: _SizedDataFrame) -> DataFrame:
    """Deduplicate owners by raw district and name, and assign each an ``owner`` ID."""
    owners = _with_place_key(
        parcels.filter("last_name IS NOT NULL").select(*_OWNER_KEY).distinct(),
        districts,
        "last_name",
    )
    return stash(
        owners.select(
            *_OWNER_KEY, "place", monotonically_increasing_id().alias("owner")
        )
    )


def _names(
    roll_lines: DataFrame,
    returns: DataFrame,
    owners: DataFrame,
    districts: _SizedDataFrame,
    tasks: int,
) -> DataFrame:
    """Return one row per owner, plus one per 1895 origin, district and name with its highest-weight record.

    A holder of several farms counts as one person. Only one row per name and place is flagged as ``counted``.
    """
    survival = 1 / (
        1 + exp((lenient_age(col("age")) - HALF_SURVIVAL_AGE) / SURVIVAL_SCALE)
    )
    weight = when(col("sex") == FEMALE, FEMALE_WEIGHT).otherwise(1.0) * coalesce(
        survival, lit(0.5)
    )
    roll_names = resolve_ditto_words(
        Rolls.of(roll_lines), weight.alias("weight")
    ).withColumn("on_roll", lit(True))
    holder_names = with_normalized_name(returns, "words", col("holder")).selectExpr(
        "source", "row_pos", "words", "1d AS weight", "false AS on_roll"
    )
    people = union_tables(
        roll_names, add_pushdown_barrier(holder_names, "words")
    ).withColumnRenamed("source", "district")
    owner_names = with_normalized_name(
        with_normalized_name(owners, "given", col("first_name")),
        "surname",
        col("last_name"),
    )
    owner_names = add_pushdown_barrier(
        owner_names.select(
            "owner", "place", trim(concat_ws(" ", "given", "surname")).alias("words")
        ),
        "words",
    )
    all_names = union_tables(
        _with_place_key(people, districts, "row_pos"), owner_names
    ).filter("words != ''")

    # Co-locate rows by district and surname so partial aggregation shrinks later surname totals before their shuffles.
    partition_key = pmod(xxhash64("place", last_word(col("words"))), lit(tasks * 100))
    on_roll = col("on_roll")
    partitioned = all_names.withColumn("lot", partition_key).repartition(tasks, "lot")
    names = partitioned.groupBy(
        "lot", "place", "words", "owner", "on_roll", "district_no"
    ).agg(
        when(on_roll, count("*")).otherwise(1).alias("namesakes"),
        when(on_roll, F.sum("weight")).otherwise(1.0).alias("pool_weight"),
        F.max(struct("weight", (-col("row_pos")).alias("earliest"))).alias("line"),
    )
    # Owners sort last, so the counted row is an owner whenever the group has one.
    next_place = lead("place").over(
        Window.partitionBy("lot", "place", "words").orderBy("owner")
    )
    derived_columns = {
        "weight": col("line.weight"),
        "row_pos": -col("line.earliest"),
        "counted": next_place.isNull(),
    }
    return names.withColumns(derived_columns).drop("lot", "line")


def _name_parts() -> dict[str, Column]:
    words = col("words")
    given_names = drop_last_word(words)
    middle = substr(given_names, length(first_word(given_names)) + 2)
    return {
        "first": first_word(given_names),
        "middle": middle,
        "last": last_word(words),
    }


def _with_canonical_spelling(
    names: DataFrame, spelling_lookup: _SizedDataFrame
) -> DataFrame:
    parts = _name_parts()
    result = names.withColumn("share", when(col("owner").isNotNull(), 1.0))
    for name, part in parts.items():
        result = join_sized_lookup(
            result.withColumn("word", part),
            spelling_lookup,
            ["word"],
            "left",
            ["place", "words"],
        )
        updates = {
            name: coalesce("standard", "word"),
            "share": col("share") * coalesce("part", lit(1.0)),
        }
        result = result.withColumns(updates).drop("word", "standard", "part")
    result = result.withColumn(
        "usual", trim(regexp_replace(concat_ws(" ", *parts), _PARTICLES, " "))
    )
    return result.withColumn("variant", nullif("words", "usual")).drop("words", *parts)


def _canonicalize_names(names: DataFrame) -> DataFrame:
    """Replace ``words`` with the canonical spelling ``usual``, keeping the original as ``variant`` if it differs.

    Owners also get ``share``, the fraction of people with that name who use the same spelling.
    """
    parts = _name_parts()
    full_words = names.select(explode(array(*parts.values())).alias("word")).filter(
        "length(word) > 2"
    )
    counts = settle(full_words.groupBy("word").count())
    spellings = standardize_spellings(
        counts, "word", "count", TYPO_RATIO, rare=RARE_NAMES
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("standard"))
    shares = spellings.select("word", "standard", share.alias("part"))
    spelling_lookup, can_broadcast = materialize_and_check_broadcast(
        shares.filter("part < 1 OR standard != word")
    )
    if can_broadcast:
        return _with_canonical_spelling(names, (spelling_lookup, True))

    # Most names contain only frequent words, whose spellings can be broadcast. Only the remaining names are shuffled.
    frequent_words = settle(
        counts.orderBy(desc("count"), "word")
        .limit(task_rows(names.sparkSession))
        .select("word")
    )
    flagged = names.withColumn("rare", lit(False))
    for part in parts.values():
        flagged = flagged.withColumn("word", part).join(
            broadcast(frequent_words.withColumn("found", lit(1))), "word", "left"
        )
        flagged = flagged.withColumn(
            "rare", expr("rare OR (found IS NULL AND length(word) > 2)")
        ).drop("word", "found")
    return union_tables(
        _with_canonical_spelling(
            flagged.filter("NOT rare"),
            (
                spelling_lookup.join(broadcast(frequent_words), "word", "left_semi"),
                True,
            ),
        ),
        _with_canonical_spelling(
            stash(flagged.filter("rare")), (spelling_lookup, False)
        ),
    ).drop("rare")


def _candidate_surnames() -> Column:
    """Return the last word of the ``usual`` name, plus the second-to-last if it has three or more words."""
    leading_words = drop_last_word(col("usual"))
    last = last_word(col("usual"))
    has_second_surname = leading_words.contains(" ") & (
        last_word(leading_words) != last
    )
    return when(has_second_surname, array(last, last_word(leading_words))).otherwise(
        array(last)
    )


def _expand_name_forms(df: DataFrame) -> DataFrame:
    """Explode each name and ``surname`` into its full and shortened ``given`` forms, flagging the full one as ``whole``.

    A shortened form abbreviates given names to initials or omits words. For example, 'maria gomez' and
    'maria sosa' are both forms of 'maria gomez de sosa'.
    """

    def to_initials(words: Column) -> Column:
        return regexp_replace(words, r"(?<=\S)\S++", "")

    names = col("names")
    first = first_word(col("names"))
    is_last = col("is_last")
    initial = substring(names, 1, 1)
    middle_initials = concat(first, to_initials(substr(names, length(first) + 1)))
    multiword_forms = array(
        names,
        first,
        drop_last_word(names),
        to_initials(names),
        initial,
        middle_initials,
        lit(""),
    )
    forms = (
        when(~is_last, array(drop_last_word(names)))
        .when(names.contains(" "), array_distinct(multiword_forms))
        .when(names != initial, array(names, initial, lit("")))
        .otherwise(array_distinct(array(names, lit(""))))
    )
    canonical = col("usual")
    parts = df.withColumns(
        {
            "names": drop_last_word(canonical),
            "is_last": last_word(canonical) == col("surname"),
        }
    )
    is_full_name = is_last & (col("given") == names)
    return parts.withColumn("given", explode(forms)).select(
        *df.columns, "given", is_full_name.alias("whole")
    )


def _with_surname_probability(owners: DataFrame, names: DataFrame) -> DataFrame:
    """Explode owners by ``surname`` and add ``surname_chance``, its probability for a newcomer to their district.

    Surname frequencies come from both censuses. District counts are weighted by how strongly surnames cluster:
    how much more often two names in the same district share a surname than any two names do.
    """
    row_surnames = when(
        col("owner").isNull(), array(last_word(col("usual")))
    ).otherwise(_candidate_surnames())
    surnames = names.filter("counted").select(
        "place", explode(row_surnames).alias("surname")
    )
    local_counts = stash(
        surnames.groupBy("place", "surname").agg(
            count("*").cast("double").alias("local_kin")
        )
    )

    def count_pairs(count_col: str) -> Column:
        return total(col(count_col) * (col(count_col) - 1))

    def aggregate_by(key: str) -> tuple[DataFrame, dict]:
        count_col = f"same_{key}"
        return materialize_with_metrics(
            local_counts.groupBy(key).agg(F.sum("local_kin").alias(count_col)),
            pairs=count_pairs(count_col),
        )

    (by_surname, surname_metrics), (by_place, place_metrics) = aggregate_by(
        "surname"
    ), aggregate_by("place")
    total_count, local_pairs = local_counts.agg(
        total("local_kin"), count_pairs("local_kin")
    ).first()
    with_counts = owners.withColumn("surname", explode(_candidate_surnames())).join(
        local_counts, ["place", "surname"]
    )
    with_counts = join_lookup(with_counts, by_surname, ["surname"], spread_by=["owner"])
    with_counts = join_lookup(with_counts, by_place, ["place"], spread_by=["owner"])

    global_match_rate = surname_metrics["pairs"] / max(
        total_count * (total_count - 1), 1
    )
    clustering = max(
        local_pairs / (place_metrics["pairs"] + 1) - global_match_rate, 0.0
    )
    probability = (
        (col("local_kin") - 1) * clustering
        + col("same_surname") / total_count * (1 - clustering)
    ) / ((col("same_place") - 1) * clustering + (1 - clustering))
    return with_counts.select(
        *owners.columns, "surname", probability.alias("surname_chance")
    )


def _given_name_probabilities(owners: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``given`` form's newcomer probability within its shape, and the number of owners without initials.

    Frequencies come from owners only, who are mostly men. A shape is a name's pattern of full words and initials.
    """
    forms = _expand_name_forms(
        owners.select("usual", explode(_candidate_surnames()).alias("surname"))
    )
    shape = regexp_replace(regexp_replace("given", r"\S{2,}+", "**"), r"[^* ]", ".")
    is_abbreviated = col("shape").contains(".")
    given_counts = forms.groupBy("given").agg(
        count("*").alias("count"), count_if("whole").alias("whole_names")
    )
    given_counts, metrics = materialize_with_metrics(
        given_counts.withColumn("shape", shape),
        in_full=total(when(~is_abbreviated, col("whole_names"))),
    )
    shape_counts = given_counts.groupBy("shape").agg(F.sum("count").alias("in_shape"))
    probabilities = join_lookup(
        given_counts, shape_counts, ["shape"], spread_by=["given"]
    ).select(
        "given",
        is_abbreviated.alias("abbreviated"),
        expr("count / in_shape AS given_chance"),
    )
    return probabilities, metrics["in_full"]


def _preference_with_tiebreak() -> Column:
    """Return ``weight`` with a tiny hash-based jitter that breaks ties between same-name records deterministically."""
    return col("weight") * (1 + xxhash64("district", "row_pos") / 2.0**90)


def _repartition_by_blocking_key(
    df: DataFrame, surname: Column, initial: Column, tasks: int
) -> DataFrame:
    bucket = pmod(xxhash64(surname, initial), lit(tasks * _BUCKETS_PER_TASK))
    return df.withColumn("bucket", bucket).repartition(tasks, "bucket")


def _build_candidate_forms(
    people: DataFrame, districts: _SizedDataFrame, tasks: int
) -> DataFrame:
    """Partition people into a ``bucket`` by surname and first initial, then expand their names into all forms.

    Anyone may be recorded by surname only. That ``bare`` form is pre-aggregated by district before the shuffle.
    """
    canonical = col("usual")
    with_given = _join_districts(people.filter(canonical.contains(" ")), districts)
    surname_only = with_given.groupBy(
        "on_roll", "district_no", last_word(canonical).alias("usual")
    ).agg(
        F.sum("namesakes").alias("namesakes"),
        F.sum("pool_weight").alias("pool_weight"),
        F.max("weight").alias("weight"),
        max_by("row_pos", _preference_with_tiebreak()).alias("row_pos"),
    )
    candidates = union_tables(
        people.withColumn("bare", lit(False)),
        surname_only.withColumn("bare", lit(True)),
    )
    candidates = candidates.withColumn(
        "surname_no", explode(sequence(lit(0), size(_candidate_surnames()) - 1))
    )
    surname = get(_candidate_surnames(), "surname_no")
    initial = when(canonical.contains(" "), substring(canonical, 1, 1)).otherwise("")
    partitioned = _join_districts(
        _repartition_by_blocking_key(candidates, surname, initial, tasks), districts
    )
    forms = _expand_name_forms(
        partitioned.withColumns(
            {
                "surname": surname,
                "initial": initial,
                "preference": _preference_with_tiebreak(),
            }
        )
    )
    return forms.filter("left(given, 1) = initial").withColumn(
        "whole", expr("whole AND NOT bare")
    )


def _candidates(
    people: DataFrame, owner_forms: DataFrame, districts: _SizedDataFrame, tasks: int
) -> DataFrame:
    """Return the likelihood ``ratio`` and most likely person for each owner name form and hypothesis with a match."""
    form_columns = (
        xxhash64("given", "surname").alias("form"),
        xxhash64("variant").alias("spelling"),
        "whole",
        "place",
    )
    person_forms = _build_candidate_forms(people.drop("place"), districts, tasks)
    person_forms = person_forms.select(
        "bucket",
        *form_columns,
        *_LINE_KEY,
        "namesakes",
        "pool_weight",
        "weight",
        "preference",
    )
    owner_forms = _repartition_by_blocking_key(
        owner_forms, col("surname"), substring("given", 1, 1), tasks
    )
    owner_forms = owner_forms.select(
        "bucket", *form_columns, "owner", "abbreviated", "share", "chance"
    )
    ship_package(people.sparkSession)
    schema = ", ".join(map(" ".join, MATCH_COLUMNS.items()))
    matches = (
        person_forms.groupBy("bucket")
        .cogroup(owner_forms.groupBy("bucket"))
        .applyInArrow(meet_pools, schema)
    )

    scope = when(col("local"), col("place")).otherwise(0)
    place_weights = people.groupBy("on_roll", "place").agg(
        F.sum("pool_weight").alias("weight")
    )
    scope_weights = expand_domains(place_weights, local=(True, False)).groupBy(
        "on_roll", "local", scope.alias("scope")
    )
    scope_weights = scope_weights.agg(F.sum("weight").alias("scope_weight"))
    matches = join_lookup(
        matches.withColumn("scope", scope),
        scope_weights,
        ["on_roll", "local", "scope"],
        spread_by=["owner"],
    )
    match_type = col("alike")
    agreement = (
        when(match_type != "shortened", match_type)
        .when(col("abbreviated"), "initial")
        .otherwise("partial")
    )
    spelling_probability = when(match_type == "exact", col("share")).otherwise(1.0)
    candidates = matches.select(
        "owner",
        *_LINE_KEY,
        array_position(lit(list(AGREEMENT_LEVELS)), agreement).alias("agreement"),
        "local",
        "abbreviated",
        "namesakes",
        (
            col("pool_weight")
            / col("scope_weight")
            / (col("chance") * spelling_probability)
        ).alias("ratio"),
        (col("weight") / col("pool_weight")).alias("person_share"),
    )
    return stash(candidates.sortWithinPartitions("owner"))


def _has_agreement_level(*levels: str) -> Column:
    """Check whether ``agreement``, a 1-based index into :data:`AGREEMENT_LEVELS`, is one of ``levels``."""
    return col("agreement").isin(
        [AGREEMENT_LEVELS.index(level) + 1 for level in levels]
    )


def _origin() -> Column:
    return when(col("on_roll"), "roll").otherwise("farm")


def _fit_mixture_weights(
    ratios: np.ndarray, counts: np.ndarray, n_owners: int
) -> np.ndarray:
    """Fit each hypothesis's mixture weight over all owners by EM, from the likelihood ratios of those with a match."""
    weights = np.full(ratios.shape[1], 0.5 / ratios.shape[1])
    for _ in range(_ITERATIONS):
        odds = ratios * weights
        posterior = odds / (1 - weights.sum() + odds.sum(axis=1, keepdims=True))
        # Laplace smoothing: one pseudocount per hypothesis and one for newcomers keep every weight above zero.
        weights = (counts @ posterior + 1) / (n_owners + len(weights) + 1)
    return weights


def _estimate_prior_odds(candidates: DataFrame, n_owners: int) -> Column:
    """Estimate the prior odds of a candidate's hypothesis versus a newcomer from a histogram of likelihood ratios.

    A shortened name matches someone somewhere whether or not the owner moved, so it is uninformative. Such
    owners are assumed to stay and move at the same rates as the ``n_owners`` whose names have no initials.
    """
    hypotheses = list(product(("exact", "respelled"), (True, False)))
    conditions = [
        _has_agreement_level(agreement) & (col("local") == is_local)
        for agreement, is_local in hypotheses
    ]
    low, high = map(lit, _LOG_RATIO_RANGE)
    binned_ratio = F.pow(2, least(greatest(rint(log2("ratio")), low), high))
    ratios = array(
        *(
            F.max(when(condition, binned_ratio).otherwise(0.0))
            for condition in conditions
        )
    )
    owner_ratios = (
        candidates.filter("NOT abbreviated")
        .groupBy("owner", "on_roll")
        .agg(ratios.alias("ratios"))
    )
    rows = sorted(
        owner_ratios.groupBy(_origin().alias("origin"), "ratios").count().collect()
    )

    terms = []
    for origin in ORIGINS:
        histogram = np.array(
            [[row["count"], *row["ratios"]] for row in rows if row["origin"] == origin]
        )
        histogram = histogram.reshape(-1, len(hypotheses) + 1)
        weights = _fit_mixture_weights(histogram[:, 1:], histogram[:, 0], n_owners)
        for (agreement, is_local), odds in zip(
            hypotheses, weights / (1 - weights.sum())
        ):
            applies = (
                (_origin() == origin)
                & (col("local") == is_local)
                & _has_agreement_level(agreement, "initial", "partial")
            )
            terms.append(when(applies, float(odds)).otherwise(0.0))
    return sum(terms) * when(_has_agreement_level("partial"), PARTIAL_RATE).otherwise(
        1.0
    )


def _select_best_matches(candidates: DataFrame, n_owners: int, tasks: int) -> DataFrame:
    """Select the person with the highest match ``probability`` for each owner and origin."""
    odds = _estimate_prior_odds(candidates, n_owners) * col("ratio")
    scored = candidates.select(
        "owner",
        *_LINE_KEY,
        "agreement",
        "namesakes",
        "person_share",
        odds.alias("odds"),
    )
    person_scores = (
        scored.repartition(tasks, "owner")
        .groupBy("owner", *_LINE_KEY)
        .agg(
            F.sum("odds").alias("odds"),
            F.sum(col("odds") * col("person_share")).alias("own_odds"),
            F.min(struct("agreement", "namesakes")).alias("closest"),
        )
    )
    agreement = get(
        lit(list(AGREEMENT_LEVELS)), col("closest.agreement").cast("int") - 1
    ).alias("agreement")
    best = F.max(
        struct("own_odds", agreement, "closest.namesakes", "district_no", "row_pos")
    )
    best_matches = person_scores.groupBy("owner", "on_roll").agg(
        best.alias("best"), F.sum("odds").alias("odds")
    )
    return best_matches.selectExpr(
        "owner", "on_roll", "best.*", "best.own_odds / (1 + odds) AS probability"
    )


def link_owners(
    roll_lines: DataFrame, returns: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Link each 1914 owner to the most likely roll line and farm holder, each with a match probability.

    ``agreement`` is the name agreement level, ``moved`` is whether the districts differ, and ``namesakes`` is
    the number of people matching at that level. Low-probability links are included; filter them as needed.
    """
    spark = roll_lines.sparkSession
    row_count = sum(table.count() for table in (roll_lines, returns, parcels))
    tasks = choose_num_partitions(
        spark, row_count // (task_rows(spark) * _BUCKETS_PER_TASK)
    )
    districts = _build_district_lookup(roll_lines, returns, parcels)
    raw_owners = _distinct_owners(parcels, districts)
    build_names = partial(
        _names, returns=returns, owners=raw_owners, districts=districts, tasks=tasks
    )
    names = apply_with_checkpoints(roll_lines, [build_names, _canonicalize_names])
    people = names.filter("owner IS NULL").drop("owner", "share", "counted")
    owners = names.filter("owner IS NOT NULL").select(
        "owner", "place", "usual", "variant", "share"
    )

    given_probabilities, n_unabbreviated = _given_name_probabilities(owners)
    owner_forms = join_lookup(
        _expand_name_forms(_with_surname_probability(owners, names)),
        given_probabilities,
        ["given"],
        spread_by=["owner"],
    )
    owner_forms = owner_forms.withColumn(
        "chance", col("given_chance") * col("surname_chance")
    )
    best_matches = _select_best_matches(
        _candidates(people, owner_forms, districts, tasks), n_unabbreviated, tasks
    )

    # Join the raw names back last, for the selected records only.
    raw_names = union_tables(
        roll_lines.selectExpr(
            "true AS on_roll", "source AS district", "row_pos", "name"
        ),
        returns.selectExpr(
            "false AS on_roll", "source AS district", "row_pos", "holder AS name"
        ),
    )
    raw_names = (
        _with_place_key(raw_names, districts, "row_pos")
        .select(*_LINE_KEY, "name")
        .repartition(tasks, *_LINE_KEY)
    )
    links = best_matches.join(
        raw_owners.withColumnsRenamed({"district": "owned_in", "place": "owner_place"}),
        "owner",
    )
    links = (
        links.drop("own_odds")
        .repartition(tasks, *_LINE_KEY)
        .join(raw_names, _LINE_KEY, "left")
        .distinct()
    )
    return _join_districts(links, districts).select(
        _origin().alias("origin"),
        col("district").alias("source"),
        "row_pos",
        "name",
        col("owned_in").alias("district"),
        "last_name",
        "first_name",
        "agreement",
        (col("place") != nullif("owner_place", _unknown_place_key())).alias("moved"),
        "namesakes",
        "probability",
    )
