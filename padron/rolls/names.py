"""Name-based analysis of the rolls: surname frequencies, the marriage network and sex imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, right, when

from padron.functions.learning import role
from padron.functions.names import first_word, with_normalized_name
from padron.functions.numbers import total, sum_columns
from padron.functions.text import fold, surname
from padron.operators.graphs import page_rank
from padron.operators.joins import join_lookup
from padron.operators.ordered import at
from padron.rolls.families import FEMALE, MALE, Rolls, is_married
from padron.session import materialize_with_metrics, repartition_scan, stash

# Length of the given-name suffix used to predict sex.
_SUFFIX_LENGTH = 3


def find_frequent_surnames(lines: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return the normalized surnames that appear on at least one in ``one_in_n`` lines.

    Surname cardinality is low, so map-side aggregation makes exact counts about as cheap as a sketch.
    """
    raw_counts = lines.groupBy(surname(col("name")).alias("typed")).count()
    counts, metrics = materialize_with_metrics(
        raw_counts.withColumn("surname", fold(col("typed")))
        .filter("surname != ''")
        .groupBy("surname")
        .agg(F.sum("count").alias("people_estimate")),
        total=total("people_estimate"),
    )
    frequent = counts.filter(col("people_estimate") * one_in_n >= metrics["total"])
    return frequent.withColumn("total", lit(metrics["total"]).cast("long"))


def couples(rolls: Rolls) -> DataFrame:
    """Return the normalized surnames of each married man (``src``) and the married woman on the next line (``dst``)."""
    name = col("name")
    spouse_names = rolls.numbered(
        when(is_married(MALE), name).alias("man"),
        when(is_married(FEMALE), name).alias("woman"),
    )
    husband, wife = at("man", 0), at("woman", 1)
    return (
        rolls.blocks.with_neighbours(spouse_names, ["woman"], [1])
        .filter(husband.isNotNull() & wife.isNotNull())
        .select(surname(husband).alias("src"), surname(wife).alias("dst"))
        .withColumns({column: fold(col(column)) for column in ("src", "dst")})
        .filter("src != '' AND dst != '' AND src != dst")
    )


def compute_marriage_pagerank(
    rolls: Rolls, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the graph with surnames as nodes and marriages as edges."""
    return page_rank(couples(rolls), iterations, damping).withColumnsRenamed(
        {"node": "surname", "degree": "couples"}
    )


def _smoothed_female_share(prior: Column) -> Column:
    """Return the share of women among training rows, smoothed towards ``prior`` with a pseudocount of one."""
    return (col("women") + prior) / (col("known") + 1)


def impute_sex(lines: DataFrame) -> DataFrame:
    """Predict sex for every line with a name, using the share of women among people with that given name.

    Estimates for rare or unseen given names back off to names with the same suffix, and then to all names.
    """
    sex = when(col("sex").isin(MALE, FEMALE), col("sex"))
    named_lines = lines.filter(col("name").rlike(r"(?U)\S")).select(
        "source", "row_pos", "name", "sex"
    )
    normalized = with_normalized_name(
        repartition_scan(named_lines), "words", col("name")
    )
    given_name = first_word(col("words")).alias("given")
    people = stash(
        normalized.select(
            "source", "row_pos", role(sex).alias("role"), sex.alias("sex"), given_name
        )
    )
    is_train = col("role") == "train"
    name_counts, metrics = materialize_with_metrics(
        people.groupBy(
            "given", right("given", lit(_SUFFIX_LENGTH)).alias("ending")
        ).agg(
            count_if(is_train).alias("known"),
            count_if(is_train & (col("sex") == FEMALE)).alias("women"),
        ),
        share=(total("women") + 0.5) / (total("known") + 1),
    )
    suffix_counts = name_counts.groupBy("ending").agg(*sum_columns("known", "women"))
    suffix_priors = suffix_counts.select(
        "ending", _smoothed_female_share(lit(metrics["share"])).alias("ending_share")
    )
    predicted_sex = when(
        _smoothed_female_share(col("ending_share")) > 0.5, FEMALE
    ).otherwise(MALE)
    predictions = join_lookup(
        name_counts, suffix_priors, ["ending"], spread_by=["given"]
    ).select("given", predicted_sex.alias("predicted"))
    return join_lookup(people, predictions, ["given"]).drop("given")
