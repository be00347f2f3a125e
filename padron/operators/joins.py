"""Broadcast and salted joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from padron.functions.numbers import ceil_div, total
from padron.session import MAX_TASKS, settle, materialize_with_metrics, task_rows

# Maximum measured size, in bytes, of a lookup table that can be broadcast.
BROADCAST_BYTES = "spark.padron.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Maximum number of hot keys to salt. Any key outside this limit has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

_FIELD_BYTES = 16


def materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether its measured size is within the broadcast threshold."""
    row_bytes = octet_length(struct("*").cast("string")) + _FIELD_BYTES * len(
        df.columns
    )
    materialized, metrics = materialize_with_metrics(df, bytes=total(row_bytes))
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES))
    )
    return materialized, metrics["bytes"] <= threshold


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the most frequent keys over the per-task row limit, with the salt buckets each needs (``_shards``)."""
    max_rows = task_rows(df.sparkSession)
    hot_keys = (
        df.groupBy(*on).count().filter(col("count") > max_rows).orderBy(desc("count"))
    )
    n_shards = least(ceil_div(col("count"), max_rows), lit(MAX_TASKS))
    return settle(hot_keys.limit(MAX_HOT_KEYS).select(*on, n_shards.alias("_shards")))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join, salting the keys from :func:`find_hot_keys` to spread their rows across tasks."""
    n_shards = coalesce("_shards", lit(1))
    salted = df.join(broadcast(hot_keys), list(on), "left").withColumn(
        "_shard", pmod(xxhash64(*spread_by), n_shards)
    )
    replicated = lookup.join(broadcast(hot_keys), list(on), "left").withColumn(
        "_shard", explode(sequence(lit(0), n_shards - 1))
    )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [*on, "_shard"], how)
        .drop("_shard")
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("row_pos",),
) -> DataFrame:
    """Join a lookup table with one row per key to a DataFrame whose join keys may be skewed.

    The lookup grows with the data, so it is measured first. A small lookup is broadcast to avoid
    shuffling ``df``; a large one uses a salted join. ``spread_by`` names columns that distinguish rows
    with the same key. The salt is their hash, so it is deterministic across task retries.
    ``how`` must be an inner join or any type of left join.
    """
    return join_sized_lookup(
        df, materialize_and_check_broadcast(lookup), on, how, spread_by
    )


def join_sized_lookup(
    df: DataFrame,
    sized_lookup: tuple[DataFrame, bool],
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Like :func:`join_lookup`, but reuse a :func:`materialize_and_check_broadcast` result across joins."""
    lookup, can_broadcast = sized_lookup
    if can_broadcast:
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, find_hot_keys(df, on), on, how, spread_by)
