"""Incremental updates to the landholding table as parcels are transcribed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from padron.land.holdings import filter_valid_parcels, owner_distribution, owner_totals
from padron.operators.joins import join_lookup
from padron.operators.tables import sum_tables, union_tables
from padron.session import settle
from padron.sinks.tables import StoredTable, build_source_pruning_filter
from padron.sources.tables import get_distinct_sources
from padron.streaming.upkeep import BatchHandler


def make_holdings_handler(
    classes_table: StoredTable, owners: StoredTable
) -> BatchHandler:
    """Return a batch handler that adds new parcels to stored owner totals and updates the size class distribution.

    Each owner's previous total is retracted from its class when the new total is added, so only the owners
    in the batch are shuffled and written.
    """

    def process_batch(parcels: DataFrame, batch_id: int) -> None:
        new_totals = settle(owner_totals(filter_valid_parcels(parcels)).drop("parcels"))
        adjustments = []
        if owners.versions(before=batch_id):
            stored_totals = owners.read(
                before=batch_id, where=build_source_pruning_filter(new_totals, "owner")
            )
            previous_totals = settle(
                join_lookup(
                    stored_totals,
                    new_totals.select(*owners.key),
                    owners.key,
                    "left_semi",
                    spread_by=owners.key,
                )
            )
            new_totals = settle(
                owner_totals(union_tables(previous_totals, new_totals)).drop("parcels")
            )
            adjustments = [
                classes_table.read(
                    before=batch_id, where=build_source_pruning_filter(new_totals)
                ).join(get_distinct_sources(new_totals), "source", "left_semi"),
                owner_distribution(previous_totals).withColumns(
                    {name: -col(name) for name in ("owners", "ares")}
                ),
            ]
        distribution = sum_tables(
            owner_distribution(new_totals), *adjustments, keys=["source", "class_no"]
        )
        owners.upsert(new_totals, batch_id)
        classes_table.upsert(distribution.filter("owners > 0"), batch_id)

    return process_batch
