"""Helpers for writing streams to stored tables.

Spark replays an interrupted micro-batch with the same batch ID. Tables use that ID as their version,
so replays are idempotent: they complete any missing writes without duplicating data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from padron.folders import Folder
from padron.operators.joins import join_lookup
from padron.session import settle
from padron.sinks.tables import StoredTable, build_source_pruning_filter

BatchHandler = Callable[[DataFrame, int], None]


def process_available_batches(
    stream: DataFrame, handler: BatchHandler, folder: Folder
) -> None:
    """Process all data that has arrived since the last checkpoint in ``folder`` in micro-batches, then return.

    For streaming aggregations, each micro-batch contains only the updated groups.
    """
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", (folder / "stream").uri)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_upsert_handler(table: StoredTable) -> BatchHandler:
    """Return a batch handler that upserts updated groups. Replays are still evaluated so that Spark commits state."""
    return lambda batch_df, batch_id: table.upsert(settle(batch_df), batch_id)


def make_summary_handler(
    summary_table: StoredTable,
    partials_table: StoredTable,
    summarize: Callable[[DataFrame], DataFrame],
) -> BatchHandler:
    """Return a batch handler that upserts partial aggregates and recomputes the summary for affected keys only."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_groups = settle(batch_df)
        partials_table.upsert(affected_groups, batch_id)
        if partials_table.versions(before=batch_id):
            affected_keys = affected_groups.select(*summary_table.key).distinct()
            stored_groups = partials_table.read(
                where=build_source_pruning_filter(affected_groups)
            )
            affected_groups = join_lookup(
                stored_groups,
                affected_keys,
                summary_table.key,
                "left_semi",
                spread_by=partials_table.key,
            )
        summary_table.upsert(summarize(affected_groups), batch_id)

    return process_batch
