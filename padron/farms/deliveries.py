"""Incremental loading of re-transcribed sheets. A delivery is a full snapshot of a district's sheet.

Deliveries may arrive out of order, split across batches or more than once. None of this affects the result,
because all rows are retained and a district's current sheet is always derived from everything received for it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, lit, struct, when

from padron.farms.funnel import apply_funnel
from padron.farms.normalize import normalize_farms
from padron.farms.reports import regional_report, size_class_summary, aggregate_farms
from padron.farms.rules import AREAS, PUBLISHED_RULES, TENURED, FarmRules
from padron.folders import Folder
from padron.functions.numbers import total
from padron.operators.joins import join_lookup
from padron.session import settle, materialize_with_metrics
from padron.sinks.tables import StoredTable, build_source_pruning_filter
from padron.sources.tables import FARM_CELLS, get_distinct_sources

_LINE_COLUMNS = ("source", "row_pos", "delivery_id", *FARM_CELLS)


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return each source's latest ``delivery_id`` by ``saved_at``, then by highest id, ignoring arrival order."""
    latest = F.max(struct("saved_at", "delivery_id"))
    return feed.groupBy("source").agg(latest["delivery_id"].alias("delivery_id"))


def get_delivery_lines(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the deduplicated rows of the given deliveries."""
    return (
        join_lookup(feed, deliveries, ["source", "delivery_id"], "left_semi")
        .select(*_LINE_COLUMNS)
        .distinct()
    )


def diff_latest_deliveries(returns: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed by each source's latest delivery, with the changed ``fields``."""
    latest_deliveries = settle(get_latest_deliveries(feed))
    keys = ["source", "row_pos", "delivery_id"]
    old_rows = join_lookup(returns, latest_deliveries, ["source"]).select(
        *keys, array(*FARM_CELLS).alias("old")
    )
    new_rows = get_delivery_lines(feed, latest_deliveries).select(
        *keys, array(*FARM_CELLS).alias("new")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = F.filter(
        lit(list(FARM_CELLS)),
        lambda _, i: (change_type == "changed") & ~old[i].eqNullSafe(new[i]),
    )
    diff = old_rows.join(new_rows, keys, "full").filter(~old.eqNullSafe(new))
    return diff.select(
        *keys, change_type.alias("change"), changed_fields.alias("fields")
    )


class _DeliveryTable(ABC):
    """Base class for stored tables derived from full sheets, where a delivery replaces all rows for its source."""

    def __init__(self, spark: SparkSession, folder: Folder, name: str):
        self.table = StoredTable(spark, folder, name, key=["source"])
        self._received = StoredTable(
            spark, folder, f"{name}_deliveries", by_source=True
        )

    @abstractmethod
    def _derive(self, sheets: DataFrame) -> DataFrame:
        """Compute the table's rows from the given full sheets."""

    def start(self, returns: DataFrame) -> None:
        """Load the initial transcription as version 0, unless it is already stored."""
        self.table.upsert(
            self._derive(returns.withColumn("delivery_id", lit(None).cast("long"))),
            version=0,
        )

    def _apply_received(self) -> None:
        """Upsert sources whose latest delivery has rows in the last received batch. No-op if already applied."""
        last_version = max(self._received.versions(), default=None)
        if last_version is None or last_version + 1 in self.table.versions():
            return
        batch = self._received.written_in(last_version)
        received = self._received.read(where=build_source_pruning_filter(batch))
        keys = ["source", "delivery_id"]
        changed_deliveries = get_latest_deliveries(received).join(
            batch.select(*keys).distinct(), keys, "left_semi"
        )
        self.table.upsert(
            self._derive(get_delivery_lines(received, changed_deliveries)),
            version=last_version + 1,
        )

    def merge(self, feed: DataFrame) -> None:
        """Store new feed rows, then upsert the sources whose current sheet changed in a single commit."""
        self._apply_received()
        keys = ["delivery_id", "row_pos"]
        if self._received.versions():
            feed = feed.join(
                self._received.read(where=build_source_pruning_filter(feed)).select(
                    *keys
                ),
                keys,
                "left_anti",
            )
        new_rows, metrics = materialize_with_metrics(
            feed.select(*_LINE_COLUMNS, "saved_at").distinct(), lines=count("*")
        )
        if metrics["lines"]:
            self._received.upsert(new_rows)
            self._apply_received()


class ReturnsTable(_DeliveryTable):
    """Current raw rows for each source, with the originating ``delivery_id`` (null for the initial load)."""

    def __init__(self, spark: SparkSession, folder: Folder):
        super().__init__(spark, folder, "returns")

    def _derive(self, sheets: DataFrame) -> DataFrame:
        return sheets.select(*_LINE_COLUMNS)


class SummariesTable(_DeliveryTable):
    """Current size class summary for each source, stored so the regional report is cheap to rebuild."""

    def __init__(
        self, spark: SparkSession, folder: Folder, rules: FarmRules = PUBLISHED_RULES
    ):
        super().__init__(spark, folder, "summaries")
        self._rules = rules

    def _derive(self, sheets: DataFrame) -> DataFrame:
        rules = self._rules
        aggregates = aggregate_farms(
            apply_funnel(normalize_farms(sheets, rules), rules), AREAS, rules.sizes
        )
        return size_class_summary(aggregates, get_distinct_sources(sheets), rules.sizes)

    def report(self) -> DataFrame:
        """Build the current regional report, with baseline farm counts and area from the initial transcription."""
        baseline = (
            self.table.read(before=1)
            .filter(col("population") == TENURED)
            .groupBy("class_no")
            .agg(
                total("farms").alias("farms_before"), total("area").alias("area_before")
            )
        )
        report = regional_report(self.table.read(), sizes=self._rules.sizes)
        # The baseline has one row per size class, so it is small enough to broadcast.
        return report.join(broadcast(baseline), "class_no", "left").fillna(
            0, ["farms_before", "area_before"]
        )
