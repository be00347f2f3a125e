"""Stream processing for the farm census: inbox workbooks and the feed of re-transcribed sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    when,
)

from padron.farms.deliveries import get_latest_deliveries
from padron.farms.funnel import apply_funnel, is_reportable
from padron.farms.normalize import convert_cells, normalize_farms
from padron.farms.rules import CULTIVATED, MEASURES, PUBLISHED_RULES, TENURED, FarmRules
from padron.functions.numbers import total, sum_columns
from padron.inbox.layouts import validate_decoded_files
from padron.operators.filters import is_illegible
from padron.operators.joins import join_lookup
from padron.operators.tables import densify
from padron.session import stash
from padron.sinks.tables import StoredTable
from padron.sources.files import source_name
from padron.sources.tables import FARM_CELLS
from padron.sources.workbooks import ENDING, decode_sheets, map_columns_by_position
from padron.streaming.upkeep import BatchHandler

_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000
_UNCOUNTED_CLASS = 0


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines. Duplicates can arrive at any time, so there is no watermark and every key stays in state."""
    return lines.dropDuplicates(["delivery_id", "row_pos"])


def aggregate_progress_by_delivery(feed: DataFrame) -> DataFrame:
    """Count total lines, illegible lines and lines over a day late by source, UTC save date and delivery."""
    saved_micros = unix_micros("saved_at")
    received_micros = unix_micros("received_at")
    lines = feed.select(
        "delivery_id",
        "row_pos",
        "source",
        date_from_unix_date(
            floor(saved_micros / _MICROSECONDS_PER_DAY).cast("int")
        ).alias("day"),
        is_illegible(map(col, MEASURES)).alias("illegible"),
        (received_micros - saved_micros > _MICROSECONDS_PER_DAY).alias("late"),
    )
    return (
        _deduplicate_lines(lines)
        .groupBy("source", "day", "delivery_id")
        .agg(
            count("*").alias("n_lines"),
            count_if("illegible").alias("illegible_lines"),
            count_if("late").alias("late_lines"),
        )
    )


def daily_progress(by_delivery: DataFrame) -> DataFrame:
    return by_delivery.groupBy("source", "day").agg(
        count("*").alias("deliveries"),
        *sum_columns("n_lines", "illegible_lines", "late_lines"),
    )


def aggregate_classes_by_delivery(
    feed: DataFrame, rules: FarmRules = PUBLISHED_RULES
) -> DataFrame:
    """Aggregate farm count and total area by delivery and size class.

    Excluded lines are retained as class 0, because a delivery with no farms still supersedes the previous one.
    """
    farms = convert_cells(
        feed.withColumn("legible", ~is_illegible(map(col, MEASURES))), rules
    )
    class_no = when(
        col("legible") & is_reportable(), rules.sizes.classify(col("area"))
    ).otherwise(_UNCOUNTED_CLASS)
    lines = farms.select(
        "delivery_id",
        "row_pos",
        "source",
        "saved_at",
        class_no.alias("class_no"),
        "area",
    )
    return (
        _deduplicate_lines(lines)
        .groupBy("source", "delivery_id", "class_no")
        .agg(
            F.max("saved_at").alias("saved_at"),
            count("*").alias("farms"),
            total("area").alias("area"),
        )
    )


def current_classes(
    by_delivery: DataFrame, rules: FarmRules = PUBLISHED_RULES
) -> DataFrame:
    """Return every size class, including empty ones, for each source's latest delivery."""
    latest_deliveries = get_latest_deliveries(by_delivery)
    reportable_classes = by_delivery.filter(col("class_no") != _UNCOUNTED_CLASS).drop(
        "saved_at"
    )
    latest_classes = join_lookup(
        reportable_classes,
        latest_deliveries,
        latest_deliveries.columns,
        "left_semi",
        spread_by=["class_no"],
    )
    dense_classes = densify(
        latest_classes, latest_deliveries, class_no=rules.sizes.numbers
    )
    return dense_classes.select("source", "class_no", "delivery_id", "farms", "area")


def make_ingest_handler(
    farms_table: StoredTable,
    files_table: StoredTable,
    rules: FarmRules = PUBLISHED_RULES,
) -> BatchHandler:
    """Return a batch handler that appends normalised, filtered farms and a status row per workbook, even if rejected."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pages = stash(decode_sheets(batch_df))
        farms_table.upsert(
            apply_funnel(
                normalize_farms(map_columns_by_position(pages, FARM_CELLS), rules),
                rules,
            ),
            batch_id,
        )
        counts = (
            farms_table.written_in(batch_id)
            .groupBy("source")
            .agg(
                count("*").alias("clean_rows"),
                count_if(col("last_step") >= TENURED).alias("tenure_rows"),
                count_if(col("last_step") >= CULTIVATED).alias("cultivated_rows"),
            )
        )
        validation_results = validate_decoded_files(pages).withColumns(
            {"source": source_name(ENDING), "raw_rows": col("n_rows")}
        )
        count_columns = (
            when(col("status") == "ok", coalesce(name, lit(0))).alias(name)
            for name in ("raw_rows", *counts.columns[1:])
        )
        files_table.upsert(
            validation_results.join(counts, "source", "left").select(
                "path", "status", *count_columns, "reason"
            ),
            batch_id,
        )

    return process_batch
