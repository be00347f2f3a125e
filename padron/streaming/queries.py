"""Streaming jobs.

Each job reads an inbox, or a table in ``data_dir``, as a file stream, processes new data, and returns the
stored result. Rerun it with the same ``output_dir`` to resume from its checkpoint, including after a crash.
Results are independent of arrival order and batch size, and late data is never dropped.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from padron.folders import Folder, Location
from padron.inbox.layouts import FARMS
from padron.land.holdings import label_classes
from padron.population.reports import build_minors_profile, rural_people
from padron.session import resolve_output_folder
from padron.sinks.tables import StoredTable
from padron.sources.files import fetch_contents
from padron.sources.tables import stream_table
from padron.sources.workbooks import filter_workbook_files
from padron.streaming import families, farms, inbox, land
from padron.streaming.upkeep import (
    process_available_batches,
    make_summary_handler,
    make_upsert_handler,
)


def stream_workbook_ingest(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Normalise and filter each farm workbook once as it arrives, and return the status of each file.

    Workbooks are read from the ``workbooks`` table, or as individual files in ``data_dir`` or its ``farms`` subfolder.
    """
    root = Folder.at(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir, "stream_workbook_ingest")
    files_table = StoredTable(spark, output_folder, "files")
    ingest = farms.make_ingest_handler(
        StoredTable(spark, output_folder, "farms"), files_table
    )
    if root.has("workbooks.parquet"):
        process_available_batches(
            filter_workbook_files(stream_table(spark, root, "workbooks"), FARMS),
            ingest,
            output_folder,
        )
    else:
        input_folder = root / FARMS if root.has(FARMS) else root
        path = concat(lit(f"{FARMS}/"), "path")
        file_stream = inbox.arrivals(
            spark, input_folder, col("path").rlike(r"\A[^/]*\.xlsx\z"), output_folder
        )
        process_available_batches(
            file_stream,
            lambda batch_df, batch_id: ingest(
                fetch_contents(batch_df, input_folder).withColumn("path", path),
                batch_id,
            ),
            output_folder,
        )
    return files_table.read().drop("reason")


def stream_inbox_watch(
    spark: SparkSession,
    inbox_dir: Location,
    output_dir: Location | None = None,
    watch_seconds: int = 0,
    poll_seconds: int = 60,
) -> DataFrame:
    """Validate and load each farm, parcel, population and roll file once as it arrives in the inbox.

    Polls every ``poll_seconds`` until ``watch_seconds`` have elapsed. The result lists each file with its
    total row count and the number of rows used by its dataset's reports.
    """
    root = Folder.at(spark, inbox_dir)
    output_folder = resolve_output_folder(spark, output_dir, "stream_inbox_watch")
    deadline = time.monotonic() + watch_seconds
    while True:
        process_available_batches(
            inbox.arrivals(spark, root, inbox.is_loadable(), output_folder),
            inbox.make_load_handler(root, output_folder),
            output_folder,
        )
        if time.monotonic() + poll_seconds > deadline:
            return (
                StoredTable(spark, output_folder, inbox.FILES_TABLE)
                .read()
                .drop("reason")
            )
        time.sleep(poll_seconds)


def stream_delivery_progress(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Track daily counts of saved, illegible and late lines in the transcription feed."""
    output_folder = resolve_output_folder(spark, output_dir, "stream_delivery_progress")
    daily_table = StoredTable(spark, output_folder, "days", key=["source", "day"])
    deliveries_table = StoredTable(
        spark,
        output_folder,
        "deliveries",
        key=["source", "day", "delivery_id"],
        by_source=True,
    )
    counts = farms.aggregate_progress_by_delivery(
        stream_table(spark, data_dir, "farm_deliveries")
    )
    process_available_batches(
        counts,
        make_summary_handler(daily_table, deliveries_table, farms.daily_progress),
        output_folder,
    )
    return daily_table.read()


def stream_current_farm_summary(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Update each district's size class summary as corrected sheets arrive, retracting superseded versions."""
    output_folder = resolve_output_folder(
        spark, output_dir, "stream_current_farm_summary"
    )
    summary_table = StoredTable(spark, output_folder, "summary", key=["source"])
    deliveries_table = StoredTable(
        spark,
        output_folder,
        "deliveries",
        key=["source", "delivery_id", "class_no"],
        by_source=True,
    )
    class_totals = farms.aggregate_classes_by_delivery(
        stream_table(spark, data_dir, "farm_deliveries")
    )
    process_available_batches(
        class_totals,
        make_summary_handler(summary_table, deliveries_table, farms.current_classes),
        output_folder,
    )
    return summary_table.read()


def stream_landholding(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Incrementally update the landholding table, moving owners between size classes as their totals grow."""
    output_folder = resolve_output_folder(spark, output_dir, "stream_landholding")
    classes_table = StoredTable(
        spark, output_folder, "classes", key=["source"], by_source=True
    )
    owners_table = StoredTable(
        spark, output_folder, "owners", key=["source", "owner"], by_source=True
    )
    process_available_batches(
        stream_table(spark, data_dir, "parcels"),
        land.make_holdings_handler(classes_table, owners_table),
        output_folder,
    )
    return label_classes(classes_table.read())


def stream_minors_profile(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Incrementally update each district's literacy, schooling and employment statistics for rural children."""
    output_folder = resolve_output_folder(spark, output_dir, "stream_minors_profile")
    profile_table = StoredTable(spark, output_folder, "minors", key=["district"])
    process_available_batches(
        build_minors_profile(rural_people(stream_table(spark, data_dir, "persons"))),
        make_upsert_handler(profile_table),
        output_folder,
    )
    return profile_table.read()


def stream_family_labels(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Label families as roll lines stream in, correcting earlier labels when adjacent lines arrive."""
    output_folder = resolve_output_folder(spark, output_dir, "stream_family_labels")
    labels_table = StoredTable(
        spark, output_folder, "labels", key=["source", "row_pos"]
    )
    lines_table = StoredTable(spark, output_folder, "lines", by_source=True)
    process_available_batches(
        stream_table(spark, data_dir, "roll_lines"),
        families.make_labels_handler(labels_table, lines_table),
        output_folder,
    )
    return labels_table.read()
