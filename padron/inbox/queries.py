"""Jobs that process the raw spreadsheet files.

``data_dir`` contains either the ``workbooks`` table or the individual files in their folders. Jobs write
any output to ``output_dir``, which defaults to a new temporary folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from padron.farms.funnel import describe_sheet
from padron.farms.rules import FUNNEL_SHEETS
from padron.farms.workbooks import DATA_SHEET
from padron.folders import Location
from padron.inbox.layouts import (
    PARCEL_VARIANTS,
    PARCELS,
    ingest_status,
    ingest_workbooks,
    write_rejected_files,
)
from padron.inbox.profile import TRANSCRIBED_TABLES, profile_cells
from padron.operators.headings import assign_columns
from padron.session import resolve_output_folder
from padron.sinks.tables import store
from padron.sinks.workbooks import Grid, Sheet, assign_file_stems, write_workbooks
from padron.sources.files import read_inbox
from padron.sources.tables import FARM_CELLS, read_table, get_distinct_sources
from padron.sources.workbooks import (
    conform_variants,
    read_sheet,
    read_manifest_workbooks,
    list_sheets,
)


def workbook_scan(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Materialize the first sheet of every workbook as one table of raw rows, so that it is decoded only once."""
    raw_rows = read_sheet(read_inbox(spark, data_dir, "workbooks"))
    return store(
        raw_rows, resolve_output_folder(spark, output_dir, "workbook_scan"), "raw_rows"
    )


def workbook_named_sheet(
    spark: SparkSession, data_dir: Location, sheet: str = "Revisión"
) -> DataFrame:
    """Read the named sheet from every workbook that has it. Defaults to the sheet of rows flagged for review."""
    return read_sheet(read_inbox(spark, data_dir, "workbooks"), sheet)


def workbook_sheet_catalog(
    spark: SparkSession, data_dir: Location, max_sheets: int = len(FUNNEL_SHEETS)
) -> DataFrame:
    """List each workbook's first ``max_sheets`` sheets with row counts, and descriptions for filter funnel sheets."""
    catalog = list_sheets(read_inbox(spark, data_dir, "workbooks"), max_sheets)
    return catalog.withColumn("description", describe_sheet(col("sheet")))


def workbook_ingest_status(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Report whether each file is loaded, ignored or rejected, and record the rejected files with their reasons."""
    folder = resolve_output_folder(spark, output_dir, "workbook_ingest_status")
    status = store(
        ingest_status(read_inbox(spark, data_dir, "workbooks")), folder, "status"
    )
    write_rejected_files(
        status.filter("status IN ('unreadable', 'bad_layout')"), folder
    )
    return status


def parcel_header_conformance(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Conform both header variants of the 1914 register to one schema, and report workbooks that match neither."""
    files = read_inbox(spark, data_dir, "workbooks", PARCELS)
    ingested = ingest_workbooks(
        files, resolve_output_folder(spark, output_dir, "parcel_header_conformance")
    )
    return conform_variants(ingested.pages, PARCEL_VARIANTS)


def workbook_export_roundtrip(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Export each district's raw farm returns as one workbook, then read the written rows back.

    Transcribers need each district in one sheet, so a district that exceeds the row limit is rejected, not split.
    """
    folder = resolve_output_folder(spark, output_dir, "workbook_export")
    returns = read_table(spark, data_dir, "farm_returns")
    sheet = Sheet(DATA_SHEET, FARM_CELLS, Grid(returns, FARM_CELLS, "row_pos"))
    manifest = write_workbooks(
        assign_file_stems(get_distinct_sources(returns), "source"),
        ["source"],
        [sheet],
        folder,
        split=False,
    )
    exported = read_manifest_workbooks(manifest, folder, "source")
    return exported.select(
        "source",
        col("row_pos").alias("line_no"),
        *assign_columns(col("cells"), FARM_CELLS),
    )


def transcription_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Profile every column of every transcribed source, to show which are empty, illegible or mix numbers with text."""
    return profile_cells(
        {name: read_table(spark, data_dir, name) for name in TRANSCRIBED_TABLES}
    )
