"""Read spreadsheet files as DataFrames. Executors decode the files; all later steps use native Spark operations."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    posexplode,
    raise_error,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from padron.folders import Folder
from padron.operators.headings import (
    HeadingSet,
    assign_columns,
    resolve_variant_indices,
)
from padron.session import repartition_scan, ship_package
from padron.sources.files import (
    MAX_FILE_BYTES,
    NULL_MARKERS,
    is_direct_child,
    fetch_contents,
    source_name,
)
from padron.sources.xlsx import SheetCells, Workbook

ENDING = ".xlsx"

_PAGE_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("error", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet", pa.string()),
        ("header", pa.list_(pa.string())),
        ("n_rows", pa.int64()),
        ("first_pos", pa.int64()),
        ("rows", pa.list_(pa.list_(pa.string()))),
    ]
)
_EMPTY_ROWS = pa.array([], pa.list_(pa.string()))
_NULL_STRING = pa.scalar(None, pa.string())
_PAGE_CELLS = 8_192
_PAGES_PER_BATCH = 16


def _iter_sheet_pages(
    cells: SheetCells, with_rows: bool, missing: pa.Array
) -> Iterator[tuple[dict, pa.Array]]:
    """Yield the metadata and rows of each page."""
    n_rows = max(cells.height - 1, 0)
    metadata = {"header": cells.header(), "n_rows": n_rows}
    rows_to_read = n_rows if with_rows else 0
    page_size = _PAGE_CELLS // (cells.width + 1) + 1
    for start in range(0, max(rows_to_read, 1), page_size):
        count = min(page_size, rows_to_read - start)
        values = cells.grid(start + 1, start + 1 + count)
        if len(missing):
            values = pc.if_else(pc.is_in(values, missing), _NULL_STRING, values)
        offsets = pa.array(np.arange(count + 1, dtype=np.int32) * cells.width)
        yield {**metadata, "first_pos": start}, pa.ListArray.from_arrays(
            offsets, values
        )


def _iter_file_pages(
    path: str,
    content: bytes | None,
    sheet_names: Collection[str],
    first: int,
    with_rows: bool,
    missing: pa.Array,
) -> Iterator[tuple[dict, pa.Array]]:
    if content is None:
        yield {
            "path": path,
            "error": f"it has more than {MAX_FILE_BYTES:,} bytes",
            "first_pos": 0,
        }, _EMPTY_ROWS
        return
    try:
        workbook = Workbook(content)
        sheets = enumerate(workbook.sheets)
        selected = [
            (index, name)
            for index, name in sheets
            if (name in sheet_names if sheet_names else index < first)
        ]
        parsed = [(index, name, workbook.read(name)) for index, name in selected]
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can fail in the ZIP reader, decompressor or XML parser, each with its own exception types.
        yield {
            "path": path,
            "error": f"{type(error).__name__}: {error}",
            "first_pos": 0,
        }, _EMPTY_ROWS
        return
    for index, name, cells in parsed:
        for metadata, rows in _iter_sheet_pages(cells, with_rows, missing):
            yield {"path": path, "sheet_no": index, "sheet": name, **metadata}, rows


def decode_sheets(
    files: DataFrame,
    sheet_names: Collection[str] = (),
    first: int = 1,
    with_rows: bool = True,
    missing: Collection[str] = NULL_MARKERS,
) -> DataFrame:
    """Decode each file's sheets in ``sheet_names``, or its ``first`` sheets if none are named, into pages of rows.

    A page contains the sheet's ``header`` and ``n_rows``, and a slice of its ``rows`` starting at ``first_pos``, so
    headings are sent to the JVM and matched once per page. Every sheet has a page at ``first_pos`` 0.
    An unreadable file yields only that page, with an ``error``, and does not affect the other files.
    Each file is parsed once, by a single task; the XLSX row limit bounds that work.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        null_markers = pa.array(list(missing), pa.string())
        inputs = (
            (path.as_py(), content.as_py())
            for batch in batches
            for path, content in zip(*batch.columns)
        )
        pages = (
            page
            for file in inputs
            for page in _iter_file_pages(
                *file, sheet_names, first, with_rows, null_markers
            )
        )
        while page_batch := list(islice(pages, _PAGES_PER_BATCH)):
            metadata, rows = zip(*page_batch)
            nested = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, rows)]), pa.concat_arrays(rows)
            )
            yield pa.RecordBatch.from_pylist(metadata, _PAGE_SCHEMA).set_column(
                len(_PAGE_SCHEMA) - 1, "rows", nested
            )

    ship_package(files.sparkSession)
    return repartition_scan(files.select("path", "content")).mapInArrow(
        decode, from_arrow_schema(_PAGE_SCHEMA)
    )


def fail_on_corrupt_files(pages: DataFrame) -> DataFrame:
    """Pass pages through unchanged, raising an error on any corrupt file. Use when files must not be skipped."""
    read_error = raise_error(
        format_string("The workbook %s cannot be read: %s", "path", "error")
    )
    return pages.where(when(col("error").isNull(), True).otherwise(read_error))


def read_manifest_workbooks(manifest: DataFrame, folder: Folder, key: str) -> DataFrame:
    """Read ``row_pos`` and ``cells`` from the single-sheet workbooks in a manifest, each identified by its ``key``.

    These files were just written, so a corrupt one raises an error.
    """
    files = fetch_contents(
        manifest.select(col("file").alias("path"), col("bytes").alias("size"), key),
        folder,
    )
    pages = fail_on_corrupt_files(decode_sheets(files.withColumn("path", col(key))))
    return explode_pages(pages.withColumnRenamed("path", key), key)


def filter_workbook_files(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Keep only the '.xlsx' files that are direct children of an inbox folder."""
    return files.where(is_direct_child(folder, ENDING))


def explode_pages(pages: DataFrame, *columns: str) -> DataFrame:
    """Explode pages into one row per non-header sheet row, with the given page columns, ``row_pos`` and ``cells``."""
    rows = pages.select(
        *columns, "first_pos", posexplode("rows").alias("offset", "cells")
    )
    return rows.select(
        *columns, (col("first_pos") + col("offset")).alias("row_pos"), "cells"
    )


def read_sheet(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Read the raw rows of the named sheet in every workbook, defaulting to the first sheet."""
    pages = decode_sheets(
        filter_workbook_files(files), () if sheet is None else [sheet]
    )
    return explode_pages(pages, "path", "header").select(
        "path", "row_pos", "header", "cells"
    )


def list_sheets(files: DataFrame, first: int) -> DataFrame:
    """List the ``first`` sheets of every readable workbook in tab order, with their row counts."""
    pages = decode_sheets(filter_workbook_files(files), first=first, with_rows=False)
    return pages.where("error IS NULL").select("path", "sheet_no", "sheet", "n_rows")


def map_columns_by_position(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map cells to ``columns`` by position, ignoring the headings. Sheets with extra columns are skipped."""
    valid_pages = pages.where(size("header") <= len(columns)).withColumn(
        "source", source_name(ENDING)
    )
    return explode_pages(valid_pages, "source").select(
        "source", "row_pos", *assign_columns(col("cells"), columns)
    )


def split_headers_and_lines(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sheets with no fixed schema into two DataFrames: each source's ``header``, and the ``cells`` of its rows."""
    sheets = pages.where("error IS NULL").withColumn("source", source_name(ENDING))
    return sheets.where("first_pos = 0").select("source", "header"), explode_pages(
        sheets, "source"
    )


def conform_variants(pages: DataFrame, variants: Sequence[HeadingSet]) -> DataFrame:
    """Map cells to columns using the first fully matching heading set. Sheets that match none are skipped."""
    matched = resolve_variant_indices(pages, variants).withColumn(
        "source", source_name(ENDING)
    )
    columns = assign_columns(col("cells"), list(variants[0]), col("places"))
    return explode_pages(matched, "source", "variant", "places").select(
        "source", "row_pos", "variant", *columns
    )
