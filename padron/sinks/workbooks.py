"""Write reports as spreadsheet files on the executors.

Spark sorts the rows of each workbook, and tasks render and compress them. A large source is split into
pages that are rendered in parallel, and only the compressed pages are shuffled to the task that writes the file.
The limit of about a million rows per sheet bounds the file size; larger sources roll over into additional files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from padron.folders import Folder
from padron.functions.numbers import int_div
from padron.functions.text import normalize_case
from padron.operators.ordered import accumulate
from padron.operators.tables import create_global_group, union_tables
from padron.session import (
    settle,
    materialize_with_metrics,
    ship_package,
    stash,
    choose_num_partitions,
    task_rows,
)
from padron.sinks.pieces import CHUNK_COLUMNS, render_pieces, write_files
from padron.sinks.tables import store
from padron.sources.xlsx import MAX_ROWS

log = logging.getLogger(__name__)

MANIFEST_TABLE = "manifest"

# Maximum number of data rows per sheet, excluding the header row.
SHEET_CAPACITY = MAX_ROWS - 1

# Characters and names that some file systems reject. '~' is reserved for the suffixes this module adds.
_UNSAFE_NAME_PATTERN = (
    r'[\p{Cntrl}\\/:*?"<>|~]|\A\.|\A\z|\A(?i:con|prn|aux|nul|com\d|lpt\d)(?=\.|\z)'
)
_MAX_NAME_BYTES = 180
_TRUNCATED_NAME_CHARS = 40

# A row may be rendered for several sheets, so the page size is a fraction of the per-task row limit.
_PAGES_PER_TASK = 4

# Running totals over a workbook's pages are computed in bands of 2 ** 17 pages.
_BAND_BITS = 17

# The fixed overhead of writing a file is roughly the cost of rendering this many rows.
_ROWS_PER_FILE = 1_000

_MAX_LOGGED_PARTS = 100


class SheetOverflowError(ValueError):
    """Raised when a sheet exceeds the row limit and its workbook may not be split into multiple files."""


@dataclass(frozen=True, eq=False)
class Grid:
    """A DataFrame with its column layout and row order on a sheet.

    Each entry of ``columns`` is the name of a string or numeric column, or a pair of a numeric column and
    a fallback string column used when the number is null. The last entry may be a numeric array, which expands
    to one cell per element. Set ``small`` to skip counting rows when each workbook is known to have only
    a few, such as one per size class.
    """

    rows: DataFrame
    columns: Sequence[str | tuple[str, str]]
    order_by: str
    small: bool = False


@dataclass(frozen=True, eq=False)
class Sheet:
    """A worksheet containing the grid rows that match ``where``. Sheets of the same grid share one shuffle.

    ``headings`` is a fixed list, or an array expression evaluated against the workbooks DataFrame.
    """

    name: str
    headings: Sequence[str] | Column
    grid: Grid
    where: Column | bool = True


def assign_file_stems(
    workbooks: DataFrame, key: str, suffix: str = "", subfolder: Column | None = None
) -> DataFrame:
    """Add a ``stem`` column: the workbook's path without its extension, built from the key and the suffix.

    A key that is not a safe file name, or that differs from another only in case or Unicode form,
    is sanitized and disambiguated with a hash.
    """
    name = col(key)
    directory = lit(None).cast("string") if subfolder is None else subfolder
    sanitized = regexp_replace(name, _UNSAFE_NAME_PATTERN, "_")
    safe_name = when(octet_length(sanitized) <= _MAX_NAME_BYTES, sanitized).otherwise(
        substring(sanitized, 1, _TRUNCATED_NAME_CHARS)
    )
    name_count = count("*").over(Window.partitionBy(directory, "_caseless"))
    hash_suffix = when(
        (safe_name != name) | (name_count > 1), substring(sha2(name, 256), 1, 16)
    )
    stem = concat_ws(
        "/", directory, concat(concat_ws("~", safe_name, hash_suffix), lit(suffix))
    )
    return (
        workbooks.withColumn("_caseless", normalize_case(name))
        .withColumn("stem", stem)
        .drop("_caseless")
    )


def _is_text(grid: Grid, name: str) -> bool:
    return isinstance(grid.rows.schema[name].dataType, StringType)


def _cell_arrays(grid: Grid) -> list[Column]:
    """Return the grid's cells as a text array and a numeric array, both indexed by column position."""
    text_exprs = []
    number_exprs = []
    trailing_array = "array()"
    for column in grid.columns:
        if isinstance(column, tuple):
            number_exprs.append(f"`{column[0]}`")
            text_exprs.append(f"if(`{column[0]}` IS NULL, `{column[1]}`, NULL)")
        elif isinstance(grid.rows.schema[column].dataType, ArrayType):
            trailing_array = f"`{column}`"
        else:
            text_exprs.append(f"`{column}`" if _is_text(grid, column) else "NULL")
            number_exprs.append("NULL" if _is_text(grid, column) else f"`{column}`")
    return [
        expr(f"CAST(array({', '.join(text_exprs)}) AS array<string>) AS _texts"),
        expr(
            f"concat(CAST(array({', '.join(number_exprs)}) AS array<double>), {trailing_array}) AS _numbers"
        ),
    ]


def _count_sheet_rows(
    rows: DataFrame, keys: Sequence[str], filters: dict[int, Column]
) -> DataFrame:
    """Return the row count ``n`` for each combination of ``keys`` and ``_sheet``."""
    counts = (
        struct(lit(sheet_no).alias("_sheet"), count_if(predicate).alias("n"))
        for sheet_no, predicate in filters.items()
    )
    return (
        rows.groupBy(*keys)
        .agg(array(*counts).alias("counts"))
        .select(*keys, inline("counts"))
    )


def _collect_size_stats(counts: DataFrame, by: Sequence[str]) -> tuple[int, int, dict]:
    """Return the total row count, the largest sheet's row count, and the key of that sheet's workbook."""
    sheet_counts = counts.groupBy(*by, "_sheet").agg(F.sum("n").alias("n"))
    total_rows, largest = sheet_counts.agg(F.sum("n"), F.max(struct("n", *by))).first()
    return (
        (total_rows, largest[0], dict(zip(by, largest[1:])))
        if total_rows
        else (0, 0, {})
    )


def _paginate(
    grid: Grid, by: Sequence[str], filters: dict[int, Column], page_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the grid's rows with a ``_page`` column, and the row counts per page and sheet."""
    rows, position_column = grid.rows, grid.order_by
    if _is_text(grid, position_column):
        rows = stash(
            rows.orderBy(*by, position_column).withColumn(
                "_place", monotonically_increasing_id()
            )
        )
        position_column = "_place"
    rows = rows.withColumn(
        "_page", shiftright(col(position_column).cast("long"), page_bits)
    )
    return rows, settle(_count_sheet_rows(rows, [*by, "_page"], filters))


def _build_page_markers(
    page_counts: DataFrame, by: Sequence[str], page_bits: int, capacity: int | None
) -> DataFrame:
    """Build a marker row per page and sheet, with its ``volume`` and the ``_number`` of the preceding sheet row.

    If ``capacity`` is set, sheets that exceed it are split into volumes at page boundaries.
    """
    volume, sheet_keys = lit(0), [*by, "_sheet"]
    if capacity:
        page_counts = accumulate(
            page_counts,
            ["n"],
            sheet_keys,
            ["_page"],
            [lambda page: shiftright(page, _BAND_BITS)] * 2,
        )
        effective_capacity = capacity - 2**page_bits + 1
        volume = when(
            col("n_all") > capacity, int_div(col("n_before"), effective_capacity)
        ).otherwise(0)
    page_offsets = accumulate(
        page_counts.filter("n > 0").withColumn("volume", volume),
        ["n"],
        [*sheet_keys, "volume"],
        ["_page"],
        (),
    )
    row_number = (col("n_before") + 1).alias("_number")
    return settle(
        page_offsets.select(
            *by, "volume", "_page", array("_sheet").alias("_sheets"), row_number
        )
    )


def _warn_split_workbooks(manifest: DataFrame, folder: Folder) -> None:
    parts = [
        row["file"]
        for row in manifest.filter("volume > 0").orderBy("file").take(_MAX_LOGGED_PARTS)
    ]
    log.warning(
        "Some workbooks in %s have more rows than a sheet holds, and continue in %s. The manifest lists every part.",
        folder.uri,
        ", ".join(parts),
    )


def _plan_volumes(
    workbooks: DataFrame, by: Sequence[str], markers: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per output file, with its ``volume`` number and ``file`` name."""
    last_volume = F.max("volume").alias("_last")
    if not markers:
        workbooks = workbooks.withColumn("_last", lit(0))
    elif by:
        workbooks = workbooks.join(
            union_tables(*markers).groupBy(*by).agg(last_volume), list(by), "left"
        )
    else:
        workbooks = workbooks.withColumn(
            "_last", union_tables(*markers).agg(last_volume).scalar()
        )
    volume = col("volume")
    file_name = concat(
        concat_ws("~part", "stem", when(volume > 0, volume + 1)), lit(".xlsx")
    )
    volume_numbers = sequence(lit(0), coalesce("_last", lit(0)).cast("long"))
    return (
        workbooks.withColumn("volume", explode(volume_numbers))
        .withColumn("file", file_name)
        .drop("_last", "stem")
    )


def _build_header_rows(volumes: DataFrame, sheets: Sequence[Sheet]) -> DataFrame:
    """Build the header row for every sheet of every file. It also serves as the marker for unpaginated rows."""
    headers = (
        (
            sheet.headings
            if isinstance(sheet.headings, Column)
            else lit(list(sheet.headings))
        )
        for sheet in sheets
    )
    return volumes.select(
        "*", posexplode(array(*headers)).alias("_sheets", "_texts")
    ).withColumns(
        {
            "_sheets": array("_sheets"),
            "_number": lit(1).cast("long"),
            "_page": lit(None).cast("long"),
        }
    )


def _encode(
    rows: DataFrame,
    by: Sequence[str],
    book_columns: Sequence[str],
    sheet_names: Sequence[str],
    folder: Folder,
    tasks: int,
    paged: bool,
) -> DataFrame:
    """Sort, render and write the rows, and return the manifest. Without pagination, one task handles a whole file."""
    sort_columns = [name for name in ("_position", "_label") if name in rows.columns]
    # Markers sort before data rows. Unpaginated rows must follow the first volume's headers, so volumes sort descending.
    sorted_rows = (
        rows.repartition(tasks, *by, "_page")
        .sortWithinPartitions(
            *by, "_page", col("volume").desc_nulls_last(), *sort_columns
        )
        .drop(*sort_columns)
    )
    labels = [*book_columns, "_page"]
    render = partial(render_pieces, n_sheets=len(sheet_names), by=by, labels=labels)
    write = partial(
        write_files, folder=folder, sheet_names=sheet_names, book_columns=book_columns
    )
    manifest_schema = StructType([*sorted_rows.select(*book_columns).schema]).add(
        "bytes", "long"
    )
    if not paged:
        return sorted_rows.mapInArrow(
            lambda batches: write(render(batches)), manifest_schema
        )
    chunk_columns = (
        lit(None).cast(data_type).alias(name)
        for name, data_type in CHUNK_COLUMNS.items()
    )
    chunk_schema = sorted_rows.select(*labels, *chunk_columns).schema
    return (
        sorted_rows.mapInArrow(render, chunk_schema)
        .repartition(tasks, *by, "volume")
        .sortWithinPartitions(*by, "volume", "_page", "_number")
        .mapInArrow(write, manifest_schema)
    )


def write_workbooks(
    workbooks: DataFrame,
    by: Sequence[str],
    sheets: Sequence[Sheet],
    folder: Folder,
    split: bool = True,
    capacity: int = SHEET_CAPACITY,
) -> DataFrame:
    """Write ``<stem>.xlsx`` for each row of ``workbooks``, using the grid rows that match it on ``by``.

    Every workbook contains all sheets, with headers even if they are empty. A sheet with more rows than
    ``capacity`` rolls over into ``<stem>~part2.xlsx`` and so on, with a warning; if ``split`` is false, it raises
    :class:`SheetOverflowError` before anything is written. Returns the manifest, which is also stored in
    the folder: the rows of ``workbooks`` with each file's zero-based ``volume``, ``file`` name and ``bytes``.
    """
    spark = workbooks.sparkSession
    page_bits = (
        max(min(task_rows(spark), capacity) // _PAGES_PER_TASK, 1).bit_length() - 1
    )
    data_rows = []
    markers = []
    total_rows = 0
    has_overflow = False
    for grid in dict.fromkeys(sheet.grid for sheet in sheets):
        filters = {
            sheet_no: lit(sheet.where)
            for sheet_no, sheet in enumerate(sheets)
            if sheet.grid is grid
        }
        # Paginating on a numeric sort key is free, so a single aggregation gives both page and sheet row counts.
        paginated = (
            None
            if grid.small or _is_text(grid, grid.order_by)
            else _paginate(grid, by, filters, page_bits)
        )
        n_rows, max_sheet_rows, key = (
            (0, 0, {})
            if grid.small
            else _collect_size_stats(
                (
                    paginated[1]
                    if paginated
                    else _count_sheet_rows(grid.rows, by, filters)
                ),
                by,
            )
        )
        total_rows = total_rows + n_rows
        has_overflow = has_overflow or max_sheet_rows > capacity
        if has_overflow and not split:
            raise SheetOverflowError(
                f"{key} has {max_sheet_rows:,} rows, but a sheet holds {capacity + 1:,} with its headings"
            )
        rows, keys = grid.rows, by
        if max_sheet_rows > 2**page_bits:
            rows, page_counts = paginated or _paginate(grid, by, filters, page_bits)
            keys = [*by, "_page"]
            markers.append(
                _build_page_markers(
                    page_counts,
                    by,
                    page_bits,
                    capacity if max_sheet_rows > capacity else None,
                )
            )
        sort_key = col(grid.order_by).alias(
            "_label" if _is_text(grid, grid.order_by) else "_position"
        )
        target_sheets = array(
            *(when(predicate, sheet_no) for sheet_no, predicate in filters.items())
        ).alias("_sheets")
        data_rows.append(
            rows.select(*keys, sort_key, target_sheets, *_cell_arrays(grid))
        )

    if by and not total_rows:
        workbooks, metrics = materialize_with_metrics(workbooks, files=count("*"))
        total_rows = metrics["files"] * _ROWS_PER_FILE
    ship_package(spark)
    volumes = _plan_volumes(workbooks, by, markers)
    combined_rows = union_tables(
        _build_header_rows(volumes, sheets), *markers, *data_rows
    )
    sheet_names = [sheet.name for sheet in sheets]
    num_partitions = (
        choose_num_partitions(spark, total_rows // SHEET_CAPACITY)
        if by or markers
        else 1
    )
    manifest = _encode(
        combined_rows,
        by,
        volumes.columns,
        sheet_names,
        folder,
        num_partitions,
        paged=bool(markers),
    )
    manifest = store(manifest, folder, MANIFEST_TABLE)
    if has_overflow:
        _warn_split_workbooks(manifest, folder)
    return manifest


def write_report_by(
    groups: DataFrame, key: str, sheets: Sequence[Sheet], folder: Folder
) -> DataFrame:
    """Write ``<key>.xlsx`` for each row of ``groups``."""
    return write_workbooks(assign_file_stems(groups, key), [key], sheets, folder)


def write_report(stem: str, sheets: Sequence[Sheet], folder: Folder) -> DataFrame:
    """Write all rows to a single workbook, ``<stem>.xlsx``."""
    workbooks = create_global_group(sheets[0].grid.rows.sparkSession).withColumn(
        "stem", lit(stem)
    )
    return write_workbooks(workbooks, [], sheets, folder)
