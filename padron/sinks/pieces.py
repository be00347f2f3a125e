"""Executor-side workbook writing: render sorted rows to compressed chunks, then assemble sorted chunks into files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from padron.folders import Folder
from padron.sinks.xlsx import CompressedChunk, compress, pack_workbook, render_rows

# Chunk columns that follow the label columns, with their Spark types. ``_number`` is the chunk's first sheet row.
CHUNK_COLUMNS = {
    "_sheet": "long",
    "_number": "long",
    "_data": "binary",
    "_crc": "long",
    "_size": "long",
}


class _SheetRenderer:
    """Renders the sorted rows of one sheet into compressed chunks, one batch at a time.

    Only marker rows have a ``_number``. A marker's labels apply to the rows that follow it, even across batches.
    """

    def __init__(self, sheet_no: int, by: Sequence[str], labels: Sequence[str]):
        self._sheet_no = sheet_no
        self._by = by
        self._labels = labels
        self._open_piece, self._last_number = [], 0

    def render(self, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Table]:
        """Return each chunk's start index in the batch, and a table of the labelled chunks."""
        indices = np.arange(len(batch))
        marker_numbers = batch["_number"].fill_null(0).to_numpy()
        starts = np.flatnonzero((marker_numbers > 0) | (indices == 0))
        offsets = np.append(starts, len(batch)).astype(np.int32)
        first_row_numbers = np.where(
            marker_numbers[starts] > 0, marker_numbers[starts], self._last_number + 1
        )
        row_numbers = indices + np.repeat(first_row_numbers - starts, np.diff(offsets))
        chunks = pa.Table.from_batches([batch.select(self._labels).take(starts)])
        if not marker_numbers[0]:
            chunks = pa.concat_tables([*self._open_piece, chunks[1:]])
        self._open_piece, self._last_number = [chunks[-1:]], row_numbers[-1]
        if (
            batch.select(self._by).take(offsets[1:] - 1).to_pydict()
            != chunks.select(self._by).to_pydict()
        ):
            raise ValueError(f"Some rows match no workbook on {list(self._by)}")

        rendered = pa.ListArray.from_arrays(
            offsets, render_rows(row_numbers, batch["_texts"], batch["_numbers"])
        )
        compressed = zip(
            *(compress(xml.as_buffer()) for xml in pc.binary_join(rendered, ""))
        )
        for name, values in zip(
            CHUNK_COLUMNS,
            (np.full(len(starts), self._sheet_no), first_row_numbers, *compressed),
        ):
            chunks = chunks.append_column(name, pa.array(values))
        return starts, chunks


def render_pieces(
    batches: Iterator[pa.RecordBatch],
    n_sheets: int,
    by: Sequence[str],
    labels: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Render each row for all its ``_sheets``. Fanning out here means it is shuffled and sent to Python only once."""
    renderers = [_SheetRenderer(sheet_no, by, labels) for sheet_no in range(n_sheets)]
    for batch in batches:
        parent_indices = pc.list_parent_indices(batch["_sheets"]).to_numpy()
        sheet_numbers = batch["_sheets"].flatten().fill_null(-1).to_numpy()
        positions, tables = [], []
        for sheet_no in np.unique(sheet_numbers[sheet_numbers >= 0]):
            row_indices = parent_indices[sheet_numbers == sheet_no]
            starts, chunks = renderers[sheet_no].render(batch.take(row_indices))
            positions.append(row_indices[starts])
            tables.append(chunks)
        if tables:
            yield from pa.concat_tables(tables).take(
                np.argsort(np.concatenate(positions))
            ).combine_chunks().to_batches()


def write_files(
    batches: Iterator[pa.RecordBatch],
    folder: Folder,
    sheet_names: Sequence[str],
    book_columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Assemble sorted chunks into files. Each file starts with a header chunk holding its name and manifest row."""

    def flush_workbook() -> None:
        content = pack_workbook(sheet_names, sheet_chunks)
        folder.publish(current_file, content)
        manifest_rows.append(manifest_row)
        file_sizes.append(len(content))

    def iter_manifest_batches() -> Iterator[pa.RecordBatch]:
        if manifest_rows:
            yield from pa.Table.from_batches(
                manifest_rows
            ).combine_chunks().append_column("bytes", [file_sizes]).to_batches()

    current_file, manifest_row, sheet_chunks, manifest_rows, file_sizes = (
        None,
        None,
        [],
        [],
        [],
    )
    for batch in batches:
        labels = batch.select(book_columns)
        for index, row in enumerate(batch.select(["file", *CHUNK_COLUMNS]).to_pylist()):
            if row["file"] not in (None, current_file):
                if current_file:
                    flush_workbook()
                current_file, manifest_row, sheet_chunks = (
                    row["file"],
                    labels.slice(index, 1),
                    [[] for _ in sheet_names],
                )
            sheet_chunks[row["_sheet"]].append(
                CompressedChunk(row["_data"], row["_crc"], row["_size"])
            )
        yield from iter_manifest_batches()
        manifest_rows, file_sizes = [], []
    if current_file:
        flush_workbook()
    yield from iter_manifest_batches()
