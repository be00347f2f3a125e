"""Read an inbox of raw files as a DataFrame with one row per file: ``path``, ``modified_at`` and ``content``.

Executors list and read raw files directly. Spark's binaryFile source would silently skip empty files, names
that start with '_' or '.' and, if the JVM's locale is not UTF-8, names with accents. It is used only for
file systems that Python cannot access, and the files it would skip there are copied to the shared folder first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    lit,
    regexp_extract,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from padron.folders import Folder, Location
from padron.functions.numbers import int_div, total
from padron.hadoop import HadoopPath
from padron.operators.joins import join_lookup
from padron.operators.tables import create_global_group, union_tables
from padron.session import (
    create_scratch_folder,
    materialize_with_metrics,
    ship_package,
    choose_num_partitions,
    task_rows,
)
from padron.sources import spark_readers
from padron.sources.tables import read_table

# Whole-cell values that are treated as null in spreadsheet and CSV files.
NULL_MARKERS = frozenset(
    {
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    }
)

# Maximum size, in bytes, of a text line or record that a task may hold in memory.
RECORD_BYTES_KEY = "spark.padron.recordBytes"
DEFAULT_RECORD_BYTES = 64 * 1024 * 1024

# Maximum size of a file that is read whole, roughly the limit for a single column value.
MAX_FILE_BYTES = 2_000_000_000

# The file extension for each inbox type, and whether its files are read in chunks.
_INBOX_FORMATS = {"workbooks": (".xlsx", False), "roll_files": (".csv", True)}

_STORED_BYTES_PER_ROW = 32
_LISTING_BATCH_SIZE = 10_000

# Small files are buffered and sent to the JVM as one batch once they reach this size.
_BATCH_BYTES = 1024 * 1024

# One text chunk is too small to justify a task. Each task reads this many, holding one in memory at a time.
_CHUNKS_PER_TASK = 10

# The size is null for subfolders.
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us", "UTC"), "size": pa.int64()}
)


def is_direct_child(folder: str | None, extension: str) -> Column:
    """Check whether ``path`` has exactly the form ``<folder>/<name><extension>``. None matches any folder."""
    path = col("path")
    matches = path.rlike(r"\A[^/]+/[^/]*\z") & path.endswith(extension)
    return matches if folder is None else path.startswith(f"{folder}/") & matches


def source_name(extension: str) -> Column:
    """Extract the file name from ``path``, without its folder and extension."""
    return regexp_extract("path", rf"([^/]*){re.escape(extension)}\z", 1)


def get_task_bytes(spark: SparkSession) -> int:
    """Estimate the on-disk size of the rows that one task processes."""
    return task_rows(spark) * _STORED_BYTES_PER_ROW


def get_max_record_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(RECORD_BYTES_KEY, str(DEFAULT_RECORD_BYTES)))


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: Folder, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder in the listing with its entries."""
    for batch in batches:
        yield batch.filter(batch["size"].is_valid()).cast(_LISTING_SCHEMA)
        for path in batch["path"].filter(batch["size"].is_null()).to_pylist():
            for entries in batched(
                (root / path if path else root).walk(recursive), _LISTING_BATCH_SIZE
            ):
                yield pa.record_batch(
                    [
                        [f"{path}/{name}" if path else name for name, _ in entries],
                        [info.mtime for _, info in entries],
                        [info.size if info.is_file else None for _, info in entries],
                    ],
                    schema=_LISTING_SCHEMA,
                )


def list_files(
    spark: SparkSession, folder: Folder, recursive: bool = True
) -> DataFrame:
    """List each file's relative ``path``, ``modified_at`` and ``size``. Subfolders are listed in parallel."""
    if not folder.has():
        raise FileNotFoundError(f"There is no folder {folder.uri}")
    if not folder.is_open_to_workers():
        entries = [
            dict(zip(_LISTING_SCHEMA.names, file))
            for file in HadoopPath(spark, folder.uri).walk(recursive)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(entries, _LISTING_SCHEMA))
    ship_package(spark)
    schema = from_arrow_schema(_LISTING_SCHEMA)
    root_entry = create_global_group(spark).withColumn("path", lit("")).to(schema)
    listing = root_entry.mapInArrow(
        partial(_expand_folders, root=folder, recursive=False), schema
    )
    if recursive:
        listing = listing.repartition(choose_num_partitions(spark, 0), "path")
        listing = listing.mapInArrow(
            partial(_expand_folders, root=folder, recursive=True), schema
        )
    return listing.where("size IS NOT NULL")


def _fetch_in_python(
    listing: DataFrame, folder: Folder, in_pieces: bool, total_bytes: int
) -> DataFrame:
    spark = listing.sparkSession
    chunk_bytes = get_task_bytes(spark)
    max_record_bytes = get_max_record_bytes(spark)

    def read_content(path: str, piece: int | None = None) -> bytes:
        if piece is None:
            return folder.read(path)
        return folder.read_lines(
            path, piece * chunk_bytes, (piece + 1) * chunk_bytes, max_record_bytes
        )

    def add_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for stop, row in enumerate(batch.select(keys).to_pylist(), 1):
                contents.append(read_content(**row))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or stop == len(batch):
                    yield batch[stop - len(contents) : stop].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    keys = ["path", "piece"] if in_pieces else ["path"]
    if in_pieces:
        listing = listing.withColumn(
            "piece", explode(sequence(lit(0), int_div(col("size"), chunk_bytes)))
        )
    ship_package(spark)
    num_partitions = choose_num_partitions(
        spark, total_bytes // chunk_bytes // (_CHUNKS_PER_TASK if in_pieces else 1)
    )
    partitioned = listing.repartition(num_partitions, *keys)
    return partitioned.mapInArrow(
        add_content, StructType([*listing.schema, StructField("content", BinaryType())])
    )


def _fetch_through_spark(
    listing: DataFrame, folder: Folder, in_pieces: bool
) -> DataFrame:
    spark = listing.sparkSession
    is_skipped = spark_readers.is_skipped_by_spark()
    chunk_bytes = get_task_bytes(spark)
    needs_chunking = lit(in_pieces) & (col("size") > chunk_bytes)
    conditions = (
        is_skipped,
        ~is_skipped & ~needs_chunking,
        ~is_skipped & needs_chunking,
    )
    to_copy, to_read, to_chunk = listing.agg(
        *(collect_set(when(cond, col("path"))) for cond in conditions)
    ).first()

    staging_dir = create_scratch_folder(spark, "copies")
    for path in to_copy:
        HadoopPath(spark, (folder / path).uri).copy_to(
            HadoopPath(spark, (staging_dir / path).uri)
        )
    files = [_fetch_in_python(listing.where(is_skipped), staging_dir, in_pieces, 0)]
    if to_read:
        whole_files = join_lookup(
            spark_readers.read_whole_files(spark, folder, to_read),
            listing,
            ["path"],
            spread_by=["path"],
        )
        files.append(
            whole_files.withColumn("piece", lit(0)) if in_pieces else whole_files
        )
    if to_chunk:
        chunks = spark_readers.read_in_chunks(spark, folder, to_chunk, chunk_bytes)
        files.append(join_lookup(chunks, listing, ["path"], spread_by=["piece"]))
    return union_tables(*files)


def fetch_contents(
    listing: DataFrame, folder: Folder, in_pieces: bool = False, extension: str = ""
) -> DataFrame:
    """Add each listed file's ``content``, scaling the number of tasks with the total size.

    Files that lack the ``extension`` or are too large to read whole are not opened and get null content.
    ``in_pieces`` splits files of any size into line-aligned chunks, one per row, with ``piece`` ascending from 0.
    A line longer than :func:`get_max_record_bytes` may be truncated, but still exceeds that limit.
    """
    should_read = col("path").endswith(extension) & (
        lit(in_pieces) | (col("size") <= MAX_FILE_BYTES)
    )
    listing, metrics = materialize_with_metrics(
        listing,
        size=total(when(should_read, col("size"))),
        unread=count_if(~should_read),
    )
    if folder.is_open_to_workers():
        files = _fetch_in_python(
            listing.where(should_read), folder, in_pieces, metrics["size"]
        )
    else:
        files = _fetch_through_spark(listing.where(should_read), folder, in_pieces)
    return (
        union_tables(files, listing.where(~should_read)) if metrics["unread"] else files
    )


def read_inbox(
    spark: SparkSession, input_dir: Location, table: str, subfolder: str | None = None
) -> DataFrame:
    """Read the files of an inbox, or of one of its subfolders, with paths such as 'farms/Norte.xlsx'.

    ``input_dir`` contains either the files packed into the Parquet table ``table``, the raw files in their
    subfolders, or just the files of ``subfolder``. It may also be a single file, and may be on any file system
    that Spark can read. Without a ``subfolder``, top-level raw files are assigned to '.'. Raw files with another
    extension are listed but not opened, and raw rolls are read in chunks; see :func:`fetch_contents`.
    """
    root = Folder.at(spark, input_dir)
    if single_file := root.as_file():
        folder, name, size = single_file
        listing = create_global_group(spark).withColumns(
            {"path": lit(name), "size": lit(size)}
        )
    elif root.has(f"{table}.parquet"):
        files = read_table(spark, root, table)
        return (
            files
            if subfolder is None
            else files.where(col("path").startswith(f"{subfolder}/"))
        )
    else:
        folder = root / subfolder if subfolder and root.has(subfolder) else root
        listing = list_files(spark, folder)
    extension, in_pieces = _INBOX_FORMATS[table]
    prefix = lit(subfolder) if subfolder else when(~col("path").contains("/"), ".")
    return fetch_contents(listing, folder, in_pieces, extension).withColumn(
        "path", concat_ws("/", prefix, "path")
    )
