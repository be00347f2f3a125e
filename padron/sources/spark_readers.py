"""Read raw files from storage that only Spark can access, such as an archive or a store that needs Hadoop's credentials.

As with any Spark file source, the driver holds the file names and the executors read the contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode

from padron.folders import Folder
from padron.hadoop import HadoopPath
from padron.sources.tables import escape_glob_path


def is_skipped_by_spark() -> Column:
    """Check whether Spark's readers would silently skip a file, based on its ``path`` and ``size``."""
    return (col("size") == 0) | col("path").rlike(r"(?:\A|/)[_.][^/]*\z|\._COPYING_\z")


def _scan(
    spark: SparkSession,
    folder: Folder,
    paths: Sequence[str],
    file_format: str,
    **options: str,
) -> DataFrame:
    """Load files with a Spark data source, adding each row's relative ``path`` and input ``split`` offset."""
    reader = spark.read.format(file_format).options(recursiveFileLookup=True, **options)
    scan = reader.load([escape_glob_path(folder / path) for path in paths])
    full_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    path = substr(full_path, lit(len(HadoopPath(spark, folder.uri).full_name) + 2))
    return scan.withColumns({"path": path, "split": col("_metadata.file_block_start")})


def read_whole_files(
    spark: SparkSession, folder: Folder, paths: Sequence[str]
) -> DataFrame:
    """Read each file as one row with its ``path`` and ``content``."""
    return _scan(spark, folder, paths, "binaryFile").select("path", "content")


def _join_split_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Concatenate the consecutive lines in each batch that belong to the same file split."""
    for batch in batches:
        paths, splits, lines = batch.columns
        key_changes = np.diff(paths.dictionary_encode().indices.to_numpy()) | np.diff(
            splits.to_numpy()
        )
        for start, stop in pairwise([0, *np.flatnonzero(key_changes) + 1, len(batch)]):
            joined = pc.binary_join(
                pa.ListArray.from_arrays([start, stop], lines), b"\n"
            )[0].as_py()
            yield (paths[start].as_py(), splits[start].as_py()), joined + b"\n"


def _split_into_chunks(blocks: Iterator[bytes], chunk_bytes: int) -> Iterator[bytes]:
    buffer = b""
    for block in blocks:
        buffer, start = buffer + block, 0
        while stop := buffer.find(b"\n", start + chunk_bytes) + 1:
            yield buffer[start:stop]
            start = stop
        buffer = buffer[start:]
    if buffer:
        yield buffer


def read_in_chunks(
    spark: SparkSession, folder: Folder, paths: Sequence[str], chunk_bytes: int
) -> DataFrame:
    """Read the ``content`` of each ``path`` in line-aligned chunks, adding a trailing newline if it is missing.

    Chunk numbers (``piece``) start at 0 in each file and are increasing but not consecutive.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, split), blocks in groupby(_join_split_lines(batches), itemgetter(0)):
            for chunk_id, content in enumerate(
                _split_into_chunks(map(itemgetter(1), blocks), chunk_bytes), split
            ):
                yield pa.record_batch(
                    {"path": [path], "piece": [chunk_id], "content": [content]}
                )

    lines = _scan(spark, folder, paths, "text", lineSep="\n").select(
        "path", "split", col("value").cast("binary")
    )
    return lines.mapInArrow(iter_chunks, "path string, piece long, content binary")
