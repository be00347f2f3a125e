"""Read back a stage's output workbooks, which may since have been manually edited, added or removed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    size,
    unix_micros,
    when,
    zeroifnull,
)

from padron.folders import Folder
from padron.operators.joins import join_lookup
from padron.operators.tables import union_tables
from padron.session import settle, stash
from padron.sinks.tables import StoredTable
from padron.sinks.workbooks import MANIFEST_TABLE, SHEET_CAPACITY
from padron.sources.files import fetch_contents, list_files
from padron.sources.workbooks import decode_sheets

_MANIFEST_COMMIT_PATTERN = (
    rf"(?s)\A(?:(.*)/)?tables/{MANIFEST_TABLE}/commits/\d+\.json\z"
)

# Matches workbooks, excluding the lock files that spreadsheet programs create for open ones.
_WORKBOOK_PATTERN = r"(?:\A|/)(?!~\$)[^/]*\.xlsx\z"


def _read_manifest_history(
    spark: SparkSession, folder: Folder, subfolder: str, committed_at: int
) -> DataFrame:
    """Return every ``path`` in any manifest version. Only current entries have a ``source`` and ``bytes``."""
    manifest_table = StoredTable(
        spark, folder / subfolder if subfolder else folder, MANIFEST_TABLE
    )
    *previous, current = map(manifest_table.written_in, manifest_table.versions())
    files = union_tables(current, *(manifest.select("file") for manifest in previous))
    source = col("source") if "source" in files.columns else lit(None).cast("string")
    path = concat_ws("/", lit(subfolder or None), "file").alias("path")
    metadata = files.groupBy(path).agg(
        F.max(source).alias("source"), F.max("bytes").alias("bytes")
    )
    return metadata.withColumn("committed", lit(committed_at))


@dataclass(frozen=True, eq=False)
class WorkbookCatalog:
    """Catalog of the workbooks under a folder, excluding stale ones written by an earlier run but not the latest."""

    folder: Folder
    files: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, folder: Folder) -> WorkbookCatalog:
        listing = settle(
            list_files(spark, folder).withColumn(
                "modified_at", unix_micros("modified_at")
            )
        )
        commits = listing.filter(col("path").rlike(_MANIFEST_COMMIT_PATTERN))
        latest_commits = (
            commits.groupBy(regexp_extract("path", _MANIFEST_COMMIT_PATTERN, 1))
            .agg(F.max("modified_at"))
            .collect()
        )
        empty = spark.createDataFrame(
            [], "path string, source string, bytes long, committed long"
        ).limit(0)
        history = union_tables(
            empty,
            *(
                _read_manifest_history(spark, folder, *commit)
                for commit in latest_commits
            ),
        )
        files = listing.filter(col("path").rlike(_WORKBOOK_PATTERN)).join(
            history, "path", "full"
        )
        return cls(
            folder, settle(files.filter("committed IS NULL OR bytes IS NOT NULL"))
        )

    def is_untouched(self) -> bool:
        """Return whether no workbook has been added, removed or modified since the latest commit."""
        return self.files.filter(
            "(size = bytes AND modified_at <= committed) IS NOT TRUE"
        ).isEmpty()

    def workbooks(self, suffix: str = "") -> DataFrame:
        """List the workbooks with ``suffix`` as ``path``, ``size``, ``place`` (subfolder), ``source`` and ``volume``."""
        pattern = (
            rf"(?s)\A(?:(.*)/)?(.*?){re.escape(suffix)}(?:~part(\d{{1,9}}))?\.xlsx\z"
        )
        subfolder, stem, part = (
            regexp_extract("path", pattern, group) for group in (1, 2, 3)
        )
        return self.files.filter(
            col("size").isNotNull() & col("path").rlike(pattern)
        ).select(
            "path",
            "size",
            subfolder.alias("place"),
            coalesce("source", stem).alias("source"),
            zeroifnull(part.try_cast("long") - 1).alias("volume"),
        )

    def open(
        self,
        workbooks: DataFrame,
        sheets: Sequence[str] = (),
        header_error: Column | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the pages of the named sheets (by default the first), and the rejected workbooks with a ``reason``.

        ``header_error`` optionally derives another rejection reason from a sheet's ``header``. Cells are read
        verbatim, so null markers are not converted to null.
        """
        files = fetch_contents(workbooks.select("path", "size").distinct(), self.folder)
        pages = stash(decode_sheets(files, sheets, missing=()))
        error = coalesce(concat(lit("cannot be read: "), "error"), lit(header_error))
        file_status = pages.groupBy("path").agg(
            F.max(error).alias("fault"), collect_set("sheet").alias("sheets")
        )
        missing_sheets = array_except(
            lit(list(sheets)).cast("array<string>"), coalesce("sheets", array())
        )
        reason = coalesce(
            "fault",
            when(
                size(missing_sheets) > 0,
                concat(lit("has no sheet "), array_join(missing_sheets, ", ")),
            ),
        )
        validated = workbooks.join(file_status, "path", "left").select(
            *workbooks.columns, reason.alias("reason")
        )
        readable_pages = join_lookup(
            pages.filter("error IS NULL"), workbooks, ["path"], spread_by=["first_pos"]
        )
        first_pos = col("volume") * SHEET_CAPACITY + col("first_pos")
        return readable_pages.withColumn("first_pos", first_pos), validated.filter(
            "reason IS NOT NULL"
        )
