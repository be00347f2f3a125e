"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and becomes visible only once a small commit file references it. A job
that fails mid-write therefore leaves the table unchanged, and writing the same version again is a no-op.
A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from padron.folders import Folder
from padron.operators.joins import join_lookup
from padron.sources.tables import escape_glob_path

_VERSION_COLUMN = "_version"

# Partition column, bucket count and Parquet page row limit for upserted tables that are partitioned by source.
_BUCKET_COLUMN = "source_bucket"
_NUM_BUCKETS = 16
_PAGE_ROWS = 1_000

# Once a table has this many live commits, an upsert compacts the most recent ones to keep reads cheap.
_COMPACT_AFTER = 16


def _source_bucket() -> Column:
    return pmod(xxhash64("source"), _NUM_BUCKETS).cast("int")


@dataclass(frozen=True)
class StoredTable:
    """A versioned table stored under ``name`` in a job's output folder.

    If ``key`` is set, rows passed to :meth:`upsert` replace all stored rows with the same key.
    Otherwise, they are appended. If ``by_source`` is set, the table is partitioned by a hash of ``source``
    and sorted by source and position, so that :func:`build_source_pruning_filter` can prune most of it.
    """

    spark: SparkSession
    output: Folder
    name: str
    key: Sequence[str] = ()
    by_source: bool = False

    @property
    def _folder(self) -> Folder:
        return self.output / "tables" / self.name

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions in ascending order, limited to those below ``before`` if given."""
        filenames = (self._folder / "commits").names()
        committed_versions = sorted(
            int(name.removesuffix(".json"))
            for name in filenames
            if name.endswith(".json")
        )
        return [
            version
            for version in committed_versions
            if before is None or version < before
        ]

    def _commit_of(self, version: int) -> dict:
        return json.loads(self._folder.read(f"commits/{version}.json"))

    def _live_commits(self, before: int | None = None) -> list[dict]:
        """Return the commits in the snapshot, newest first. Each covers all versions from its ``since`` to its own."""
        commits = []
        for version in reversed(self.versions(before)):
            if not commits or version < commits[-1]["since"]:
                commits.append(self._commit_of(version))
        return commits

    def _next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _commit(self, rows: DataFrame, version: int, since: int) -> None:
        data_dir = f"{version}-{uuid.uuid4().hex}"
        observation = Observation()
        if self.by_source:
            sort_columns = [
                _BUCKET_COLUMN,
                *(
                    name
                    for name in ("source", "row_pos", "owner")
                    if name in rows.columns
                ),
            ]
            rows = (
                rows.withColumn(_BUCKET_COLUMN, _source_bucket())
                .hint("rebalance", _BUCKET_COLUMN)
                .sortWithinPartitions(*sort_columns)
            )
        writer = rows.observe(observation, count("*").alias("rows")).write
        if self.by_source:
            writer = writer.partitionBy(_BUCKET_COLUMN).option(
                "parquet.page.row.count.limit", _PAGE_ROWS
            )
        writer.parquet((self._folder / data_dir).uri)
        commit = {
            "data": data_dir,
            "since": since,
            "rows": observation.get["rows"],
            "schema": rows.schema.jsonValue(),
        }
        self._folder.publish(f"commits/{version}.json", json.dumps(commit).encode())

    def _scan(self, commits: Sequence[dict], where: Column | bool = True) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commits[0]["schema"]))
        commit_dfs = (
            reader.parquet(escape_glob_path(self._folder / commit["data"]))
            for commit in commits
        )
        return (
            reduce(DataFrame.union, commit_dfs).filter(lit(where)).drop(_BUCKET_COLUMN)
        )

    def _newest(
        self, commits: Sequence[dict], where: Column | bool = True
    ) -> DataFrame:
        """Read ``commits``, dropping rows superseded by a later version of the same key."""
        rows = self._scan(commits, where)
        if not self.key or len(commits) == 1:
            return rows
        latest_versions_df = (
            self._scan(commits[:-1], where)
            .groupBy(*self.key)
            .agg(F.max(_VERSION_COLUMN).alias("_newest"))
        )
        joined_df = join_lookup(
            rows, latest_versions_df, self.key, "left", spread_by=rows.columns
        )
        return joined_df.filter(
            col(_VERSION_COLUMN) == coalesce("_newest", _VERSION_COLUMN)
        ).select(*rows.columns)

    def read(self, before: int | None = None, where: Column | bool = True) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before`` if given.

        ``where`` is a predicate on key columns. It is pushed down to the file scan to avoid reading other keys.
        """
        if not (commits := self._live_commits(before)):
            raise FileNotFoundError(f"No table has been stored in {self._folder.uri}")
        return self._newest(commits, where).drop(_VERSION_COLUMN)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written in ``version``, excluding older rows carried over by compaction."""
        return self._scan(
            [self._commit_of(version)], col(_VERSION_COLUMN) == version
        ).drop(_VERSION_COLUMN)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        version = self._next_version()
        self._commit(
            rows.withColumn(_VERSION_COLUMN, lit(version).cast("long")),
            version,
            since=0,
        )
        return self.read()

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows`` as ``version`` (the next version by default). Do nothing if it is already committed.

        To limit write amplification, compaction extends only to the oldest commit whose newer commits
        total at least half its row count.
        """
        if version is None:
            version = self._next_version()
        elif version in self.versions():
            return
        rows = rows.withColumn(_VERSION_COLUMN, lit(version).cast("long"))
        live_commits = self._live_commits()
        since = version
        if len(live_commits) >= _COMPACT_AFTER:
            row_counts = [commit["rows"] for commit in live_commits]
            commits_to_compact = live_commits[
                : max(
                    (
                        i
                        for i, row_count in enumerate(row_counts)
                        if row_count <= 2 * sum(row_counts[:i])
                    ),
                    default=0,
                )
                + 1
            ]
            retained_df = self._newest(commits_to_compact)
            since = commits_to_compact[-1]["since"]
            if self.key:
                retained_df = join_lookup(
                    retained_df,
                    rows.select(*self.key).distinct(),
                    self.key,
                    "left_anti",
                    spread_by=retained_df.columns,
                )
            rows = rows.unionByName(retained_df)
        self._commit(rows, version, since)


def build_source_pruning_filter(changed_df: DataFrame, *range_columns: str) -> Column:
    """Build a pruning predicate for a ``by_source`` table that covers the changed rows but may also match others.

    For each affected bucket, it bounds ``source`` and ``range_columns`` by their min and max in ``changed_df``.
    """
    columns = ("source", *range_columns)
    min_max_exprs = (array(F.min(name), F.max(name)).alias(name) for name in columns)
    bounds_df = changed_df.groupBy(_source_bucket().alias(_BUCKET_COLUMN)).agg(
        *min_max_exprs
    )
    predicates = (
        reduce(
            and_,
            (col(name).between(*bounds[name]) for name in columns),
            col(_BUCKET_COLUMN) == bounds[_BUCKET_COLUMN],
        )
        for bounds in bounds_df.collect()
    )
    return reduce(or_, predicates, lit(False))


def store(rows: DataFrame, output: Folder, name: str) -> DataFrame:
    """Overwrite the table ``name`` in an output folder and return the new snapshot."""
    return StoredTable(rows.sparkSession, output, name).replace(rows)


def load(spark: SparkSession, output: Folder, name: str) -> DataFrame:
    """Read a table written by :func:`store`."""
    return StoredTable(spark, output, name).read()
