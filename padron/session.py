"""Spark session setup, and the shared checkpoint storage that lets jobs recover from executor loss."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import xxhash64

from padron.folders import Folder, Location
from padron.hadoop import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maximum number of rows from one group (a source, name or cluster) that an operator assigns to a single task.
TASK_ROWS_KEY = "spark.padron.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Beyond this many tasks, scheduling overhead outweighs the extra parallelism.
MAX_TASKS = 100_000

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share large cell expressions, so cache their generated code across query plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The delivery streams keep state for every line, which is too much for the default in-memory state store.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
}

_shipped_app_ids: set[str] = set()
_checkpoint_paths: ContextVar[list[str]] = ContextVar("stashed")


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The defaults affect performance only, not results."""
    builder = SparkSession.builder.appName("padron").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    max_rows = int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))
    if max_rows < 2:
        raise ValueError(f"{TASK_ROWS_KEY} must be at least 2, not {max_rows}")
    return max_rows


def choose_num_partitions(spark: SparkSession, requested: int) -> int:
    """Return the ``requested`` partition count, capped at ``MAX_TASKS`` but never below the default parallelism."""
    return max(spark.sparkContext.defaultParallelism, min(requested, MAX_TASKS))


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="padron-")
    if current_dir is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named folder under the shared checkpoint directory."""
    return (
        Folder.at(spark, _get_checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(
    spark: SparkSession, output_dir: Location | None, prefix: str
) -> Folder:
    """Return the folder at ``output_dir``, or a new scratch folder if it is None."""
    return (
        create_scratch_folder(spark, prefix)
        if output_dir is None
        else Folder.at(spark, output_dir)
    )


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregated DataFrame to the shared directory, materializing it and truncating its lineage."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` with :func:`settle` and collect aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = settle(
        df.observe(observation, *(expr.alias(name) for name, expr in measures.items()))
    )
    return checkpointed_df, observation.get


def stash(df: DataFrame) -> DataFrame:
    """Materialize a row-level DataFrame as Parquet in the shared directory, so downstream scans can be pruned."""
    path = create_scratch_folder(df.sparkSession, "stash").uri
    df.write.parquet(path)
    _checkpoint_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_with_checkpoints(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in sequence, checkpointing each result with :func:`stash` and retaining only the last.

    Once a step's result is written, all earlier Parquet checkpoints created during this call are deleted.
    """
    token = _checkpoint_paths.set(paths := [])
    try:
        for step in steps:
            df = stash(step(df))
            while len(paths) > 1:
                HadoopPath(df.sparkSession, paths.pop(0)).remove()
        return df
    finally:
        _checkpoint_paths.reset(token)


def repartition_scan(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core. Spark splits by file size, which can be too coarse for costly rows."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= cores
        else df.repartition(cores, xxhash64(*df.columns))
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    already_zipped = not package_dir.is_dir()
    if already_zipped or sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "package")
    name = f"padron-{uuid.uuid4().hex}.zip"
    folder.publish(name, buffer.getvalue())
    sc.addPyFile((folder / name).uri)
    _shipped_app_ids.add(sc.applicationId)
