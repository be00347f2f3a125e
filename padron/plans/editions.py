"""Versioned output folders (editions) that isolate runs with different inputs.

A run writes to a subfolder named after a hash of its inputs and settings, then records that subfolder in
the ``CURRENT`` pointer file. Rerunning with the same input overwrites or resumes the same files. Changed
input creates a new edition that fully supersedes the previous one, so the current output never includes a
stale workbook for a removed input file. Old editions are not deleted automatically.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from padron import __version__
from padron.folders import Folder, Location

log = logging.getLogger(__name__)

CURRENT = "CURRENT"
FAILURE_LOG = "failures.log"
_FINISHED_MARKER = "FINISHED"


def _fingerprint_table(table: DataFrame) -> tuple:
    """Return the table's row count and an order-independent checksum of its rows."""
    return tuple(
        table.agg(
            count("*"), F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20, 0)"))
        ).first()
    )


@dataclass(frozen=True)
class Edition:
    output: Folder
    name: str

    @classmethod
    def of(cls, output: Folder, *inputs: DataFrame, settings: object = None) -> Edition:
        fingerprint = repr((__version__, settings, *map(_fingerprint_table, inputs)))
        return cls(
            output, f"edition-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
        )

    @classmethod
    def of_files(
        cls, output: Folder, files: DataFrame, settings: object = None
    ) -> Edition:
        """Return the edition for the input files, using their paths and contents but not modification times."""
        return cls.of(
            output,
            files.select("path", xxhash64("content").alias("content")),
            settings=settings,
        )

    @property
    def folder(self) -> Folder:
        return self.output / self.name

    def run_stage(self, stage: str, stage_fn: Callable[[Folder], object]) -> Folder:
        """Run ``stage_fn`` on the stage's folder unless it already finished. Failures are logged and re-raised."""
        folder = self.folder / stage
        if folder.has(_FINISHED_MARKER):
            log.info("Stage %s was finished earlier", stage)
            return folder
        try:
            stage_fn(folder)
        except Exception as error:
            self._log_failure(stage, error)
            raise
        folder.publish(_FINISHED_MARKER, b"")
        return folder

    def _log_failure(self, stage: str, error: Exception) -> None:
        message = " ".join(str(error).split())
        now = datetime.now(timezone.utc).isoformat(timespec="seconds")
        entry = (
            f"{now} {self.name} stage {stage} failed: {type(error).__name__}: {message}"
        )
        log.error(entry)
        existing_log = (
            self.output.read(FAILURE_LOG) if self.output.has(FAILURE_LOG) else b""
        )
        self.output.publish(FAILURE_LOG, existing_log + f"{entry}\n".encode())

    def publish(self) -> None:
        """Point ``CURRENT`` at this edition so that readers use it."""
        self.output.publish(CURRENT, f"{self.name}\n".encode())
        log.info("The current output is in %s", self.folder.uri)


def get_current_edition(spark: SparkSession, output_dir: Location) -> Folder:
    """Return the folder of the most recently published edition in ``output_dir``."""
    output = Folder.at(spark, output_dir)
    return output / output.read(CURRENT).decode().strip()
