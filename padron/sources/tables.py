"""Read the census tables in a data folder. Each is stored as ``<name>.parquet``, a file or a folder of files.

``source`` is the file a row was entered in and ``row_pos`` its position in that file. Cells are raw strings.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from padron.folders import Folder, Location

CROPS = ("wheat", "maize", "flax", "barley", "alfalfa")
MACHINES = (
    "ploughs",
    "reapers",
    "rakes",
    "steam_threshers",
    "steam_engines",
    "water_engines",
    "pumps",
)
FARM_CELLS = ("ward", "holder", "tenure", "area", "unit", *CROPS, *MACHINES)
PARCEL_CELLS = (
    "photo",
    "record_no",
    "district",
    "last_name",
    "first_name",
    "surface_m2",
    "prop",
)
PERSON_CELLS = (
    "district",
    "setting",
    "profession",
    "birthplace",
    "age",
    "sex",
    "literate",
    "in_school",
)
ROLL_CELLS = ("name", "sex", "marital_status", "age", "children")

FILE_SCHEMA = "path string, modified_at timestamp, content binary"


def _build_line_schema(columns: tuple[str, ...]) -> str:
    return "source string, row_pos long, " + ", ".join(
        f"{name} string" for name in columns
    )


SCHEMAS = {
    "farm_returns": _build_line_schema(FARM_CELLS),
    "farm_deliveries": f"delivery_id long, saved_at timestamp, received_at timestamp, {_build_line_schema(FARM_CELLS)}",
    "legacy_headers": "source string, header array<string>",
    "legacy_rows": "source string, row_pos long, cells array<string>",
    "parcels": _build_line_schema(PARCEL_CELLS),
    "persons": _build_line_schema(PERSON_CELLS),
    "roll_lines": _build_line_schema(ROLL_CELLS),
    "workbooks": FILE_SCHEMA,
    "roll_files": FILE_SCHEMA,
}


def escape_glob_path(folder: Folder) -> str:
    """Escape glob characters in the folder's URI so that Spark's readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.uri)


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob_path(Folder.at(spark, data_dir) / f"{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: Location, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read the table as a file stream, in micro-batches of about ``batch_bytes``."""
    # A streaming source requires a folder or a glob, and this glob matches a single file as well as a folder.
    pattern = f"{escape_glob_path(Folder.at(spark, data_dir))}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def get_distinct_sources(lines: DataFrame) -> DataFrame:
    return lines.select("source").distinct()
