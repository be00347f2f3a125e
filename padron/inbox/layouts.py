"""Expected layouts for the inbox folders, and validation of each file against them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    size,
    substring_index,
    to_json,
    when,
)

from padron.folders import Folder
from padron.operators.headings import (
    HeadingSet,
    find_matching_variant,
    find_missing_headings,
)
from padron.operators.tables import union_tables
from padron.sinks.tables import store
from padron.sources.files import is_direct_child, source_name
from padron.sources.tables import FARM_CELLS, PARCEL_CELLS, PERSON_CELLS
from padron.sources.workbooks import ENDING, decode_sheets

log = logging.getLogger(__name__)

FARMS, PARCELS, POPULATION = FOLDERS = ("farms", "parcels", "population")

# Exact headings of the source files. The 1914 register has two header variants, and the first takes precedence.
PARCEL_VARIANTS = tuple(
    dict(zip(PARCEL_CELLS, headings))
    for headings in (
        ("foto ", "N° registro", "partido", "Apellido", "Nombre", "Sup.", "prop"),
        (
            "foto ",
            "N° registro",
            "partido",
            "Propietario Apellido",
            "Nombre",
            "Superficie",
            "prop",
        ),
    )
)
PERSON_HEADINGS = dict(
    zip(
        PERSON_CELLS,
        (
            "Partido",
            "Condición",
            "Profesión",
            "Lugar de nacimiento",
            "Edad",
            "Sexo",
            "Lee y escribe",
            "Va a la escuela",
        ),
    )
)


def _folder() -> Column:
    return substring_index("path", "/", 1)


def is_expected_path() -> Column:
    """Return whether ``path`` is a workbook directly under one of the inbox folders."""
    return _folder().isin(*FOLDERS) & is_direct_child(None, ENDING)


def _missing_headings(header: Column, variants: Sequence[HeadingSet]) -> Column:
    """Return a message listing each variant's missing headings, or null if any variant matches."""
    missing = (
        to_json(find_missing_headings(header, list(variant.values())))
        for variant in variants
    )
    reason = concat(lit("missing headings: "), concat_ws(" or ", *missing))
    return when(find_matching_variant(header, variants).isNull(), reason)


def validate_decoded_files(pages: DataFrame) -> DataFrame:
    """Validate the first sheet of each decoded file against the expected layout for its folder."""
    header = col("header")
    width_error = format_string(
        f"%d columns, where a farm sheet has {len(FARM_CELLS)}", size(header)
    )
    layout_error = (
        when(_folder() == FARMS, when(size(header) > len(FARM_CELLS), width_error))
        .when(_folder() == PARCELS, _missing_headings(header, PARCEL_VARIANTS))
        .otherwise(_missing_headings(header, [PERSON_HEADINGS]))
    )
    status = when(col("error").isNotNull(), "unreadable").when(
        col("reason").isNotNull(), "bad_layout"
    )
    return (
        pages.filter("first_pos = 0")
        .withColumn(
            "reason",
            coalesce(concat(lit("not a readable workbook: "), "error"), layout_error),
        )
        .select("path", status.otherwise("ok").alias("status"), "n_rows", "reason")
    )


def _build_file_status(files: DataFrame, pages: DataFrame) -> DataFrame:
    reason = f"not a {ENDING} file directly in one of the folders {', '.join(FOLDERS)}"
    ignored_status = {"status": lit("ignored"), "reason": lit(reason)}
    return union_tables(
        validate_decoded_files(pages),
        files.filter(~is_expected_path()).select("path").withColumns(ignored_status),
    )


def ingest_status(files: DataFrame) -> DataFrame:
    """Return each file's status ('ok', 'ignored', 'unreadable' or 'bad_layout'), row count and reason."""
    return _build_file_status(
        files, decode_sheets(files.filter(is_expected_path()), with_rows=False)
    )


def write_rejected_files(rejected: DataFrame, folder: Folder) -> None:
    """Write the table of rejected files and their rejection reasons, for manual correction."""
    store(rejected, folder, "rejected_files")
    log.info(
        "Files that were left out are listed in the table rejected_files of %s",
        folder.uri,
    )


@dataclass(frozen=True, eq=False)
class IngestedWorkbooks:
    """Decoded workbooks: the ``pages`` of their first sheets, and the ``sources`` that passed validation."""

    pages: DataFrame
    sources: DataFrame


def ingest_workbooks(files: DataFrame, folder: Folder) -> IngestedWorkbooks:
    """Decode the files once into a materialized table, and report any that are ignored or rejected."""
    pages = store(decode_sheets(files.filter(is_expected_path())), folder, "pages")
    write_rejected_files(
        _build_file_status(files, pages).filter("status != 'ok'"), folder
    )
    return IngestedWorkbooks(
        pages,
        validate_decoded_files(pages)
        .filter("status = 'ok'")
        .select(source_name(ENDING).alias("source")),
    )
