"""Incremental ingestion of individual inbox files, each validated and loaded once as it arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when, zeroifnull

from padron.farms.funnel import apply_funnel
from padron.farms.normalize import normalize_farms
from padron.farms.rules import TENURED
from padron.folders import Folder
from padron.inbox.layouts import (
    FARMS,
    PARCEL_VARIANTS,
    PARCELS,
    PERSON_HEADINGS,
    POPULATION,
    validate_decoded_files,
    is_expected_path,
)
from padron.land.holdings import filter_valid_parcels
from padron.operators.tables import union_tables
from padron.population.reports import rural_people
from padron.rolls.families import UNLABELLED, Rolls, label_families
from padron.session import materialize_with_metrics, stash
from padron.sinks.tables import StoredTable
from padron.sources import rolls
from padron.sources.files import is_direct_child, fetch_contents, list_files
from padron.sources.tables import FARM_CELLS, escape_glob_path
from padron.sources.workbooks import (
    ENDING,
    conform_variants,
    decode_sheets,
    map_columns_by_position,
    filter_workbook_files,
)
from padron.streaming.upkeep import BatchHandler

FILES_TABLE = "files"


def is_loadable() -> Column:
    """Return whether ``path`` points to a workbook or roll in the expected folder for its dataset."""
    return is_expected_path() | is_direct_child(rolls.ROLLS_FOLDER, rolls.EXTENSION)


def arrivals(
    spark: SparkSession, inbox: Folder, file_filter: Column, folder: Folder
) -> DataFrame:
    """Append new inbox files matching ``file_filter`` to a manifest, and return the full manifest as a stream.

    Spark's built-in file source would skip empty files and names that start with '_'. Each file is ingested
    as it is when first discovered, so move it into the inbox only after it is fully written.
    """
    manifest_dir = folder / "arrivals"
    listing = list_files(spark, inbox).filter(file_filter)
    if manifest_exists := manifest_dir.has():
        listing = listing.join(
            spark.read.schema(listing.schema).parquet(escape_glob_path(manifest_dir)),
            "path",
            "left_anti",
        )
    new_files, metrics = materialize_with_metrics(listing, files=count("*"))
    if metrics["files"] or not manifest_exists:
        new_files.write.parquet(manifest_dir.uri, mode="append")
    return spark.readStream.schema(new_files.schema).parquet(
        escape_glob_path(manifest_dir)
    )


def make_load_handler(inbox: Folder, folder: Folder) -> BatchHandler:
    """Return a batch handler that appends accepted files to their dataset's table and logs every file in ``files``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append(table_name: str, df: DataFrame) -> DataFrame:
            table = StoredTable(batch_df.sparkSession, folder, table_name)
            table.upsert(df.drop("variant"), batch_id)
            return table.written_in(batch_id)

        def count_rows_by_file(
            dataset: str, extension: str, all_rows: DataFrame, used_rows: DataFrame
        ) -> DataFrame:
            path = concat(lit(f"{dataset}/"), "source", lit(extension)).alias("path")
            metric_inputs = (("n_rows", all_rows), ("used_rows", used_rows))
            return union_tables(
                *(
                    df.groupBy(path).agg(count("*").alias(name))
                    for name, df in metric_inputs
                )
            )

        pages = stash(
            decode_sheets(fetch_contents(batch_df.filter(is_expected_path()), inbox))
        )
        roll_scan = rolls.scan_rolls(
            fetch_contents(batch_df.filter(~is_expected_path()), inbox, in_pieces=True)
        )
        farm_returns = append(
            "farm_returns",
            map_columns_by_position(filter_workbook_files(pages, FARMS), FARM_CELLS),
        )
        parcels = append(
            "parcels",
            conform_variants(filter_workbook_files(pages, PARCELS), PARCEL_VARIANTS),
        )
        persons = append(
            "persons",
            conform_variants(
                filter_workbook_files(pages, POPULATION), [PERSON_HEADINGS]
            ),
        )
        roll_lines = append("roll_lines", roll_scan.lines)
        funnel = apply_funnel(normalize_farms(farm_returns))
        labelled_lines = label_families(Rolls.of(roll_lines))
        file_stats = union_tables(
            validate_decoded_files(pages).select("path", "reason"),
            roll_scan.files,
            count_rows_by_file(
                FARMS, ENDING, farm_returns, funnel.filter(col("last_step") >= TENURED)
            ),
            count_rows_by_file(PARCELS, ENDING, parcels, filter_valid_parcels(parcels)),
            count_rows_by_file(POPULATION, ENDING, persons, rural_people(persons)),
            count_rows_by_file(
                rolls.ROLLS_FOLDER,
                rolls.EXTENSION,
                roll_lines,
                labelled_lines.filter(col("family") != UNLABELLED),
            ),
        )
        is_accepted = F.max("reason").isNull()
        count_columns = (
            when(is_accepted, zeroifnull(F.sum(name))).alias(name)
            for name in ("n_rows", "used_rows")
        )
        validation_results = file_stats.groupBy("path").agg(
            is_accepted.alias("accepted"),
            *count_columns,
            F.max("reason").alias("reason"),
        )
        files = append(FILES_TABLE, validation_results)
        append("rejected_files", files.filter("NOT accepted").select("path", "reason"))

    return process_batch
