"""End-to-end jobs from raw files to output workbooks.

``input_dir`` contains the raw files: directly, in the subfolder the job expects, or packed into a table.
Invalid files are recorded in the ``rejected_files`` table and do not fail the job. Workbooks are written
to an edition of ``output_dir``, which defaults to a new scratch folder; see :mod:`padron.plans.editions`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from padron.farms.reread import disagreements, summary_from_workbooks
from padron.farms.rules import CULTIVATED, POPULATIONS, PUBLISHED_RULES, FarmRules
from padron.folders import Folder, Location
from padron.functions.numbers import coerce_numeric
from padron.inbox.layouts import (
    FARMS,
    PARCEL_VARIANTS,
    PARCELS,
    PERSON_HEADINGS,
    POPULATION,
    ingest_workbooks,
    write_rejected_files,
)
from padron.land.holdings import publish_landholding
from padron.legacy.normalize import VERSIONS
from padron.plans.editions import CURRENT, Edition, get_current_edition
from padron.plans.farm_stages import CurrentCensus
from padron.plans.legacy_stages import LegacyCensus
from padron.population import reports as demography
from padron.rolls.families import (
    Rolls,
    compute_family_sizes,
    label_lines,
    aggregate_by_label,
)
from padron.rolls.queries import roll_csv_scan
from padron.session import resolve_output_folder, stash
from padron.sinks.tables import store
from padron.sources import rolls
from padron.sources.files import read_inbox
from padron.sources.finished import WorkbookCatalog
from padron.sources.tables import ROLL_CELLS
from padron.sources.workbooks import conform_variants, filter_workbook_files

log = logging.getLogger(__name__)

_MAX_REPORTED_ERRORS = 20


def farm_census_run(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    rules: FarmRules = PUBLISHED_RULES,
) -> DataFrame:
    """Run all four stages on raw farm workbooks and return the regional report. Resumes an interrupted run."""
    files = read_inbox(spark, input_dir, "workbooks", FARMS)
    census = CurrentCensus(rules)
    edition = Edition.of_files(
        resolve_output_folder(spark, output_dir, "farm_census"), files, census
    )
    return census.run(spark, lambda folder: census.land(files, folder), edition)


def legacy_census_run(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    versions: Sequence[int] = VERSIONS[-1:],
) -> DataFrame:
    """Run all four stages on legacy farm sheets and write every workbook. Resumes an interrupted run.

    Reads the ``legacy_headers`` and ``legacy_rows`` tables, falling back to raw workbooks.
    """
    census = LegacyCensus(tuple(versions))
    output = resolve_output_folder(spark, output_dir, "legacy_census")
    if Folder.at(spark, input_dir).has("legacy_rows.parquet"):
        raw = census.read_raw(spark, input_dir)
        return census.run(
            spark,
            lambda _: raw,
            Edition.of(output, raw.sources, raw.rows, settings=census),
        )

    files = filter_workbook_files(read_inbox(spark, input_dir, "workbooks", FARMS))
    return census.run(
        spark,
        lambda folder: census.land(files, folder),
        Edition.of_files(output, files, census),
    )


def _load_output_workbooks(spark: SparkSession, input_dir: Location) -> WorkbookCatalog:
    """Return the workbook catalog for a folder, or for its current edition if it is the output of a full run."""
    folder = Folder.at(spark, input_dir)
    return WorkbookCatalog.at(
        spark, get_current_edition(spark, folder) if folder.has(CURRENT) else folder
    )


def _aggregate_regional(summary: DataFrame, folder: Folder) -> DataFrame:
    if not store(disagreements(summary), folder, "disagreements").isEmpty():
        log.warning(
            "Some district and funnel workbooks count different farms; see disagreements in %s",
            folder.uri,
        )
    return CurrentCensus().regional_stage(summary, folder)


def farm_workbook_totals(
    spark: SparkSession, input_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Rebuild the regional report from the funnel and district workbooks found anywhere under ``input_dir``.

    To avoid totals that omit a district, the job fails with the reasons if a workbook is duplicated, is
    missing its funnel or district counterpart, or has an invalid sheet, label or value.
    """
    folder = resolve_output_folder(spark, output_dir, "farm_workbook_totals")
    summary, errors = summary_from_workbooks(_load_output_workbooks(spark, input_dir))
    write_rejected_files(errors, folder)
    if first_errors := errors.orderBy("path", "reason").take(_MAX_REPORTED_ERRORS):
        raise ValueError("; ".join(f"{path} {reason}" for path, reason in first_errors))
    return _aggregate_regional(summary, folder)


def farm_corrected_rerun(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    stage: int = 1,
) -> DataFrame:
    """Run a single farm stage on a folder of workbooks, to propagate manual corrections downstream.

    Stage 1 reads raw workbooks, and stages 2 and 3 read the previous stage's. Stage 4 reads the stage 2
    and 3 workbooks found anywhere under the folder, and also counts the cultivated farms. Sheets are
    read as is. Invalid workbooks are reported and their districts are skipped.
    """
    if stage not in (1, 2, 3, 4):
        raise ValueError(f"The stages are 1 to 4, not {stage}")
    census = CurrentCensus()
    folder = resolve_output_folder(spark, output_dir, "farm_stage")
    if folder == Folder.at(spark, input_dir):
        raise ValueError("A stage must not write into the folder that it reads")
    if stage == 1:
        return census.normalize_stage(
            census.land(read_inbox(spark, input_dir, "workbooks", FARMS), folder),
            folder,
        )
    catalog = _load_output_workbooks(spark, input_dir)
    if stage == 2:
        return census.filter_stage(census.farms_on(catalog, folder), folder)[0]
    if stage == 3:
        return census.district_stage(census.funnel_on(catalog, folder), folder)
    summary, errors = summary_from_workbooks(catalog, POPULATIONS)
    write_rejected_files(errors, folder)
    cultivated = (
        summary.filter(col("population") == CULTIVATED)
        .groupBy("class_no")
        .agg(F.sum("farms").alias("cultivated_farms"))
    )
    # One row per size class is small enough to broadcast.
    return (
        _aggregate_regional(summary, folder)
        .join(broadcast(cultivated), "class_no", "left")
        .fillna(0, ["cultivated_farms"])
    )


def landholding_workbook_run(
    spark: SparkSession, input_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Convert each raw 1914 register workbook, in either header variant, to a landholding workbook."""
    files = read_inbox(spark, input_dir, "workbooks", PARCELS)
    edition = Edition.of_files(
        resolve_output_folder(spark, output_dir, "landholding"), files
    )
    ingested = ingest_workbooks(files, edition.folder)
    report = publish_landholding(
        conform_variants(ingested.pages, PARCEL_VARIANTS),
        ingested.sources,
        edition.folder,
    )
    edition.publish()
    return report


def demography_workbook_run(
    spark: SparkSession, input_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Build the district and overall workbooks from raw population workbooks, and return the minors table."""
    files = read_inbox(spark, input_dir, "workbooks", POPULATION)
    edition = Edition.of_files(
        resolve_output_folder(spark, output_dir, "demography"), files
    )
    rural = demography.rural_people(
        conform_variants(
            ingest_workbooks(files, edition.folder).pages, [PERSON_HEADINGS]
        )
    )
    minors, counts = demography.build_district_tables(rural)
    minors = store(minors, edition.folder, "minors")
    demography.write_district_workbooks(minors, counts, edition.folder / "districts")
    demography.write_overall_workbook(
        minors, demography.roll_up_frequencies(counts), edition.folder
    )
    edition.publish()
    return minors


def family_csv_run(
    spark: SparkSession, input_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Read raw CSV rolls in line order, rebuild their families, and report size and mean age per family name."""
    return compute_family_sizes(
        Rolls.of(stash(roll_csv_scan(spark, input_dir, output_dir)))
    )


def roll_file_run(
    spark: SparkSession, path: Location, output_dir: Location | None = None
) -> DataFrame:
    """Read one CSV roll of any size, and label every person in it with a family.

    The size and mean age per family name are stored as ``families``. A rejected file produces no rows.
    """
    file = Folder.at(spark, path)
    folder = resolve_output_folder(spark, output_dir, "roll_file_run")
    if not (file.as_file() and file.uri.endswith(rolls.EXTENSION)):
        raise FileNotFoundError(f"{file.uri} is not a {rolls.EXTENSION} file")
    people = store(
        label_lines(stash(roll_csv_scan(spark, file, folder))), folder, "people"
    )
    store(
        aggregate_by_label(people.withColumn("age", coerce_numeric(col("age")))),
        folder,
        "families",
    )
    return people.select("line_no", *ROLL_CELLS, "family")
