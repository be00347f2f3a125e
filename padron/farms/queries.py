"""Spark jobs for the 1895 farm returns.

Each job reads its input tables from ``data_dir``. Jobs that write output use ``output_dir``, which defaults
to a new scratch folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from padron.farms import analysis, audits, deliveries, history, models, reports
from padron.farms.funnel import filter_reportable_farms
from padron.farms.rules import MEASURES
from padron.folders import Folder, Location
from padron.plans.farm_stages import CurrentCensus
from padron.session import resolve_output_folder
from padron.sinks.tables import StoredTable, store
from padron.sources.tables import read_table

_CENSUS = CurrentCensus()


def _read_returns(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "farm_returns")


def _load_farms(spark: SparkSession, data_dir: Location) -> DataFrame:
    return _CENSUS.farms_in(spark, data_dir).rows


def _load_reportable_farms(spark: SparkSession, data_dir: Location) -> DataFrame:
    return filter_reportable_farms(_load_farms(spark, data_dir))


def farm_normalize(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Stage 1: drop blank and illegible returns, normalise tenure codes and convert all areas to hectares.

    ``data_dir`` may also be a folder of raw workbooks.
    """
    folder = resolve_output_folder(spark, output_dir, "farm_normalize")
    return _CENSUS.normalize_stage(_CENSUS.raw_in(spark, data_dir, folder), folder)


def farm_filter_funnel(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Stage 2: apply five cumulative filters to the normalised farms, retaining the population at each step.

    ``data_dir`` may also be the output of stage 1, or a folder of workbooks in that format.
    """
    folder = resolve_output_folder(spark, output_dir, "farm_filter_funnel")
    funnel_df, _ = _CENSUS.filter_stage(
        _CENSUS.farms_in(spark, data_dir, folder), folder
    )
    return funnel_df


def farm_district_report(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Stage 3: aggregate tenure counts, area, crops and machinery by district and size class.

    Results are reported with and without the crop filter.
    ``data_dir`` may also be the output of stage 1 or 2, or a folder of workbooks in either format.
    """
    folder = resolve_output_folder(spark, output_dir, "farm_district_report")
    summary_df = _CENSUS.district_stage(
        _CENSUS.funnel_in(spark, data_dir, folder), folder
    )
    return summary_df.select(
        "source",
        "population",
        "class_no",
        "farms",
        *reports.tenure_column_names("farms"),
        *MEASURES,
    )


def farm_regional_report(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Stage 4: aggregate farm counts, area, crops and tenure by size class across all districts.

    ``data_dir`` may also be the output of stage 1, 2 or 3.
    """
    folder = resolve_output_folder(spark, output_dir, "farm_regional_report")
    return _CENSUS.regional_stage(_CENSUS.summary_in(spark, data_dir, folder), folder)


def farm_funnel_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each district's audit sheet: the row count after each filter step, with its name and description."""
    return _CENSUS.audit(_CENSUS.funnel_in(spark, data_dir))


def farm_size_classes(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each reportable farm with its size class and the tenure counts for that class in its district."""
    return reports.attach_class_counts(_load_reportable_farms(spark, data_dir))


def farm_tenure_table(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return farm counts by tenure and the total area for each district's non-empty size classes."""
    return reports.tenure_table(_CENSUS.summary_in(spark, data_dir))


def farm_area_shares(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each size class's percentage of its district's area and of the overall area."""
    return reports.area_shares(_CENSUS.summary_in(spark, data_dir))


def farm_cell_quantities(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return non-numeric area cells, such as '10 CC', with the matching parse rule and the value in hectares."""
    return audits.audit_non_numeric_cells(_read_returns(spark, data_dir))


def farm_rejected_rows(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """List the returns excluded from the reports, with reasons, and write their raw cells to a quarantine table."""
    folder = resolve_output_folder(spark, output_dir, "farm_rejected_rows")
    quarantine_df = store(
        audits.find_rejected_returns(_read_returns(spark, data_dir)),
        folder,
        "quarantine",
    )
    return quarantine_df.select("source", "row_pos", "reason", "field")


def farm_unit_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Sum area by district and raw unit label, flagging unknown labels that silently default to hectares."""
    return audits.audit_units(_read_returns(spark, data_dir))


def farm_consistency_checks(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find returns that have more crop area than total area, contain negative values, or are duplicates."""
    return audits.find_consistency_issues(_read_returns(spark, data_dir))


def farm_area_outliers(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find farms over 100 times larger or smaller than their district's median, which suggests a unit error."""
    return audits.find_area_outliers(_read_returns(spark, data_dir))


def farm_corrected_units_impact(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count the farms that change size class when the questionable unit and fraction rules are corrected."""
    return audits.corrected_units_impact(_read_returns(spark, data_dir))


def farm_threshold_sensitivity(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count cultivated farms under different crop thresholds, with and without alfalfa."""
    return analysis.threshold_sensitivity(_load_reportable_farms(spark, data_dir))


def farm_mechanization_cube(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Aggregate machinery by district, size class and tenure, with all subtotals."""
    return analysis.mechanization_cube(_load_reportable_farms(spark, data_dir))


def farm_crop_specialization(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute each district's crop shares and their location quotients relative to the whole region."""
    return analysis.crop_specialization(_load_reportable_farms(spark, data_dir))


def farm_area_quantiles(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute farm area percentiles per district and overall, for a more granular view than the size classes."""
    return analysis.area_quantiles(_load_reportable_farms(spark, data_dir))


def farm_incomplete_allocation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate each district's counts by size class and tenure, including farms filtered out for missing either."""
    return analysis.allocate_partially_classified(_load_farms(spark, data_dir))


def farm_delivery_diff(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the rows and cells that changed between each district's first and latest transcriptions."""
    return deliveries.diff_latest_deliveries(
        _read_returns(spark, data_dir), read_table(spark, data_dir, "farm_deliveries")
    )


def farm_delivery_upsert(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Upsert deliveries into the returns table. A redelivered sheet replaces all rows for its district."""
    returns_table = deliveries.ReturnsTable(
        spark, resolve_output_folder(spark, output_dir, "farm_delivery_upsert")
    )
    returns_table.start(_read_returns(spark, data_dir))
    returns_table.merge(read_table(spark, data_dir, "farm_deliveries"))
    return returns_table.table.read()


def farm_report_refresh(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Recompute the stored summaries for districts with new deliveries, and rebuild the regional report."""
    summaries_table = deliveries.SummariesTable(
        spark, resolve_output_folder(spark, output_dir, "farm_report_refresh")
    )
    summaries_table.start(_read_returns(spark, data_dir))
    summaries_table.merge(read_table(spark, data_dir, "farm_deliveries"))
    return summaries_table.report()


def farm_line_history(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write every version of each farm row, with its validity interval, to the ``history`` table (SCD Type 2)."""
    history_df = history.build_line_history(
        _read_returns(spark, data_dir), read_table(spark, data_dir, "farm_deliveries")
    )
    return store(
        history_df,
        resolve_output_folder(spark, output_dir, "farm_line_history"),
        history.HISTORY,
    )


def farm_returns_as_of(
    spark: SparkSession, input_dir: Location, at: str = ""
) -> DataFrame:
    """Return a snapshot of the farm returns as of ``at``, or the latest snapshot by default.

    ``at`` is an ISO timestamp, interpreted as UTC unless it specifies a time zone.
    ``input_dir`` is either the output folder of :func:`farm_line_history` or a folder with that job's input tables.
    """
    as_of = datetime.fromisoformat(at) if at else None
    history_table = StoredTable(spark, Folder.at(spark, input_dir), history.HISTORY)
    return history.returns_as_of(
        (
            history_table.read()
            if history_table.versions()
            else farm_line_history(spark, input_dir)
        ),
        as_of,
    )


def farm_tenure_imputation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Impute tenure from area, crops and machinery for the farms that the tenure filter would drop."""
    return models.impute_tenure(_load_farms(spark, data_dir))


def farm_area_imputation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Impute missing or invalid farm areas from crops and machinery."""
    return models.impute_area(_read_returns(spark, data_dir))


def farm_typology(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Cluster the reportable farms into five types by crop mix."""
    return models.cluster_by_crop_mix(_load_reportable_farms(spark, data_dir))
