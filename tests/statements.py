"""Map each job that can be expressed in SQL to its equivalent query."""

from padron.farms import queries as farms
from padron.farms import sql as farms_sql
from padron.inbox import queries as inbox
from padron.inbox import sql as inbox_sql
from padron.land import queries as land
from padron.land import sql as land_sql
from padron.legacy import queries as legacy
from padron.legacy import sql as legacy_sql
from padron.linkage import queries as linkage
from padron.linkage import sql as linkage_sql
from padron.plans import queries as plans
from padron.population import queries as population
from padron.population import sql as population_sql
from padron.rolls import queries as rolls
from padron.rolls import sql as rolls_sql
from padron.streaming import queries as streaming
from padron.streaming import sql as streaming_sql

SQL_BY_JOB = {
    farms.farm_normalize: farms_sql.NORMALIZED_FARMS_SQL,
    farms.farm_filter_funnel: farms_sql.FILTER_FUNNEL_SQL,
    farms.farm_district_report: farms_sql.DISTRICT_REPORT_SQL,
    farms.farm_regional_report: farms_sql.REGIONAL_REPORT_SQL,
    farms.farm_funnel_counts: farms_sql.FUNNEL_COUNTS_SQL,
    farms.farm_size_classes: farms_sql.SIZE_CLASSES_SQL,
    farms.farm_tenure_table: farms_sql.TENURE_TABLE_SQL,
    farms.farm_area_shares: farms_sql.AREA_SHARES_SQL,
    farms.farm_cell_quantities: farms_sql.CELL_QUANTITIES_SQL,
    farms.farm_rejected_rows: farms_sql.REJECTED_ROWS_SQL,
    farms.farm_unit_audit: farms_sql.UNIT_AUDIT_SQL,
    farms.farm_consistency_checks: farms_sql.CONSISTENCY_CHECKS_SQL,
    farms.farm_area_outliers: farms_sql.AREA_OUTLIERS_SQL,
    farms.farm_corrected_units_impact: farms_sql.CORRECTED_UNITS_SQL,
    farms.farm_threshold_sensitivity: farms_sql.THRESHOLD_SENSITIVITY_SQL,
    farms.farm_mechanization_cube: farms_sql.MECHANIZATION_CUBE_SQL,
    farms.farm_crop_specialization: farms_sql.CROP_SPECIALIZATION_SQL,
    farms.farm_delivery_diff: farms_sql.DELIVERY_DIFF_SQL,
    farms.farm_delivery_upsert: farms_sql.UPDATED_RETURNS_SQL,
    farms.farm_report_refresh: farms_sql.REFRESHED_REPORT_SQL,
    farms.farm_line_history: farms_sql.LINE_HISTORY_SQL,
    farms.farm_returns_as_of: farms_sql.LATEST_RETURNS_SQL,
    plans.legacy_census_run: legacy_sql.LATEST_REGIONAL_REPORT_SQL,
    legacy.legacy_header_resolution: legacy_sql.HEADER_RESOLUTION_SQL,
    legacy.legacy_parse_errors: legacy_sql.PARSE_ERRORS_SQL,
    legacy.legacy_normalize: legacy_sql.NORMALIZED_LINES_SQL,
    legacy.legacy_filter_funnel: legacy_sql.FUNNEL_COUNTS_SQL,
    legacy.legacy_district_report: legacy_sql.DISTRICT_REPORT_SQL,
    legacy.legacy_regional_report: legacy_sql.REGIONAL_REPORT_SQL,
    legacy.farm_version_comparison: legacy_sql.VERSION_COMPARISON_SQL,
    legacy.farm_layouts_stacked: legacy_sql.STACKED_LAYOUTS_SQL,
    legacy.farm_tenure_tables_added: legacy_sql.ADDED_TENURE_TABLES_SQL,
    inbox.transcription_profile: inbox_sql.CELL_PROFILE_SQL,
    land.parcel_cleaning: land_sql.CLEAN_PARCELS_SQL,
    land.parcel_register_audit: land_sql.REGISTER_AUDIT_SQL,
    land.owner_totals: land_sql.OWNER_TOTALS_SQL,
    land.landholding_report: land_sql.LANDHOLDING_SQL,
    land.landholding_by_district: land_sql.DISTRICT_LANDHOLDING_SQL,
    land.land_concentration: land_sql.CONCENTRATION_SQL,
    land.land_lorenz_curve: land_sql.LORENZ_CURVE_SQL,
    land.top_landowners: land_sql.TOP_LANDOWNERS_SQL,
    land.owners_across_files: land_sql.OWNERS_ACROSS_FILES_SQL,
    population.rural_minors_profile: population_sql.MINORS_PROFILE_SQL,
    population.demography_district_report: population_sql.DISTRICT_COUNTS_SQL,
    population.demography_overall_report: population_sql.OVERALL_COUNTS_SQL,
    population.population_microdata_run: population_sql.MICRODATA_SQL,
    population.rural_age_pyramid: population_sql.AGE_PYRAMID_SQL,
    population.age_heaping: population_sql.AGE_HEAPING_SQL,
    population.literacy_by_birthplace: population_sql.LITERACY_BY_BIRTHPLACE_SQL,
    rolls.roll_name_split: rolls_sql.NAME_SPLIT_SQL,
    rolls.roll_child_spans: rolls_sql.CHILD_SPANS_SQL,
    rolls.roll_family_labels: rolls_sql.FAMILY_LABELS_SQL,
    rolls.family_report: rolls_sql.FAMILY_REPORT_SQL,
    rolls.mother_fertility: rolls_sql.FERTILITY_SQL,
    rolls.household_reconstruction: rolls_sql.HOUSEHOLDS_SQL,
    rolls.roll_repeated_pages: rolls_sql.REPEATED_PAGES_SQL,
    linkage.census_size_shift: linkage_sql.SIZE_SHIFT_SQL,
    linkage.district_profile: linkage_sql.DISTRICT_PROFILE_SQL,
    linkage.holder_owner_links: linkage_sql.HOLDER_OWNER_LINKS_SQL,
    linkage.farm_holder_households: linkage_sql.HOLDER_HOUSEHOLDS_SQL,
    streaming.stream_delivery_progress: streaming_sql.DELIVERY_PROGRESS_SQL,
    streaming.stream_current_farm_summary: streaming_sql.CURRENT_SUMMARY_SQL,
    streaming.stream_landholding: land_sql.LANDHOLDING_SQL,
    streaming.stream_minors_profile: population_sql.MINORS_PROFILE_SQL,
    streaming.stream_family_labels: rolls_sql.FAMILY_LABELS_SQL,
}
