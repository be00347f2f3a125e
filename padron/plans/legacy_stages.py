"""The four stages of the farm census for the legacy layout, using one or both of its rule sets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    format_string,
    get,
    transform,
)

from padron.farms.reports import regional_report
from padron.farms.reread import typed_number, normalize_tenure
from padron.farms.workbooks import FARM_HEADINGS, FarmWorkbookWriter
from padron.folders import Folder, Location
from padron.inbox.layouts import validate_decoded_files, write_rejected_files
from padron.legacy.headers import (
    AREA,
    HOLDER,
    TENURE,
    UNIT,
    slice_measures,
    extract_measures,
    infer_sheet_layouts,
)
from padron.legacy.normalize import (
    LEGACY_RULES,
    VERSIONS,
    LegacyRules,
    align_cells,
    apply_legacy_funnel,
    normalize_lines,
    explode_versions,
)
from padron.legacy.reports import BY_SHEET, legacy_summary, aggregate_columns
from padron.operators.tables import create_global_group, expand_domains
from padron.plans.farm_stages import Districts, FarmCensus
from padron.sinks.tables import store
from padron.sources.tables import CROPS, read_table
from padron.sources.workbooks import (
    decode_sheets,
    split_headers_and_lines,
    filter_workbook_files,
)

_LINE_COLUMNS = ("holder", "tenure", "area", "unit", "measures")


@dataclass(frozen=True)
class LegacyCensus(FarmCensus):
    """The farm census pipeline for the legacy layout.

    Raw input consists of the sheet layouts and their rows. Each version writes to a subfolder such as ``v2``.
    """

    raw_table: ClassVar[str] = "legacy_rows"

    versions: tuple[int, ...] = VERSIONS
    rules: LegacyRules = LEGACY_RULES

    @cached_property
    def workbooks(self) -> FarmWorkbookWriter:
        headings = col("headings")
        lowercase_headings = {
            name: heading.lower() for name, heading in FARM_HEADINGS.items()
        }
        return FarmWorkbookWriter(
            line_columns=_LINE_COLUMNS,
            line_headings=headings,
            measures=("area", "measures"),
            summary_headings=concat(
                array(get(headings, HOLDER), get(headings, AREA)),
                slice_measures(headings),
            ),
            regional_headings={
                "farms": lowercase_headings["holder"],
                **lowercase_headings,
            },
            regions=("version",),
            subfolder=format_string("v%d", "version"),
        )

    def _stored(
        self, spark: SparkSession, folder: Folder, name: str
    ) -> Districts | None:
        if not (stored := super()._stored(spark, folder, name)):
            return None
        stored_versions = stored.sources.agg(collect_set("version")).first()[0]
        if stored_versions and (
            missing_versions := set(self.versions) - set(stored_versions)
        ):
            raise ValueError(
                f"{folder.uri} holds version {', '.join(map(str, sorted(stored_versions)))}, but not {min(missing_versions)}"
            )
        version_filter = col("version").isin(*self.versions)
        return Districts(
            stored.sources.filter(version_filter), stored.rows.filter(version_filter)
        )

    def read_raw(self, spark: SparkSession, data_dir: Location) -> Districts:
        layouts = infer_sheet_layouts(read_table(spark, data_dir, "legacy_headers"))
        return Districts(layouts, read_table(spark, data_dir, "legacy_rows"))

    def land(self, files: DataFrame, folder: Folder) -> Districts:
        pages = store(decode_sheets(filter_workbook_files(files)), folder, "pages")
        write_rejected_files(
            validate_decoded_files(pages).filter("status = 'unreadable'"), folder
        )
        headers, lines = split_headers_and_lines(pages)
        return Districts(infer_sheet_layouts(headers), lines)

    def own_workbooks(self, workbooks: DataFrame) -> DataFrame:
        return expand_domains(workbooks, version=self.versions).filter(
            col("place").isin("", self.workbooks.subfolder)
        )

    def reread(self, headers: DataFrame, lines: DataFrame) -> Districts:
        holder, tenure, area, unit = (
            get("cells", index) for index in (HOLDER, TENURE, AREA, UNIT)
        )
        measures = transform(slice_measures(col("cells")), typed_number)
        farms = lines.withColumns(
            dict(
                zip(
                    _LINE_COLUMNS,
                    (
                        holder,
                        normalize_tenure(tenure),
                        typed_number(area),
                        unit,
                        measures,
                    ),
                )
            )
        )
        return Districts(
            infer_sheet_layouts(headers).select(*BY_SHEET, "headings", "places"),
            farms.drop("cells"),
        )

    def normalize(self, raw: Districts) -> Districts:
        farms = explode_versions(
            normalize_lines(align_cells(raw.rows, raw.sources), self.rules),
            self.versions,
        )
        sheets = expand_domains(
            raw.sources.select("source", "headings", "places"), version=self.versions
        )
        return Districts(sheets, farms.select(*BY_SHEET, "row_pos", *_LINE_COLUMNS))

    def filter(self, farms: Districts) -> Districts:
        return Districts(farms.sources, apply_legacy_funnel(farms.rows, self.rules))

    def tally(self, funnel: DataFrame) -> DataFrame:
        return aggregate_columns(funnel, self.rules.sizes)

    def summarize(self, aggregates: DataFrame, sources: DataFrame) -> DataFrame:
        return legacy_summary(aggregates, sources, self.rules.sizes)

    def add_up(self, summary: DataFrame) -> DataFrame:
        versions = expand_domains(
            create_global_group(summary.sparkSession), version=self.versions
        )
        return regional_report(
            summary.withColumns(extract_measures(CROPS)), versions, self.rules.sizes
        )
