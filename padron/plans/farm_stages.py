"""The four stages of the farm census: normalise, filter, summarise by district, aggregate by region.

Each stage writes its table and workbooks to its own folder. Given that folder as input, the next stage
runs standalone: it reads the stored table if the workbooks are unmodified, and the workbooks otherwise.
Given raw tables instead, it computes the upstream stages within its own query plan, without writing
their output.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, size, struct, when

from padron.farms.funnel import apply_funnel
from padron.farms.normalize import normalize_farms
from padron.farms.reports import (
    count_by_last_step,
    funnel_report,
    regional_report,
    size_class_summary,
    aggregate_farms,
)
from padron.farms.reread import farms_from_cells
from padron.farms.rules import FUNNEL_SHEETS, PUBLISHED_RULES, FarmRules
from padron.farms.workbooks import (
    AREA_FRAGMENT,
    DISTRICT_SUFFIX,
    FARM_HEADINGS,
    FUNNEL_SUFFIX,
    FarmWorkbookWriter,
    current_workbooks,
)
from padron.folders import Folder, Location
from padron.inbox import layouts
from padron.operators.headings import (
    lower_headings,
    find_heading_index_containing,
    find_heading_index,
)
from padron.operators.joins import join_lookup
from padron.plans.editions import Edition
from padron.session import resolve_output_folder, settle
from padron.sinks.tables import StoredTable, load, store
from padron.sinks.workbooks import MANIFEST_TABLE
from padron.sources.files import read_inbox
from padron.sources.finished import WorkbookCatalog
from padron.sources.tables import FARM_CELLS, read_table, get_distinct_sources
from padron.sources.workbooks import map_columns_by_position, explode_pages

# Each stage's subfolder within a full run, and the name of the table it stores there.
NORMALIZED = "1_normalized"
FILTERED = "2_filtered"
DISTRICTS = "3_districts"
REGION = "4_region"
FARMS = "farms"
FUNNEL = "funnel"
SUMMARY = "summary"
REPORT = "report"


@dataclass(frozen=True, eq=False)
class Districts:
    """District rows plus the full list of ``sources``, which is needed because a district may have no rows left.

    When ``nested`` is false, the funnel lists each population separately, as its sheets do, keyed by ``last_step``.
    """

    sources: DataFrame
    rows: DataFrame
    nested: bool = True


class FarmCensus(ABC):
    """Base class for the farm census pipeline. Subclasses implement the layout-specific steps."""

    raw_table: ClassVar[str]

    @property
    @abstractmethod
    def workbooks(self) -> FarmWorkbookWriter:
        """The workbook writer for this layout."""

    @abstractmethod
    def read_raw(self, spark: SparkSession, data_dir: Location) -> Districts:
        """Read raw rows from the tables in a folder."""

    @abstractmethod
    def land(self, files: DataFrame, folder: Folder) -> Districts:
        """Ingest raw rows from workbooks, and record rejected files in ``folder``."""

    @abstractmethod
    def own_workbooks(self, workbooks: DataFrame) -> DataFrame:
        """Return the workbooks located at this layout's output paths, with their region columns."""

    @abstractmethod
    def reread(self, headers: DataFrame, lines: DataFrame) -> Districts:
        """Parse typed farm records from each source's ``header`` and row ``cells`` in a stage's output workbook."""

    @abstractmethod
    def normalize(self, raw: Districts) -> Districts:
        """Convert raw rows to typed farm records."""

    @abstractmethod
    def filter(self, farms: Districts) -> Districts:
        """Apply the filter funnel, tagging each farm with the ``last_step`` it passes."""

    @abstractmethod
    def tally(self, funnel: DataFrame) -> DataFrame:
        """Compute the aggregates behind the district tables in a single pass over the farms."""

    @abstractmethod
    def summarize(self, aggregates: DataFrame, sources: DataFrame) -> DataFrame:
        """Build the summary, with one row per source, reported population and size class."""

    @abstractmethod
    def add_up(self, summary: DataFrame) -> DataFrame:
        """Aggregate the district summaries into the regional report."""

    def misfit(self, header: Column) -> Column | None:
        """Return a rejection reason for headers that are not valid stage output, or None if the layout has no check."""
        return None

    def _stored(
        self, spark: SparkSession, folder: Folder, name: str
    ) -> Districts | None:
        """Load a stage's table if it exists, taking its sources from the workbook manifest."""
        if not StoredTable(spark, folder, name).versions():
            return None
        sources = (
            load(spark, folder, MANIFEST_TABLE)
            .filter("volume = 0")
            .drop("volume", "file", "bytes")
        )
        return Districts(sources, load(spark, folder, name))

    def _shelf(
        self, spark: SparkSession, input_dir: Location | WorkbookCatalog
    ) -> WorkbookCatalog | None:
        """Return the workbook catalog for the input, or None if it is a folder of raw tables."""
        if isinstance(input_dir, WorkbookCatalog):
            return input_dir
        folder = Folder.at(spark, input_dir)
        return (
            None
            if folder.has(f"{self.raw_table}.parquet")
            else WorkbookCatalog.at(spark, folder)
        )

    def _read_sheets(
        self,
        catalog: WorkbookCatalog,
        suffix: str,
        sheets: Sequence[str],
        rejects_folder: Folder | None,
    ) -> Districts:
        """Read farms from the given sheets of a stage's workbooks. Sources with an invalid workbook are reported and skipped."""
        keys = [*self.workbooks.regions, "source"]
        pages, rejected = catalog.open(
            self.own_workbooks(catalog.workbooks(suffix)),
            sheets,
            self.misfit(col("header")),
        )
        rejected = settle(rejected)
        rejects_folder = resolve_output_folder(
            pages.sparkSession, rejects_folder, "rejected"
        )
        layouts.write_rejected_files(rejected.select("path", "reason"), rejects_folder)
        pages = join_lookup(
            pages,
            rejected.select(*keys).distinct(),
            keys,
            "left_anti",
            spread_by=["first_pos"],
        )
        if sheets:
            pages = pages.withColumn(
                "last_step", find_heading_index(lit(list(sheets)), col("sheet"))
            )
        header = max_by("header", struct(size("header"), "header")).alias("header")
        lines = (
            explode_pages(pages, *keys, "last_step")
            if sheets
            else explode_pages(pages, *keys)
        )
        return self.reread(pages.groupBy(*keys).agg(header), lines)

    def farms_on(
        self, catalog: WorkbookCatalog, rejects_folder: Folder | None = None
    ) -> Districts:
        """Read normalised farms from the stage 1 workbooks, including any manual edits."""
        return self._read_sheets(catalog, "", (), rejects_folder)

    def funnel_on(
        self, catalog: WorkbookCatalog, rejects_folder: Folder | None = None
    ) -> Districts:
        """Read the six populations from the stage 2 workbooks, including any manual edits. Filters are not reapplied."""
        return replace(
            self._read_sheets(
                catalog, FUNNEL_SUFFIX, list(FUNNEL_SHEETS), rejects_folder
            ),
            nested=False,
        )

    def raw_in(
        self, spark: SparkSession, input_dir: Location, rejects_folder: Folder
    ) -> Districts:
        """Load raw rows from raw tables, falling back to raw workbooks."""
        if Folder.at(spark, input_dir).has(f"{self.raw_table}.parquet"):
            return self.read_raw(spark, input_dir)
        return self.land(
            read_inbox(spark, input_dir, "workbooks", layouts.FARMS), rejects_folder
        )

    def farms_in(
        self,
        spark: SparkSession,
        input_dir: Location | WorkbookCatalog,
        rejects_folder: Folder | None = None,
    ) -> Districts:
        """Load normalised farms from stage 1 output, or compute them from raw tables."""
        if not (catalog := self._shelf(spark, input_dir)):
            return self.normalize(self.read_raw(spark, input_dir))
        if (
            stored := self._stored(spark, catalog.folder, FARMS)
        ) and catalog.is_untouched():
            return stored
        if not stored and self.own_workbooks(catalog.workbooks()).isEmpty():
            raise FileNotFoundError(
                f"{catalog.folder.uri} holds neither {self.raw_table}.parquet nor any workbook"
            )
        return self.farms_on(catalog, rejects_folder)

    def funnel_in(
        self,
        spark: SparkSession,
        input_dir: Location | WorkbookCatalog,
        rejects_folder: Folder | None = None,
    ) -> Districts:
        """Load filtered farms from stage 2 output, or compute them from any upstream input."""
        if catalog := self._shelf(spark, input_dir):
            if (
                stored := self._stored(spark, catalog.folder, FUNNEL)
            ) and catalog.is_untouched():
                return stored
            if (
                stored
                or not self.own_workbooks(catalog.workbooks(FUNNEL_SUFFIX)).isEmpty()
            ):
                return self.funnel_on(catalog, rejects_folder)
        return self.filter(self.farms_in(spark, catalog or input_dir, rejects_folder))

    def summary_in(
        self,
        spark: SparkSession,
        input_dir: Location,
        rejects_folder: Folder | None = None,
    ) -> DataFrame:
        """Load district summaries from unmodified stage 3 output, or compute them from any upstream input."""
        if catalog := self._shelf(spark, input_dir):
            if (
                stored := self._stored(spark, catalog.folder, SUMMARY)
            ) and catalog.is_untouched():
                return stored.rows
            if stored or not catalog.workbooks(DISTRICT_SUFFIX).isEmpty():
                raise ValueError(
                    f"The district workbooks in {catalog.folder.uri} are not as stage 3 wrote them. "
                    "Add them up with farm_workbook_totals, from a folder that also holds their funnel workbooks."
                )
        funnel = self.funnel_in(spark, catalog or input_dir, rejects_folder)
        return self.summarize(self._tally_of(funnel, self.tally), funnel.sources)

    @staticmethod
    def _tally_of(
        funnel: Districts, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        aggregates = aggregate_fn(funnel.rows)
        return (
            aggregates
            if funnel.nested
            else aggregates.withColumn("first_step", col("last_step"))
        )

    def _audit(self, aggregates: DataFrame, sources: DataFrame) -> DataFrame:
        return funnel_report(
            aggregates, sources.select(*self.workbooks.regions, "source")
        )

    def audit(self, funnel: Districts) -> DataFrame:
        """Count the rows remaining per source after each filter step."""
        keys = [*self.workbooks.regions, "source"]
        return self._audit(
            self._tally_of(funnel, lambda df: count_by_last_step(df, keys)),
            funnel.sources,
        )

    def normalize_stage(self, raw: Districts, folder: Folder) -> DataFrame:
        """Stage 1: store the normalised farms and write ``<source>.xlsx``."""
        farms = self.normalize(raw)
        stored = store(farms.rows, folder, FARMS)
        self.workbooks.write_farms(stored, farms.sources, folder)
        return stored

    def filter_stage(
        self, farms: Districts, folder: Folder
    ) -> tuple[DataFrame, DataFrame]:
        """Stage 2: store and return the funnel and the population counts, and write ``<source>_tabla_final.xlsx``."""
        funnel = store(self.filter(farms).rows, folder, FUNNEL)
        counts = store(
            self.audit(Districts(farms.sources, funnel)), folder, "population_counts"
        )
        self.workbooks.write_funnel(funnel, farms.sources, folder)
        return funnel, counts

    def district_stage(self, funnel: Districts, folder: Folder) -> DataFrame:
        """Stage 3: store the district summaries and write ``<source>_tabla_final_calculos.xlsx``."""
        aggregates = settle(self._tally_of(funnel, self.tally))
        sources = settle(funnel.sources)
        summary = store(self.summarize(aggregates, sources), folder, SUMMARY)
        self.workbooks.write_districts(
            self._audit(aggregates, sources), summary, sources, folder
        )
        return summary

    def regional_stage(self, summary: DataFrame, folder: Folder) -> DataFrame:
        """Stage 4: store the regional report and write ``suma_de_partidos.xlsx``."""
        report = store(self.add_up(summary), folder, REPORT)
        self.workbooks.write_regional(report, folder)
        return self._in_order(report)

    def _in_order(self, report: DataFrame) -> DataFrame:
        """Sort the report in a single partition. With one row per size class, it does not need a distributed sort."""
        return report.coalesce(1).sortWithinPartitions(
            *self.workbooks.regions, "class_no"
        )

    def run(
        self,
        spark: SparkSession,
        read_raw: Callable[[Folder], Districts],
        edition: Edition,
    ) -> DataFrame:
        """Run all four stages, each on the previous stage's stored output, resuming at the first incomplete one."""
        farms_dir = edition.run_stage(
            NORMALIZED, lambda folder: self.normalize_stage(read_raw(folder), folder)
        )
        funnel_dir = edition.run_stage(
            FILTERED,
            lambda folder: self.filter_stage(
                self._stored(spark, farms_dir, FARMS), folder
            ),
        )
        summary_dir = edition.run_stage(
            DISTRICTS,
            lambda folder: self.district_stage(
                self._stored(spark, funnel_dir, FUNNEL), folder
            ),
        )
        report_dir = edition.run_stage(
            REGION,
            lambda folder: self.regional_stage(
                load(spark, summary_dir, SUMMARY), folder
            ),
        )
        edition.publish()
        return self._in_order(load(spark, report_dir, REPORT))


@dataclass(frozen=True)
class CurrentCensus(FarmCensus):
    """The farm census pipeline for the current 17-column layout."""

    raw_table: ClassVar[str] = "farm_returns"

    rules: FarmRules = PUBLISHED_RULES

    @property
    def workbooks(self) -> FarmWorkbookWriter:
        return current_workbooks()

    def read_raw(self, spark: SparkSession, data_dir: Location) -> Districts:
        returns = read_table(spark, data_dir, "farm_returns")
        return Districts(get_distinct_sources(returns), returns)

    def land(self, files: DataFrame, folder: Folder) -> Districts:
        ingested = layouts.ingest_workbooks(files, folder)
        return Districts(
            ingested.sources, map_columns_by_position(ingested.pages, FARM_CELLS)
        )

    def own_workbooks(self, workbooks: DataFrame) -> DataFrame:
        return workbooks.filter("place = ''")

    def misfit(self, header: Column) -> Column:
        area_index_matches = find_heading_index_containing(
            lower_headings(header), AREA_FRAGMENT
        ).eqNullSafe(list(FARM_HEADINGS).index("area"))
        return when(
            (size(header) > len(FARM_HEADINGS)) & ~area_index_matches,
            "has not been through stage 1",
        )

    def reread(self, headers: DataFrame, lines: DataFrame) -> Districts:
        return Districts(headers.select("source"), farms_from_cells(lines))

    def normalize(self, raw: Districts) -> Districts:
        return Districts(raw.sources, normalize_farms(raw.rows, self.rules))

    def filter(self, farms: Districts) -> Districts:
        return Districts(farms.sources, apply_funnel(farms.rows, self.rules))

    def tally(self, funnel: DataFrame) -> DataFrame:
        return aggregate_farms(funnel, sizes=self.rules.sizes)

    def summarize(self, aggregates: DataFrame, sources: DataFrame) -> DataFrame:
        return size_class_summary(aggregates, sources, self.rules.sizes)

    def add_up(self, summary: DataFrame) -> DataFrame:
        return regional_report(summary, sizes=self.rules.sizes)
