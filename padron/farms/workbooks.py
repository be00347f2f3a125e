"""Write farm workbooks with the published file names, sheet names and Spanish headings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, array_prepend, col, concat_ws, get, lit

from padron.farms.reports import tenure_column_names
from padron.farms.rules import (
    AREAS,
    CULTIVATED,
    FUNNEL_SHEETS,
    MEASURES,
    TENURED,
    TENURES,
)
from padron.folders import Folder
from padron.operators.tables import create_global_group
from padron.sinks.workbooks import Grid, Sheet, assign_file_stems, write_workbooks

# Column headings used in the published workbooks.
FARM_HEADINGS = {
    "holder": "Titular",
    "tenure": "La explota el propietario, arrendatario o mediero",
    "area": "Extensión total de las tierras dedicadas a labranza",
    "unit": "medida",
    "wheat": "Trigo",
    "maize": "Maíz",
    "flax": "Lino",
    "barley": "Cebada",
    "alfalfa": "Alfalfa",
    "ploughs": "Arados",
    "reapers": "Maquinas de segar",
    "rakes": "Rastrillos",
    "steam_threshers": "Trilladoras a vapor",
    "steam_engines": "Maquinas a vapor",
    "water_engines": "Maquinas a agua",
    "pumps": "Bombas",
}
CLASS_HEADING = "extension_h_bins"
SHARE_HEADING = "% extensión total de las tierras dedicadas a labranza"
AUDIT_HEADINGS = ("Nombre de hoja", "Descripción", "Número de filas")
TENURE_HEADINGS = (
    "propietario_A",
    "extension_A",
    "propietario_M",
    "extension_M",
    "propietario_P",
    "extension_P",
)

# Lowercase substrings that match every variant of the area and tenure headings.
AREA_FRAGMENT = "extensi"
TENURE_FRAGMENT = "explota"

# Published file and sheet names. Each district has a size sheet and a tenure sheet per population.
DATA_SHEET = "Sheet1"
FUNNEL_SUFFIX = "_tabla_final"
DISTRICT_SUFFIX = "_tabla_final_calculos"
AUDIT_SHEET = "resultados_tablas"
DISTRICT_SHEETS = {
    CULTIVATED: ("titular_filtro_cultivo", "titular_filtro_tenencia"),
    TENURED: ("titular_sinfiltro_cultivo", "titular_sinfiltro_tenencia"),
}
REGIONAL_FILE = "suma_de_partidos"
REGIONAL_SHEETS = ("Cuadro inicial", "Cuadro con cultivos", "Cuadro por tenencia")


@dataclass(frozen=True, eq=False)
class FarmWorkbookWriter:
    """Writes the workbooks for all four stages in a given farm sheet layout.

    ``line_columns`` are the columns of a farm row, and ``measures`` are those summed per size class. Their
    headings are expressions over the sources DataFrame, since headings can vary by source. ``regions``
    lists the optional columns that partition the sources into groups, each written to its own ``subfolder``.
    """

    line_columns: Sequence[str | tuple[str, str]]
    line_headings: Column
    measures: Sequence[str]
    summary_headings: Column
    regional_headings: Mapping[str, str]
    regions: Sequence[str] = ()
    subfolder: Column | None = None

    def _write(
        self,
        sources_df: DataFrame,
        sheets: Sequence[Sheet],
        folder: Folder,
        suffix: str = "",
    ) -> DataFrame:
        workbooks_df = assign_file_stems(sources_df, "source", suffix, self.subfolder)
        return write_workbooks(workbooks_df, [*self.regions, "source"], sheets, folder)

    def write_farms(
        self, farms_df: DataFrame, sources_df: DataFrame, folder: Folder
    ) -> DataFrame:
        """Write one sheet per source with its normalised farms in their original row order."""
        grid = Grid(farms_df, self.line_columns, "row_pos")
        return self._write(
            sources_df, [Sheet(DATA_SHEET, self.line_headings, grid)], folder
        )

    def write_funnel(
        self, funnel_df: DataFrame, sources_df: DataFrame, folder: Folder
    ) -> DataFrame:
        """Write six sheets per source, one for each funnel step."""
        grid = Grid(funnel_df, self.line_columns, "row_pos")
        sheets = [
            Sheet(name, self.line_headings, grid, col("last_step") >= step)
            for step, name in enumerate(FUNNEL_SHEETS)
        ]
        return self._write(sources_df, sheets, folder, FUNNEL_SUFFIX)

    def write_districts(
        self,
        audit_df: DataFrame,
        summary_df: DataFrame,
        sources_df: DataFrame,
        folder: Folder,
    ) -> DataFrame:
        """Write five sheets per source: the audit, then size and tenure tables with and without the crop filter."""
        audit_grid = Grid(
            audit_df, ["sheet", "description", "n_rows"], "step", small=True
        )
        size_grid = Grid(
            summary_df, ["size_class", "farms", *self.measures], "class_no", small=True
        )
        tenure_grid = Grid(
            summary_df,
            ["size_class", *tenure_column_names("farms"), "area"],
            "class_no",
            small=True,
        )
        size_headings = array_prepend(self.summary_headings, CLASS_HEADING)
        tenure_headings = array_append(
            lit([CLASS_HEADING, *TENURES]), get(self.summary_headings, 1)
        )
        sheets = [Sheet(AUDIT_SHEET, AUDIT_HEADINGS, audit_grid)]
        for population, (size_sheet, tenure_sheet) in DISTRICT_SHEETS.items():
            in_population = col("population") == population
            sheets.append(Sheet(size_sheet, size_headings, size_grid, in_population))
            sheets.append(
                Sheet(
                    tenure_sheet,
                    tenure_headings,
                    tenure_grid,
                    in_population & (col("farms") > 0),
                )
            )
        return self._write(sources_df, sheets, folder, DISTRICT_SUFFIX)

    def write_regional(self, report_df: DataFrame, folder: Folder) -> DataFrame:
        """Write three sheets of totals across districts: size classes, size classes with crops, and tenures."""
        tenure_columns = tenure_column_names("farms", "area")
        headings = {
            "size_class": CLASS_HEADING,
            "mean_share_pct": SHARE_HEADING,
            **self.regional_headings,
        }
        headings.update(zip(tenure_columns, TENURE_HEADINGS))
        sheet_columns = (
            ["size_class", "farms", "area", "mean_share_pct"],
            ["size_class", "farms", *AREAS, "mean_share_pct"],
            ["size_class", *tenure_columns],
        )
        sheets = [
            Sheet(
                name,
                [headings[column] for column in columns],
                Grid(report_df, columns, "class_no", small=True),
            )
            for name, columns in zip(REGIONAL_SHEETS, sheet_columns)
        ]
        if self.regions:
            workbooks_df = report_df.select(*self.regions).distinct()
            stem = concat_ws("/", self.subfolder, lit(REGIONAL_FILE))
        else:
            workbooks_df = create_global_group(report_df.sparkSession)
            stem = lit(REGIONAL_FILE)
        return write_workbooks(
            workbooks_df.withColumn("stem", stem), self.regions, sheets, folder
        )


@cache
def current_workbooks() -> FarmWorkbookWriter:
    """Return the writer for the current layout, which reuses the tenure heading for the farm count column."""
    farm_count_heading = FARM_HEADINGS["tenure"]
    return FarmWorkbookWriter(
        line_columns=[
            ("area", "area_text") if name == "area" else name for name in FARM_HEADINGS
        ],
        line_headings=lit(list(FARM_HEADINGS.values())),
        measures=MEASURES,
        summary_headings=lit(
            [farm_count_heading, *(FARM_HEADINGS[name] for name in MEASURES)]
        ),
        regional_headings={"farms": farm_count_heading, **FARM_HEADINGS},
    )
