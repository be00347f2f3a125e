"""Business rules for parsing, filtering and aggregating farm returns."""

from __future__ import annotations

from dataclasses import dataclass, replace

from padron.functions.sizes import FARM_SIZES, SizeScheme
from padron.functions.units import CELL_UNITS, Unit
from padron.sources.tables import CROPS, MACHINES

AREAS = ("area", *CROPS)
MEASURES = (*AREAS, *MACHINES)

# Tenant (arrendatario), sharecropper (mediero) and owner (propietario).
TENURES = ("A", "M", "P")

# Sheet name and description for each step of the filter funnel, in order from step 0.
FUNNEL_SHEETS = {
    "0_tabla_original": "Tabla original, con todas las EAPs incluyendo las que no tienen tipo de tenencia y extensión",
    "1_filtro_titular_(nonulo)": "Tabla con EAPs con titular no nulo",
    "2_filtro_extension_(nonulo)": "Tabla con extension no nula",
    "3_filtro_tipo_(nonulos)": "Tabla con EAPs con tipo de tenencia no nulo",
    "4_filtro_tipo_AMP": "Tabla con EAPs con tenencia A, M o P",
    "5_filtro_cultivo_(_1)": "Tabla con EAPs con al menos una hectárea de cultivo o pastura",
}
NO_DESCRIPTION = "No description available"

# Funnel steps of the two reported populations: farms with a known tenure, and the subset that grows crops.
TENURED = 4
CULTIVATED = 5
POPULATIONS = (TENURED, CULTIVATED)


@dataclass(frozen=True)
class FarmRules:
    """Unit conversion factors, crop thresholds and size classes.

    The defaults reproduce the published tables, including their questionable rules.
    A farm is cultivated if any crop reaches its threshold in hectares; alfalfa has no threshold and is ignored.
    """

    row_units: tuple[Unit, ...] = (
        Unit("CC", times=1.68),
        Unit("M", times=0.001),
        Unit("MC", times=0.0001),
    )
    cell_units: tuple[Unit, ...] = CELL_UNITS
    crop_thresholds: tuple[tuple[str, float], ...] = (
        ("wheat", 1),
        ("maize", 1),
        ("flax", 1),
        ("barley", 10),
    )
    sizes: SizeScheme = FARM_SIZES


PUBLISHED_RULES = FarmRules()

# Same as the published rules, except that a cell-level 'MC' means square metres, matching the row-level unit.
CORRECTED_RULES = FarmRules(
    cell_units=tuple(
        replace(unit, per=10000) if unit.label == "MC" else unit for unit in CELL_UNITS
    )
)
