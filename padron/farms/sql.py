"""DuckDB reference queries for the farm jobs. The tests compare each job's output with its query result."""

from __future__ import annotations

from padron.functions.sql import (
    each,
    number,
    points,
    parse_quantity_sql,
    size_class,
    tenure,
    token,
)
from padron.sources.tables import CROPS, FARM_CELLS, MACHINES

_NUMERIC_COLUMNS = ("area", *CROPS, *MACHINES)
_CELLS = each("{0}", FARM_CELLS)
_SUM = "coalesce(sum({0}), 0) AS {0}"
_TENURE_COUNTS = each("count(*) FILTER (lower(tenure) = '{0}') AS farms_{0}", "amp")

ILLEGIBLE = f"list_contains([{each('{0}', _NUMERIC_COLUMNS)}], '?')"
CLASSES = "(SELECT range::INT AS class_no FROM range(1, 10))"
POPULATIONS = "(VALUES (4), (5)) populations(population)"
CLASS_LABEL = """(['Hasta 10', '11 a 100', '101 a 200', '201 a 300', '301 a 500', '501 a 1000', '1001 a 1250',
    '1250 a 2500', 'más de 2500'][class_no] || ' hectáreas')"""
BY_TENURE = each(
    "count(*) FILTER (lower(tenure) = '{0}') AS farms_{0}, "
    "coalesce(sum(area) FILTER (lower(tenure) = '{0}'), 0) AS area_{0}",
    "amp",
)


def hectares(cell: str, unit: str, sqm_divisor: int = 1000) -> str:
    factor = f"(CASE {unit} WHEN 'CC' THEN 1.68 WHEN 'M' THEN 0.001 WHEN 'MC' THEN 0.0001 ELSE 1 END)::DOUBLE"
    return f"coalesce({number(points(cell))} * {factor}, {parse_quantity_sql(points(cell), sqm_divisor)})"


def normalized_farms_sql(returns: str) -> str:
    return f"""
SELECT source, row_pos, holder, {tenure("r.tenure")} AS tenure, {hectares("r.area", "r.unit")} AS area,
    CASE WHEN {hectares("r.area", "r.unit")} IS NULL THEN {points("r.area")} END AS area_text,
    CASE WHEN r.unit IS NOT NULL AND r.area IS NOT NULL THEN 'H' ELSE r.unit END AS unit,
    {each(hectares("r.{0}", "(CASE WHEN r.area IS NOT NULL THEN r.unit END)") + " AS {0}", CROPS)},
    {each(number("r.{0}") + " AS {0}", MACHINES)}
FROM (SELECT * FROM {returns} WHERE coalesce({_CELLS}) IS NOT NULL AND NOT {ILLEGIBLE}) r"""


def counted(farms_sql: str) -> str:
    return f"""
SELECT *, {size_class("area")} AS class_no FROM ({farms_sql})
WHERE holder IS NOT NULL AND tenure IN ('A', 'M', 'P') AND area >= 0"""


def regional_report_sql(reportable_farms_sql: str) -> str:
    return f"""
WITH farms AS ({reportable_farms_sql}),
land AS (SELECT source, sum(area) AS land FROM farms GROUP BY source HAVING sum(area) > 0),
shares AS (
    SELECT class_no, 100 * coalesce(sum(area), 0) / land AS share
    FROM land CROSS JOIN {CLASSES} LEFT JOIN farms USING (source, class_no) GROUP BY source, class_no, land)
SELECT class_no, {CLASS_LABEL} AS size_class, count(source) AS farms, {each(_SUM, ("area", *CROPS))},
    (SELECT avg(share) FROM shares WHERE shares.class_no = c.class_no) AS mean_share_pct, {BY_TENURE}
FROM {CLASSES} c LEFT JOIN farms USING (class_no) GROUP BY c.class_no"""


NORMALIZED_FARMS_SQL = normalized_farms_sql("farm_returns")

COUNTED_FARMS_SQL = counted(NORMALIZED_FARMS_SQL)

FILTER_FUNNEL_SQL = f"""
SELECT *, CASE
    WHEN holder IS NULL THEN 0 WHEN area IS NULL AND area_text IS NULL THEN 1 WHEN tenure NOT IN ('A', 'M', 'P') THEN 3
    WHEN wheat >= 1 OR maize >= 1 OR flax >= 1 OR barley >= 10 THEN 5 ELSE 4 END AS last_step
FROM ({NORMALIZED_FARMS_SQL})"""

FUNNEL_COUNTS_SQL = f"""
WITH steps(step, sheet, description) AS (VALUES
    (0, '0_tabla_original',
        'Tabla original, con todas las EAPs incluyendo las que no tienen tipo de tenencia y extensión'),
    (1, '1_filtro_titular_(nonulo)', 'Tabla con EAPs con titular no nulo'),
    (2, '2_filtro_extension_(nonulo)', 'Tabla con extension no nula'),
    (3, '3_filtro_tipo_(nonulos)', 'Tabla con EAPs con tipo de tenencia no nulo'),
    (4, '4_filtro_tipo_AMP', 'Tabla con EAPs con tenencia A, M o P'),
    (5, '5_filtro_cultivo_(_1)', 'Tabla con EAPs con al menos una hectárea de cultivo o pastura'))
SELECT source, step, sheet, description, count(*) FILTER (last_step >= step) AS n_rows
FROM (SELECT DISTINCT source FROM farm_returns) CROSS JOIN steps LEFT JOIN ({FILTER_FUNNEL_SQL}) USING (source)
GROUP BY ALL"""

DISTRICT_REPORT_SQL = f"""
WITH farms AS (
    SELECT *, {size_class("area")} AS class_no FROM ({FILTER_FUNNEL_SQL}) JOIN {POPULATIONS} ON last_step >= population)
SELECT source, population, class_no, count(row_pos) AS farms, {_TENURE_COUNTS}, {each(_SUM, _NUMERIC_COLUMNS)}
FROM (SELECT DISTINCT source FROM farm_returns) CROSS JOIN {POPULATIONS} CROSS JOIN {CLASSES}
LEFT JOIN farms USING (source, population, class_no)
GROUP BY ALL"""

REGIONAL_REPORT_SQL = regional_report_sql(COUNTED_FARMS_SQL)

SIZE_CLASSES_SQL = f"""
SELECT source, row_pos, tenure, area, class_no, {CLASS_LABEL} AS size_class,
    {each("count(*) FILTER (lower(tenure) = '{0}') OVER (PARTITION BY source, class_no) AS farms_{0}", "amp")}
FROM ({COUNTED_FARMS_SQL})"""

TENURE_TABLE_SQL = f"""
SELECT source, population, class_no, {CLASS_LABEL} AS size_class, farms_a, farms_m, farms_p, area
FROM ({DISTRICT_REPORT_SQL}) WHERE farms > 0"""

AREA_SHARES_SQL = f"""
SELECT source, class_no, farms, area, {each("{0}", CROPS)},
    100 * area / nullif(sum(area) OVER (PARTITION BY source), 0) AS share_pct,
    100 * sum(area) OVER (PARTITION BY class_no) / nullif(sum(area) OVER (), 0) AS pooled_share_pct
FROM ({DISTRICT_REPORT_SQL}) WHERE population = 4"""

CELL_QUANTITIES_SQL = f"""
WITH cells AS (
    {each("SELECT source, row_pos, '{0}' AS field, {0} AS raw FROM farm_returns", ("area", *CROPS), " UNION ALL ")})
SELECT *, {token(points("raw"))} AS token, {parse_quantity_sql(points("raw"))} AS hectares
FROM cells WHERE raw IS NOT NULL AND {number(points("raw"))} IS NULL"""

REJECTED_ROWS_SQL = f"""
SELECT source, row_pos, CASE
        WHEN coalesce({_CELLS}) IS NULL THEN 'blank' WHEN {ILLEGIBLE} THEN 'illegible'
        WHEN holder IS NULL THEN 'no_holder' WHEN area IS NULL THEN 'no_area'
        WHEN code NOT IN ('A', 'M', 'P') THEN 'other_tenure' WHEN hectares IS NULL THEN 'unparsed_area'
        WHEN hectares < 0 THEN 'negative_area' END AS reason,
    CASE {each("WHEN {0} = '?' THEN '{0}'", _NUMERIC_COLUMNS, " ")} END AS field
FROM farm_returns
LEFT JOIN (SELECT source, row_pos, tenure AS code, area AS hectares FROM ({NORMALIZED_FARMS_SQL}))
    USING (source, row_pos)
WHERE reason IS NOT NULL"""

_RAW_AREAS = (
    "(SELECT source, row_pos, area AS raw_area, unit AS raw_unit FROM farm_returns)"
)

UNIT_AUDIT_SQL = f"""
WITH farms AS (
    SELECT *, {number(points("raw_area"))} AS written, {token(points("raw_area"))} AS token
    FROM ({NORMALIZED_FARMS_SQL}) JOIN {_RAW_AREAS} USING (source, row_pos))
SELECT source, raw_unit AS unit, coalesce(raw_unit IN ('H', 'CC', 'M', 'MC'), false) AS known, count(*) AS n_rows,
    count(written) AS numeric_areas, coalesce(sum(written), 0) AS written_area,
    count(token) FILTER (written IS NULL) AS own_unit_areas, coalesce(sum(area), 0) AS hectares
FROM farms GROUP BY source, raw_unit"""

CONSISTENCY_CHECKS_SQL = f"""
WITH farms AS ({NORMALIZED_FARMS_SQL}),
copies AS (SELECT source, row_pos, min(row_pos) OVER (PARTITION BY source, {_CELLS}) AS first_pos FROM farm_returns)
SELECT source, row_pos, 'repeated_entry' AS issue, first_pos
FROM farms JOIN copies USING (source, row_pos) WHERE holder IS NOT NULL AND first_pos < row_pos
UNION ALL SELECT source, row_pos, 'crops_exceed_area', NULL FROM farms
WHERE area >= 0 AND {each("coalesce({0}, 0)", CROPS, " + ")} > area + 0.000001
UNION ALL SELECT source, row_pos, 'negative_value', NULL FROM farms WHERE {each("{0} < 0", _NUMERIC_COLUMNS, " OR ")}"""

AREA_OUTLIERS_SQL = f"""
WITH farms AS (SELECT * FROM ({COUNTED_FARMS_SQL}) WHERE area > 0),
medians AS (SELECT source, list(area ORDER BY area)[(count(*) + 1) // 2] AS median_area FROM farms GROUP BY source)
SELECT source, row_pos, raw_area, raw_unit, area, median_area,
    CASE WHEN area > 100 * median_area THEN 'high' WHEN 100 * area < median_area THEN 'low' END AS side
FROM farms JOIN medians USING (source) JOIN {_RAW_AREAS} USING (source, row_pos) WHERE side IS NOT NULL"""

CORRECTED_UNITS_SQL = rf"""
WITH mended AS (
    SELECT area, upper(trim(raw_unit, ' ')) AS new_unit,
        replace(regexp_replace(raw_area, '(\d) +1/2', '\1.5', 'g'), '1/2', '0.5') AS new_text
    FROM ({FILTER_FUNNEL_SQL}) JOIN {_RAW_AREAS} USING (source, row_pos) WHERE last_step >= 4),
readings AS (SELECT area, {hectares("new_text", "new_unit", 10000)} AS corrected FROM mended)
SELECT coalesce({size_class("area")}, 0) AS old_class, coalesce({size_class("corrected")}, 0) AS new_class,
    count(*) AS farms, coalesce(sum(area) FILTER (area >= 0), 0) AS old_area,
    coalesce(sum(corrected) FILTER (corrected >= 0), 0) AS new_area
FROM readings GROUP BY ALL"""

THRESHOLD_SENSITIVITY_SQL = f"""
WITH judged AS (
    SELECT *, wheat >= grain_min OR maize >= grain_min OR flax >= grain_min OR barley >= barley_min
        OR (with_alfalfa AND alfalfa >= grain_min) AS cultivated
    FROM (VALUES (1), (2), (5)) g(grain_min) CROSS JOIN (VALUES (1), (10)) b(barley_min)
    CROSS JOIN (VALUES (false), (true)) a(with_alfalfa) CROSS JOIN (VALUES ('A'), ('M'), ('P')) t(tenure)
    LEFT JOIN ({COUNTED_FARMS_SQL}) USING (tenure))
SELECT grain_min, barley_min, with_alfalfa, tenure, count(*) FILTER (cultivated) AS farms,
    coalesce(sum(area) FILTER (cultivated), 0) AS area,
    count(*) FILTER (cultivated) / nullif(count(row_pos), 0) AS share
FROM judged GROUP BY ALL"""

MECHANIZATION_CUBE_SQL = f"""
SELECT *, 100 * ploughs / nullif(area, 0) AS ploughs_per_100_ha FROM (
    SELECT source, class_no, tenure, count(*) AS farms, {each(_SUM, ("area", *MACHINES))},
        count(*) FILTER (steam_threshers > 0 OR steam_engines > 0) AS steam_farms
    FROM ({COUNTED_FARMS_SQL}) GROUP BY CUBE (source, class_no, tenure))
WHERE farms > 0"""

CROP_SPECIALIZATION_SQL = f"""
WITH farms AS ({COUNTED_FARMS_SQL}),
fields AS ({each("SELECT source, '{0}' AS crop, {0} AS sown FROM farms", CROPS, " UNION ALL ")}),
crops AS (
    SELECT source, crop, count(*) FILTER (sown > 0) AS growers, coalesce(sum(sown) FILTER (sown > 0), 0) AS hectares
    FROM fields GROUP BY ALL)
SELECT *, hectares / nullif(sum(hectares) OVER (PARTITION BY source), 0) AS share,
    share / nullif(sum(hectares) OVER (PARTITION BY crop) / nullif(sum(hectares) OVER (), 0), 0) AS location_quotient
FROM crops"""

CURRENT_DELIVERIES_SQL = """
SELECT DISTINCT * EXCLUDE (saved_at, received_at) FROM farm_deliveries
QUALIFY delivery_id = first(delivery_id) OVER (PARTITION BY source ORDER BY saved_at DESC, delivery_id DESC)"""

UPDATED_RETURNS_SQL = f"""
SELECT source, row_pos, delivery_id, {_CELLS} FROM ({CURRENT_DELIVERIES_SQL})
UNION ALL SELECT source, row_pos, NULL, {_CELLS} FROM farm_returns
    WHERE source NOT IN (SELECT source FROM farm_deliveries)"""

REFRESHED_REPORT_SQL = f"""
SELECT now.*, earlier.farms AS farms_before, earlier.area AS area_before
FROM ({regional_report_sql(counted(normalized_farms_sql(f"({UPDATED_RETURNS_SQL})")))}) now
    JOIN ({REGIONAL_REPORT_SQL}) earlier USING (class_no)"""

DELIVERY_DIFF_SQL = f"""
WITH latest AS ({CURRENT_DELIVERIES_SQL}),
compared AS (
    SELECT source, row_pos,
        CASE WHEN r.row_pos IS NULL THEN 'added' WHEN d.row_pos IS NULL THEN 'removed' ELSE 'changed' END AS change,
        [{each("CASE WHEN r.{0} IS DISTINCT FROM d.{0} THEN '{0}' END", FARM_CELLS)}] AS marks
    FROM farm_returns r FULL JOIN latest d USING (source, row_pos))
SELECT source, row_pos, delivery_id, change,
    [mark FOR mark IN marks IF mark IS NOT NULL AND change = 'changed'] AS fields
FROM compared JOIN (SELECT DISTINCT source, delivery_id FROM latest) USING (source)
WHERE change <> 'changed' OR list_count(marks) > 0"""

LATEST_RETURNS_SQL = f"SELECT * EXCLUDE (delivery_id) FROM ({UPDATED_RETURNS_SQL})"

LINE_HISTORY_SQL = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY saved, delivery_id)::INT AS version_no
    FROM (SELECT source, delivery_id, max(saved_at) AS saved FROM farm_deliveries GROUP BY ALL)),
lines AS (
    SELECT source, row_pos, 0 AS version_no, {_CELLS} FROM farm_returns
    UNION SELECT source, row_pos, version_no, {_CELLS} FROM farm_deliveries JOIN versions USING (source, delivery_id)),
runs AS (
    SELECT source, row_pos, {_CELLS}, run, min(version_no) AS first_no, max(version_no) AS last_no FROM (
        SELECT *, version_no - row_number() OVER (PARTITION BY source, row_pos, {_CELLS} ORDER BY version_no) AS run
        FROM lines)
    GROUP BY ALL)
SELECT runs.source, row_pos, first_no AS version_no, own.delivery_id, own.saved AS valid_from,
    later.saved AS valid_to, {_CELLS}
FROM runs LEFT JOIN versions own ON own.source = runs.source AND own.version_no = first_no
    LEFT JOIN versions later ON later.source = runs.source AND later.version_no = last_no + 1"""
