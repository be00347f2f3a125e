"""DuckDB reference queries for the legacy jobs. The tests compare each job's output with its reference query."""

from __future__ import annotations

from padron.farms.sql import (
    BY_TENURE,
    CLASSES,
    NORMALIZED_FARMS_SQL,
    POPULATIONS,
    counted,
    hectares,
    regional_report_sql,
)
from padron.functions.sql import (
    each,
    number,
    points,
    parse_quantity_sql,
    size_class,
    tenure,
)
from padron.sources.tables import CROPS

_VERSIONS = "(VALUES (1), (2)) versions(version)"
_AREA_COLUMN = "(column_no = 2 OR column_no BETWEEN 7 AND 17)"

_COLUMNS = """
SELECT source, place, heading, (row_number() OVER (PARTITION BY source ORDER BY place) - 1)::INT AS column_no
FROM (SELECT source, generate_subscripts(header, 1) AS place, lower(unnest(header)) AS heading FROM legacy_headers)
WHERE heading IS DISTINCT FROM 'cuartel'"""

_CELLS = f"""
SELECT source, row_pos, column_no, heading, cells[place] AS raw
FROM legacy_rows JOIN legacy_headers USING (source) LEFT JOIN ({_COLUMNS}) USING (source)"""


def _value_by_heading(heading: str) -> str:
    return f"first(figure ORDER BY column_no) FILTER (column_no >= 4 AND trim(heading, ' ') = '{heading}')"


_LINES = f"""
WITH cells AS (
    SELECT *, {number("raw")} AS written,
        CASE WHEN {_AREA_COLUMN} THEN max(raw) FILTER (column_no = 3) OVER (PARTITION BY source, row_pos) END AS scale
    FROM ({_CELLS})),
figures AS (
    SELECT *, coalesce(
        CASE scale WHEN 'CC' THEN written * 1.68 WHEN 'M' THEN written / 1000 WHEN 'MC' THEN written / 10000
        ELSE written END,
        CASE WHEN column_no BETWEEN 5 AND 18 THEN {parse_quantity_sql(points("raw"))} END,
        CASE WHEN {_AREA_COLUMN} THEN {number(points("raw"))} END) AS figure
    FROM cells)
SELECT source, row_pos, max(raw) FILTER (column_no = 0) AS holder,
    {tenure("max(raw) FILTER (column_no = 1)")} AS tenure,
    max(figure) FILTER (column_no = 2) AS area, max(raw) FILTER (column_no = 2) AS raw_area,
    max(raw) FILTER (column_no = 3) AS raw_unit,
    coalesce(list(figure ORDER BY column_no) FILTER (column_no >= 4), []) AS measures,
    count(*) FILTER (raw = '?' AND {_AREA_COLUMN}) > 0 AS illegible,
    count(*) FILTER ((column_no IN (7, 8, 9) AND figure >= 1) OR (column_no = 6 AND figure >= 10)) > 0 AS cultivated,
    {_value_by_heading("trigo")} AS wheat, {_value_by_heading("maíz")} AS maize, {_value_by_heading("lino")} AS flax, {_value_by_heading("cebada")} AS barley,
    {_value_by_heading("alfalfa")} AS alfalfa, {_value_by_heading("arados")} AS ploughs, {_value_by_heading("papas")} AS potatoes
FROM figures GROUP BY source, row_pos"""

_FARMS = f"""
SELECT *, CASE WHEN holder IS NULL THEN 0 WHEN area IS NULL THEN 1 WHEN tenure NOT IN ('A', 'M', 'P') THEN 3
    WHEN cultivated THEN 5 ELSE 4 END AS last_step
FROM ({_LINES}) JOIN {_VERSIONS} ON version = 1 OR NOT illegible"""

HEADER_RESOLUTION_SQL = """
SELECT source, len(names) < len(header) AS had_ward, names,
    list_position([contains(name, 'extensi') FOR name IN names], true) - 1 AS area_column,
    list_position([contains(name, 'explota') FOR name IN names], true) - 1 AS tenure_column,
    [crop FOR crop IN ['trigo', 'maíz', 'lino', 'cebada', 'alfalfa'] IF NOT list_contains(names, crop)] AS missing_crops
FROM (SELECT *, [trim(lower(h), ' ') FOR h IN header IF lower(h) IS DISTINCT FROM 'cuartel'] AS names
    FROM legacy_headers)"""

PARSE_ERRORS_SQL = f"SELECT * FROM ({_CELLS}) WHERE {_AREA_COLUMN} AND raw IS NOT NULL AND {number('raw')} IS NULL"

NORMALIZED_LINES_SQL = f"""
SELECT version, source, row_pos, holder, tenure, area,
    CASE WHEN raw_unit IN ('CC', 'M', 'MC') THEN 'H' ELSE raw_unit END AS unit, measures
FROM ({_FARMS})"""

FUNNEL_COUNTS_SQL = f"""
SELECT version, source, step, count(*) FILTER (last_step >= step) AS n_rows
FROM legacy_headers CROSS JOIN {_VERSIONS} CROSS JOIN (SELECT range::INT AS step FROM range(6))
LEFT JOIN ({_FARMS}) USING (version, source)
GROUP BY ALL"""

DISTRICT_REPORT_SQL = f"""
WITH farms AS (SELECT *, {size_class("area")} AS class_no FROM ({_FARMS}) JOIN {POPULATIONS} ON last_step >= population)
SELECT version, source, population, class_no, column_no, heading AS measure, count(row_pos) AS farms,
    coalesce(sum(CASE WHEN column_no = 2 THEN area ELSE measures[column_no - 3] END), 0) AS total
FROM ({_COLUMNS}) CROSS JOIN {_VERSIONS} CROSS JOIN {POPULATIONS} CROSS JOIN {CLASSES}
LEFT JOIN farms USING (version, source, population, class_no)
WHERE column_no = 2 OR column_no >= 4
GROUP BY ALL"""

REGIONAL_REPORT_SQL = f"WITH lines AS ({_FARMS}) " + each(
    f"SELECT {{0}} AS version, * FROM ({regional_report_sql(counted('SELECT * FROM lines WHERE version = {0}'))})",
    ("1", "2"),
    " UNION ALL ",
)

LATEST_REGIONAL_REPORT_SQL = f"SELECT * FROM ({REGIONAL_REPORT_SQL}) WHERE version = 2"


def _class_if(condition: str, area_col: str) -> str:
    is_eligible = "holder IS NOT NULL AND tenure IN ('A', 'M', 'P')"
    return f"coalesce(CASE WHEN {is_eligible} AND {condition} THEN {size_class(area_col)} END, 0)"


VERSION_COMPARISON_SQL = f"""
SELECT {_class_if("true", "area")} AS class_v1, {_class_if("NOT illegible", "area")} AS class_v2,
    {_class_if("NOT illegible", "latest")} AS class_v3, count(*) AS n_rows
FROM (SELECT *, {hectares("raw_area", "raw_unit")} AS latest FROM ({_LINES})) GROUP BY ALL"""

STACKED_LAYOUTS_SQL = f"""
SELECT 'current' AS layout, source, row_pos, holder, tenure, area, {each("{0}", CROPS)}, ploughs, steam_threshers
FROM ({NORMALIZED_FARMS_SQL})
UNION ALL BY NAME
SELECT 'legacy' AS layout, source, row_pos, holder, tenure, area, {each("{0}", CROPS)}, ploughs, potatoes
FROM ({_FARMS}) WHERE version = 2"""

ADDED_TENURE_TABLES_SQL = f"""
SELECT class_no, {BY_TENURE} FROM {CLASSES} LEFT JOIN ({counted(STACKED_LAYOUTS_SQL)}) USING (class_no)
    GROUP BY class_no"""
