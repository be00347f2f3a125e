"""DuckDB reference queries for the linkage jobs. The tests compare each job's output with its reference query."""

from __future__ import annotations

from padron.farms.sql import COUNTED_FARMS_SQL
from padron.functions.sql import normalize_text_sql, size_class
from padron.land.sql import DISTRICT_TOTALS_SQL, VALID_PARCELS_SQL
from padron.population.sql import RURAL_PEOPLE_SQL
from padron.rolls.sql import HOUSEHOLDS_SQL

_BAND_EDGES = "[10, 100, 200, 500, 1000, 2500]"
_FARMS = f"SELECT *, {normalize_text_sql('source')} AS district, {normalize_text_sql('holder')} AS name FROM ({COUNTED_FARMS_SQL})"

SIZE_SHIFT_SQL = f"""
WITH land AS (
    SELECT district, {size_class("area", _BAND_EDGES)} AS band, area AS farmed FROM ({_FARMS})
    UNION ALL BY NAME
    SELECT district, {size_class("hectares", _BAND_EDGES)} AS band, hectares AS held FROM ({DISTRICT_TOTALS_SQL}))
SELECT district, band, count(farmed) AS farms_1895, coalesce(sum(farmed), 0) AS area_1895,
    area_1895 / nullif(sum(sum(farmed)) OVER (PARTITION BY district), 0) AS share_1895,
    count(held) AS owners_1914, coalesce(sum(held), 0) AS area_1914,
    area_1914 / nullif(sum(sum(held)) OVER (PARTITION BY district), 0) AS share_1914
FROM (SELECT DISTINCT district FROM land) CROSS JOIN (SELECT range::INT AS band FROM range(1, 8))
LEFT JOIN land USING (district, band) GROUP BY district, band"""

DISTRICT_PROFILE_SQL = f"""
SELECT district, count(area) AS farms, coalesce(sum(area), 0) AS farm_area, avg((tenure <> 'P')::INT) AS tenant_share,
    count(owner) AS owners, coalesce(sum(hectares), 0) AS owned_hectares, count(setting) AS rural_people,
    count(*) FILTER (years < 14) AS minors,
    avg((in_school IS NOT DISTINCT FROM 'si')::INT) FILTER (years < 14) AS school_share
FROM (
    SELECT district, area, tenure FROM ({_FARMS})
    UNION ALL BY NAME ({DISTRICT_TOTALS_SQL})
    UNION ALL BY NAME SELECT {normalize_text_sql("district")} AS district, setting, years, in_school FROM ({RURAL_PEOPLE_SQL}))
GROUP BY district"""

HOLDER_OWNER_LINKS_SQL = f"""
WITH owners AS (
    SELECT {normalize_text_sql("district")} AS district, {normalize_text_sql("first_name || ' ' || last_name")} AS name,
        count(*) AS parcels_1914, sum(hundredths) / 100 AS hectares_1914
    FROM ({VALID_PARCELS_SQL}) GROUP BY ALL)
SELECT district, name, count(*) AS farms_1895, sum(area) AS area_1895, parcels_1914, hectares_1914,
    NOT bool_or(tenure = 'P') AS became_owner
FROM ({_FARMS}) JOIN owners USING (district, name) WHERE name <> '' GROUP BY ALL"""

HOLDER_HOUSEHOLDS_SQL = f"""
WITH homes AS (SELECT *, nullif({normalize_text_sql("head_name")}, '') AS name FROM ({HOUSEHOLDS_SQL})),
matched AS (
    SELECT class_no, tenure, count(first_pos) AS homes, sum(people) AS people, sum(minors) AS minors
    FROM ({_FARMS}) LEFT JOIN homes USING (source, name) GROUP BY source, row_pos, class_no, tenure)
SELECT class_no, tenure, count(*) AS farms, count(*) FILTER (homes = 1) AS linked,
    count(*) FILTER (homes > 1) AS ambiguous,
    avg(people) FILTER (homes = 1) AS mean_people, avg(minors) FILTER (homes = 1) AS mean_minors
FROM matched GROUP BY ALL"""
