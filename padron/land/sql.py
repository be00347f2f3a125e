"""DuckDB reference queries for the land jobs. The tests compare each job's output with its reference query."""

from __future__ import annotations

from padron.functions.sql import HOLDING_EDGES, normalize_text_sql, number, size_class

_PARCELS = f"""
SELECT *, coalesce(last_name, '-') || ' ' || coalesce(first_name, '-') AS owner,
    round_even({number("surface_m2")} / 10000 * 100, 0) AS hundredths,
    coalesce(hundredths > 100 AND prop IS DISTINCT FROM 'E', false) AS kept
FROM parcels"""

VALID_PARCELS_SQL = f"SELECT * FROM ({_PARCELS}) WHERE kept"

CLEAN_PARCELS_SQL = f"""
SELECT source, row_pos, coalesce(photo, '-') AS photo, owner, hundredths / 100 AS hectares, kept FROM ({_PARCELS})"""

OWNER_TOTALS_SQL = f"""
SELECT *, {size_class("hectares", HOLDING_EDGES)} AS class_no
FROM (SELECT source, owner, count(*) AS parcels, sum(hundredths) / 100 AS hectares FROM ({VALID_PARCELS_SQL})
    GROUP BY ALL)"""

_NAMED_OWNERS = f"SELECT * FROM ({OWNER_TOTALS_SQL}) WHERE owner <> '- -'"

LANDHOLDING_SQL = f"""
SELECT source, class_no, ['Hasta 10', '11 a 100', '101 a 200', '201 a 500', '501 a 1000', '1001 a 2500', '2501 a 4999',
    'más de 5000'][class_no] || ' hectáreas' AS size_class, count(*) AS owners, round(sum(hectares), 2) AS hectares
FROM ({OWNER_TOTALS_SQL}) GROUP BY ALL"""

DISTRICT_TOTALS_SQL = f"""
SELECT {normalize_text_sql("district")} AS district, owner, sum(hundredths) / 100 AS hectares
FROM ({VALID_PARCELS_SQL}) WHERE district IS NOT NULL GROUP BY ALL"""

DISTRICT_LANDHOLDING_SQL = f"""
SELECT *, hectares / sum(hectares) OVER (PARTITION BY district) AS land_share FROM (
    SELECT district, {size_class("hectares", HOLDING_EDGES)} AS class_no, count(*) AS owners,
    round(sum(hectares), 2) AS hectares
    FROM ({DISTRICT_TOTALS_SQL}) GROUP BY ALL)"""

CONCENTRATION_SQL = f"""
WITH named AS ({_NAMED_OWNERS}),
gaps AS (SELECT source, sum(abs(a.hectares - b.hectares)) AS gaps FROM named a JOIN named b USING (source)
    GROUP BY source),
files AS (
    SELECT source, count(*) AS owners, round(sum(hectares), 2) AS hectares, median(hectares) AS median_hectares,
        list(hectares ORDER BY hectares DESC) AS falling
    FROM named GROUP BY source)
SELECT source, owners, hectares, gaps / (2 * owners * hectares) AS gini,
    list_sum(falling[:(owners + 9) // 10]) / hectares AS top_tenth_share, median_hectares
FROM files JOIN gaps USING (source)"""

LORENZ_CURVE_SQL = f"""
WITH ranked AS (
    SELECT hectares AS holding, row_number() OVER (ORDER BY hectares) AS place, count(*) OVER () AS n,
    sum(hectares) OVER () AS land
    FROM ({_NAMED_OWNERS}))
SELECT range::INT AS percent, count(*) AS owners, round(sum(holding), 2) AS hectares, max(holding) AS largest_holding,
    sum(holding) / max(land) AS land_share
FROM range(1, 101) JOIN ranked ON place <= (n * range + 99) // 100 GROUP BY ALL"""

TOP_LANDOWNERS_SQL = f"""
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY hectares DESC, owner))::INT AS place,
    owner, parcels, hectares, land_share
FROM (SELECT *, hectares / sum(hectares) OVER (PARTITION BY source) AS land_share FROM ({OWNER_TOTALS_SQL}))
WHERE owner <> '- -' QUALIFY place <= 10"""

NAME_TOTALS_SQL = f"""
SELECT source, {normalize_text_sql("owner")} AS name, count(*) AS parcels, sum(hundredths) AS hundredths
FROM ({VALID_PARCELS_SQL}) WHERE last_name IS NOT NULL AND first_name IS NOT NULL GROUP BY ALL"""

OWNERS_ACROSS_FILES_SQL = f"""
SELECT *, {size_class("hectares", HOLDING_EDGES)} AS pooled_class,
    {size_class("largest_file_hectares", HOLDING_EDGES)} AS file_class
FROM (
    SELECT name, count(*) AS files, sum(parcels)::BIGINT AS parcels, sum(hundredths) / 100 AS hectares,
        max(hundredths) / 100 AS largest_file_hectares, first(source ORDER BY hundredths DESC, source) AS main_source
    FROM ({NAME_TOTALS_SQL}) GROUP BY name)
WHERE files > 1"""

REGISTER_AUDIT_SQL = f"""
WITH lines AS (
    SELECT *, if(regexp_full_match(record_no, '[0-9]{{1,18}}'), try_cast(record_no AS BIGINT), NULL) AS number,
        row_number() OVER (PARTITION BY source, photo, record_no, district, last_name, first_name, surface_m2, prop
            ORDER BY row_pos) > 1 AS again
    FROM ({_PARCELS})),
gaps AS (SELECT *, greatest(number - lag(number) OVER (PARTITION BY source ORDER BY number) - 1, 0) AS gap FROM lines),
owners AS (
    SELECT source, sum(hundredths) / 100 AS reported, sum(hundredths) FILTER (NOT again) / 100 AS once
    FROM lines WHERE kept GROUP BY source, owner),
fallen AS (
    SELECT source, count(*) AS owners FROM owners
    WHERE {size_class("once", HOLDING_EDGES)} < {size_class("reported", HOLDING_EDGES)} GROUP BY source)
SELECT source, count(*) AS n_rows, count(*) - count(number) AS unnumbered, sum(gap)::BIGINT AS missing_numbers,
    max(gap) AS longest_gap, count(*) FILTER (again) AS repeats,
    coalesce(sum(hundredths) FILTER (again AND kept), 0) / 100 AS repeated_hectares,
    coalesce(max(owners), 0) AS owners_reclassed
FROM gaps LEFT JOIN fallen USING (source) GROUP BY source"""
