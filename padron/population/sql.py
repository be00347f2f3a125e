"""DuckDB reference queries for the population jobs. Tests compare each job's output with its query's result."""

from __future__ import annotations

from padron.functions.sql import each, normalize_text_sql, number
from padron.sources.tables import PERSON_CELLS

TYPED_PERSONS_SQL = f"""
SELECT *, {number("age")} AS years, lower(profession) IN ('chacarero', 'agricultor', 'estanciero') AS farmer
    FROM persons"""

RURAL_PEOPLE_SQL = (
    f"{TYPED_PERSONS_SQL} WHERE setting = 'Rural' AND district IS NOT NULL"
)

DISTRICT_COUNTS_SQL = f"""
WITH rural AS ({RURAL_PEOPLE_SQL})
SELECT district, report, category, count(*) AS people FROM (
    SELECT district, 'profession' AS report, lower(profession) AS category FROM rural
    UNION ALL SELECT district, 'birthplace', birthplace FROM rural
    UNION ALL SELECT district, 'farmer_birthplace', birthplace FROM rural WHERE farmer)
WHERE category IS NOT NULL GROUP BY ALL"""

OVERALL_COUNTS_SQL = f"SELECT report, category, sum(people)::BIGINT AS people FROM ({DISTRICT_COUNTS_SQL}) GROUP BY ALL"

MINORS_PROFILE_SQL = f"""
SELECT district, avg((literate IS NOT DISTINCT FROM 'si')::INT) FILTER (years < 14) AS literate_share,
    avg((in_school IS NOT DISTINCT FROM 'si')::INT) FILTER (years < 14) AS school_share,
    avg((profession IS NOT NULL)::INT) FILTER (years < 14) AS working_share, count(*) FILTER (years < 14) AS minors,
    count(*) FILTER (years < 14 AND sex = 'Mujer') AS girls, count(*) FILTER (years < 14 AND sex = 'Varón') AS boys
FROM ({RURAL_PEOPLE_SQL}) GROUP BY district"""

AGE_PYRAMID_SQL = f"""
WITH aged AS (
    SELECT district, sex, least(floor(years / 5) * 5, 80)::INT AS age_from FROM ({RURAL_PEOPLE_SQL})
    WHERE years BETWEEN 0 AND 110),
bands AS (
    SELECT district, age_from, count(*) AS people, count(*) FILTER (sex = 'Mujer') AS women,
    count(*) FILTER (sex = 'Varón') AS men
    FROM (SELECT * FROM aged UNION ALL SELECT NULL, sex, age_from FROM aged) GROUP BY ALL)
SELECT *, 100 * men / nullif(women, 0) AS men_per_100_women, people / sum(people) OVER (PARTITION BY district) AS share
FROM bands"""

AGE_HEAPING_SQL = f"""
SELECT *, 500 * heaped / people AS whipple_index FROM (
    SELECT district, CASE WHEN literate IN ('si', 'no') THEN literate ELSE 'other' END AS literacy,
        count(*) AS people, count(*) FILTER (years % 5 = 0) AS heaped
    FROM ({TYPED_PERSONS_SQL}) WHERE district IS NOT NULL AND years = floor(years) AND years BETWEEN 23 AND 62
    GROUP BY ALL)"""

LITERACY_BY_BIRTHPLACE_SQL = f"""
WITH adults AS (
    SELECT *, (literate IS NOT DISTINCT FROM 'si')::INT AS reader
    FROM ({RURAL_PEOPLE_SQL}) WHERE birthplace IS NOT NULL AND years BETWEEN 14 AND 110)
SELECT birthplace, count(*) AS adults, avg(reader) AS literate_share, avg(peers) AS expected_share,
    count(*) FILTER (farmer) / count(*) AS farmer_share
FROM (SELECT *, avg(reader) OVER (PARTITION BY district, floor(years / 10)) AS peers FROM adults) GROUP BY birthplace"""

_UNREADABLE_SQL = "CASE WHEN c_{0} IS NULL AND {0} NOT IN ('', '?', '-') THEN '{0}' END"

MICRODATA_SQL = rf"""
WITH cells AS (SELECT source, row_pos, {each(normalize_text_sql("{0}") + " AS {0}", PERSON_CELLS)} FROM persons),
spellings AS (SELECT profession AS word, count(*) AS people FROM cells WHERE profession <> '' GROUP BY ALL),
standards AS (
    SELECT a.word AS profession, first(b.word ORDER BY b.people DESC, b.word) AS standard
    FROM spellings a JOIN spellings b ON b.people >= 10 * a.people AND abs(len(a.word) - len(b.word)) <= 1
    WHERE list_bool_or([
        left(a.word, n) = left(b.word, n) AND substr(a.word, n + 1 + (len(a.word) >= len(b.word))::INT)
            = substr(b.word, n + 1 + (len(b.word) >= len(a.word))::INT) FOR n IN range(len(a.word) + 1)])
    GROUP BY ALL),
coded AS (
    SELECT *, CASE WHEN district NOT IN ('', '?', '-') THEN district END AS c_district,
        CASE WHEN setting IN ('rural', 'urbana', 'fluvial') THEN setting END AS c_setting,
        CASE WHEN profession NOT IN ('', '?', '-') THEN coalesce(standard, profession) END AS c_profession,
        CASE WHEN birthplace NOT IN ('', '?', '-') THEN birthplace END AS c_birthplace,
        try_cast(replace(regexp_extract(age, '^(\d+([.,]\d+)?) ?(anos?|m|mes|meses|dias?)?$', 1), ',', '.') AS DOUBLE)
            / CASE WHEN age LIKE '%m%' THEN 12 WHEN age LIKE '%dia%' THEN 365 ELSE 1 END AS years,
        CASE WHEN years <= 110 THEN years END AS c_age,
        CASE WHEN sex IN ('mujer', 'm') THEN 'mujer' WHEN sex IN ('varon', 'v') THEN 'varon' END AS c_sex,
        {each("CASE {0} WHEN 'si' THEN true WHEN 'no' THEN false END AS c_{0}", ("literate", "in_school"))}
    FROM cells LEFT JOIN standards USING (profession))
SELECT source, row_pos, {each("c_{0} AS {0}", PERSON_CELLS)}, [
    name FOR name IN [{each(_UNREADABLE_SQL, ("setting", "age", "sex", "literate", "in_school"))}] IF name IS NOT NULL
] AS unreadable
FROM coded"""
