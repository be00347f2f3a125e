"""DuckDB reference queries for the roll jobs. Tests compare each job's output with its query's result.

The queries apply the rules step by step: a recursive CTE scans forward from each mother, and the last label wins.
"""

from __future__ import annotations

from padron.functions.sql import WHITE_SPACE, number

_SURNAME_EXPR = f"regexp_extract_all(name, '[^{WHITE_SPACE}]+')[-1]"

NAME_SPLIT_SQL = f"""
SELECT source, row_pos,
    CASE WHEN contains(name, ' ') THEN array_to_string(string_split(name, ' ')[:-2], ' ') ELSE name END AS given_name,
    {_SURNAME_EXPR} AS surname, {number("r.age")} AS age
FROM roll_lines r"""

_FAMILIES_CTE = f"""
WITH RECURSIVE people AS (
    SELECT *, {_SURNAME_EXPR} AS surname, {number("age")} AS years,
    row_number() OVER (PARTITION BY source ORDER BY row_pos) AS n
    FROM roll_lines),
mothers AS (
    SELECT m.*, p.surname AS family, p.sex = 'Male' AND p.marital_status = 'Married' AS after_husband
    FROM people m JOIN people p ON p.source = m.source AND p.n = m.n - 1
    WHERE m.sex = 'Female' AND m.marital_status IN ('Married', 'Single') AND m.children IS NOT NULL),
walk AS (
    SELECT source, n AS mother, family, years, n, row_pos FROM mothers
    UNION ALL
    SELECT w.source, w.mother, w.family, w.years, p.n, p.row_pos FROM walk w
    JOIN people p ON p.source = w.source AND p.n = w.n + 1 AND p.surname = w.family AND p.years < w.years),
spans AS (
    SELECT * FROM mothers JOIN (
        SELECT source, mother AS n, count(*) - 1 AS children_found, max(row_pos) FILTER (n > mother) AS last_child_pos
        FROM walk GROUP BY ALL) USING (source, n)),
writes AS (
    SELECT source, n, mother, family FROM walk WHERE n > mother
    UNION ALL SELECT source, n, n, family FROM spans WHERE children_found > 0
    UNION ALL SELECT source, n - 1, n, family FROM spans
    WHERE children_found > 0 OR (after_husband AND family IS NOT NULL)),
labelled AS (
    SELECT people.*, coalesce(family, '') AS family FROM people
    LEFT JOIN (SELECT source, n, arg_max(family, mother) AS family FROM writes GROUP BY ALL) USING (source, n))"""

CHILD_SPANS_SQL = f"{_FAMILIES_CTE} SELECT source, row_pos, family, years AS age, children_found, last_child_pos FROM spans"

FAMILY_LABELS_SQL = f"{_FAMILIES_CTE} SELECT source, row_pos, family FROM labelled"

FAMILY_REPORT_SQL = f"""{_FAMILIES_CTE}
SELECT source, family, count(*) AS people, count(years) AS ages_counted, avg(years) AS mean_age FROM labelled
    GROUP BY ALL"""

FERTILITY_SQL = f"""{_FAMILIES_CTE}
SELECT source, least(floor(years / 5) * 5, 50)::INT AS age_from, count(*) AS mothers, avg(declared) AS mean_declared,
    avg(children_found) AS mean_found, count(*) FILTER (children_found > declared) AS over_declared
FROM (SELECT *, {number("children")} AS declared FROM spans)
WHERE years BETWEEN 15 AND 110 AND declared BETWEEN 0 AND 30 GROUP BY ALL"""

HOUSEHOLDS_SQL = f"""{_FAMILIES_CTE},
marked AS (
    SELECT l.*, l.family IS DISTINCT FROM lag(l.family) OVER (PARTITION BY l.source ORDER BY l.n)
        OR coalesce(m.after_husband, false) AS starts
    FROM labelled l LEFT JOIN mothers m ON m.source = l.source AND m.n = l.n + 1)
SELECT source, min(row_pos) AS first_pos, max(row_pos) AS last_pos, family, first(name ORDER BY n) AS head_name,
    count(*) AS people, count(*) FILTER (years < 14) AS minors, avg(years) AS mean_age
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY source ORDER BY n) AS household FROM marked)
WHERE family <> '' GROUP BY source, household, family"""

REPEATED_PAGES_SQL = """
WITH windows AS (
    SELECT source, row_pos, row_number() OVER roll AS n, lead(row_pos, 4) OVER roll AS last_pos,
        list([name, sex, marital_status, age, children]) OVER (roll ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS cells
    FROM roll_lines WINDOW roll AS (PARTITION BY source ORDER BY row_pos)),
copies AS (
    SELECT *, n - min(n) OVER alike AS back, min(row_pos) OVER alike AS original
    FROM windows WHERE last_pos IS NOT NULL WINDOW alike AS (PARTITION BY source, cells) QUALIFY back >= 5)
SELECT source, min(row_pos) AS first_pos, max(last_pos) AS last_pos, min(original) AS original_pos,
    count(*) + 4 AS n_lines
FROM (SELECT *, n - row_number() OVER (PARTITION BY source, back ORDER BY n) AS stretch FROM copies)
GROUP BY source, back, stretch"""
