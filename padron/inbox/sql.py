"""DuckDB reference query for the transcription profile. The tests compare the job's output against it."""

from __future__ import annotations

from padron.functions.sql import WHITE_SPACE, each, number

_CELLS = each(
    """SELECT '{0}' AS table_name, source, field, cell
    FROM {0} UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (source, row_pos))))""",
    ("farm_returns", "parcels", "persons", "roll_lines"),
    " UNION ALL ",
)

CELL_PROFILE_SQL = f"""
WITH classed AS (
    SELECT *, {number("cell")} AS figure, count(cell) OVER (PARTITION BY table_name, source, field, cell) AS n,
        CASE WHEN cell IS NULL THEN 'missing' WHEN regexp_full_match(cell, '[{WHITE_SPACE}]*') THEN 'blank'
            WHEN cell = '?' THEN 'illegible' WHEN figure IS NOT NULL THEN 'numbers' ELSE 'texts' END AS kind
    FROM ({_CELLS}))
SELECT table_name, source, field, count(*) AS n_rows,
    {each("count(*) FILTER (kind = '{0}') AS {0}", ("missing", "blank", "illegible", "numbers", "texts"))},
    min(figure) AS lowest, max(figure) AS highest, count(DISTINCT cell) AS distinct_values,
    first(cell ORDER BY n DESC, cell) AS commonest, max(n) AS commonest_count
FROM classed GROUP BY table_name, source, field"""
