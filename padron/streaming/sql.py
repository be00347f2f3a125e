"""DuckDB reference queries for the delivery streams' final results. Other streams match their batch equivalents."""

from __future__ import annotations

from padron.farms.sql import (
    CLASSES,
    CURRENT_DELIVERIES_SQL,
    ILLEGIBLE,
    counted,
    normalized_farms_sql,
)

DELIVERY_PROGRESS_SQL = f"""
SELECT source, make_timestamp(epoch_us(saved_at))::DATE AS day, count(DISTINCT delivery_id) AS deliveries,
    count(*) AS n_lines, count(*) FILTER ({ILLEGIBLE}) AS illegible_lines,
    count(*) FILTER (epoch_us(received_at) - epoch_us(saved_at) > 86400000000) AS late_lines
FROM (SELECT DISTINCT * FROM farm_deliveries) GROUP BY ALL"""

CURRENT_SUMMARY_SQL = f"""
WITH latest AS ({CURRENT_DELIVERIES_SQL})
SELECT source, class_no, delivery_id, count(row_pos) AS farms, coalesce(sum(area), 0) AS area
FROM (SELECT DISTINCT source, delivery_id FROM latest) CROSS JOIN {CLASSES}
LEFT JOIN ({counted(normalized_farms_sql("latest"))}) USING (source, class_no) GROUP BY ALL"""
