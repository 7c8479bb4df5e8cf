-- Rows and first-seen ids per month, without and with the end day.
WITH taken AS (
    SELECT month_start, gkgrecordid, ingest_month = month_start AS inside,
        min(month_start) OVER (PARTITION BY gkgrecordid) AS first_inclusive,
        min(month_start) FILTER (ingest_month = month_start) OVER (PARTITION BY gkgrecordid) AS first_half_open
    FROM months JOIN relevant ON ingest_date BETWEEN month_start AND month_start + INTERVAL 1 MONTH
)
SELECT month_start, count(*) FILTER (inside) AS rows_half_open, count(inside) AS rows_inclusive,
    count(DISTINCT gkgrecordid) FILTER (first_half_open = month_start) AS ids_half_open,
    count(DISTINCT gkgrecordid) FILTER (first_inclusive = month_start) AS ids_inclusive
FROM months LEFT JOIN taken USING (month_start)
GROUP BY month_start
