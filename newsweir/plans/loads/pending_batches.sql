-- The months and days that are not done, with their relevant rows.
WITH pending AS (
    SELECT 'month' AS granularity, month_start AS batch_start, status
    FROM months LEFT JOIN batch_control USING (month_start)
    WHERE status IS DISTINCT FROM 'done'
    UNION ALL
    SELECT 'day', day_start, status FROM open_days
)
SELECT granularity, batch_start, if(status IS NULL, 'missing', 'error') AS reason, coalesce(n_rows, 0) AS rows_waiting
FROM pending LEFT JOIN batch_totals USING (granularity, batch_start)
