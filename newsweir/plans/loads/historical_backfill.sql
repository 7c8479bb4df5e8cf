-- Every month's state after a backfill.
WITH arrivals AS (
    SELECT min(batch_start) AS month_start
    FROM batch_rows ANTI JOIN stored_articles ON gkgrecordid = gkg_record_id
    WHERE granularity = 'month' AND NOT batch_fails
        AND batch_start IN (FROM months EXCEPT SELECT month_start FROM batch_control WHERE status = 'done')
    GROUP BY gkgrecordid
)
SELECT month_start,
    CASE WHEN old.status IS DISTINCT FROM 'done' AND batch_fails THEN 'error' ELSE 'done' END AS status,
    coalesce(CASE WHEN old.status = 'done' OR batch_fails THEN old.rows_loaded ELSE n_rows END, 0) AS rows_loaded,
    (SELECT count(*) FROM arrivals WHERE arrivals.month_start = months.month_start) AS rows_inserted
FROM months
LEFT JOIN batch_control AS old USING (month_start)
LEFT JOIN batch_totals ON granularity = 'month' AND batch_start = month_start
