-- The state of each day after the high-water mark, after a daily update.
WITH days AS (
    SELECT unnest(generate_series(max(published_day) + 1, DATE '2020-06-17', INTERVAL 1 DAY))::DATE AS day_start
    FROM articles
),
arrivals AS (
    SELECT min(batch_start) AS day_start
    FROM batch_rows ANTI JOIN stored_articles ON gkgrecordid = gkg_record_id
    WHERE granularity = 'day' AND NOT batch_fails
        AND batch_start IN (FROM days EXCEPT SELECT day_start FROM daily_control WHERE status = 'done')
    GROUP BY gkgrecordid
)
SELECT day_start,
    CASE WHEN old.status IS DISTINCT FROM 'done' AND batch_fails THEN 'error' ELSE 'done' END AS status,
    coalesce(CASE WHEN old.status = 'done' OR batch_fails THEN old.rows_loaded ELSE n_rows END, 0) AS rows_loaded,
    (SELECT count(*) FROM arrivals WHERE arrivals.day_start = days.day_start) AS rows_inserted
FROM days
LEFT JOIN daily_control AS old USING (day_start)
LEFT JOIN batch_totals ON granularity = 'day' AND batch_start = day_start
