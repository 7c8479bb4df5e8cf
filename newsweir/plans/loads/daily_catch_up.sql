-- The counts of every failed or missed day when it is loaded again.
WITH arrivals AS (
    SELECT min(ingest_date) AS day_start
    FROM relevant ANTI JOIN stored_articles ON gkgrecordid = gkg_record_id
    WHERE reason IS NULL AND ingest_date IN (SELECT day_start FROM open_days)
    GROUP BY gkgrecordid
)
SELECT day_start, status AS previous_status, coalesce(n_rows, 0) AS rows_loaded, coalesce(n_bad, 0) AS rows_rejected,
    (SELECT count(*) FROM arrivals WHERE arrivals.day_start = open_days.day_start) AS rows_inserted
FROM open_days LEFT JOIN batch_totals ON granularity = 'day' AND batch_start = day_start
