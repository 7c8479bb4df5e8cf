-- Done batches whose recorded count is not the feed's, and of which the store lacks an id.
WITH recorded AS (
    SELECT 'month' AS granularity, month_start AS batch_start, status, rows_loaded FROM batch_control
    UNION ALL SELECT 'day', day_start, status, rows_loaded FROM daily_control
),
missing AS (
    SELECT granularity, batch_start, count(DISTINCT gkgrecordid) AS ids_missing
    FROM batch_rows WHERE reason IS NULL AND gkgrecordid NOT IN (SELECT gkg_record_id FROM stored_articles)
    GROUP BY ALL
)
SELECT granularity, batch_start, rows_loaded::BIGINT AS rows_loaded, n_rows AS rows_in_feed, ids_missing
FROM recorded JOIN batch_totals USING (granularity, batch_start) JOIN missing USING (granularity, batch_start)
WHERE status = 'done' AND rows_loaded <> rows_in_feed
