-- Days of done months, from the day on which the month was recorded, that are not done themselves.
SELECT day_start, processed_at AS month_recorded_at, (
    SELECT count(*) FROM relevant
    WHERE ingest_date = day_start AND reason IS NULL AND gkgrecordid NOT IN (SELECT gkg_record_id FROM stored_articles)
) AS rows_waiting
FROM (
    SELECT unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS day_start, processed_at
    FROM batch_control WHERE status = 'done'
)
WHERE day_start >= processed_at::DATE AND day_start NOT IN (SELECT day_start FROM daily_control WHERE status = 'done')
