-- Runs of days without articles.
WITH empty_days AS (
    SELECT day, day - (row_number() OVER (ORDER BY day))::INT AS run,
        day IN (SELECT day_start FROM daily_control WHERE status = 'error')
            OR date_trunc('month', day) IN (SELECT month_start FROM batch_control WHERE status = 'error') AS failed
    FROM (
        SELECT unnest(generate_series(min(published_day), max(published_day), INTERVAL 1 DAY))::DATE AS day
        FROM articles
        EXCEPT SELECT published_day FROM articles
    )
)
SELECT min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days,
    count(*) FILTER (failed)::INT AS n_failed_days
FROM empty_days
GROUP BY run
