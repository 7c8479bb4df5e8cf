-- Every batch of a backfill on 2020-04-30 and of the daily update that follows on 2020-06-18.
WITH history AS (
    FROM batch_rows
    WHERE granularity = 'month' AND is_kept AND NOT batch_fails
        AND batch_start BETWEEN DATE '2015-02-01' AND DATE '2020-04-01'
    QUALIFY batch_start = min(batch_start) OVER (PARTITION BY gkgrecordid)
),
batches AS (
    SELECT 'month' AS granularity, month_start AS batch_start FROM months WHERE month_start <= DATE '2020-04-01'
    UNION ALL
    SELECT 'day', unnest(generate_series(max(published_at)::DATE + 1, DATE '2020-06-17', INTERVAL 1 DAY))::DATE
    FROM history
),
arrivals AS (
    SELECT granularity, batch_start, gkgrecordid
    FROM batch_rows JOIN batches USING (granularity, batch_start)
    WHERE NOT batch_fails
    QUALIFY row_number() OVER (PARTITION BY gkgrecordid ORDER BY granularity = 'day', batch_start) = 1
)
SELECT granularity, batch_start, CASE WHEN batch_fails THEN 'error' ELSE 'done' END AS status,
    CASE WHEN NOT batch_fails THEN n_rows ELSE 0 END AS rows_loaded, count(gkgrecordid) AS rows_inserted
FROM batches
LEFT JOIN batch_totals USING (granularity, batch_start)
LEFT JOIN arrivals USING (granularity, batch_start)
GROUP BY ALL
