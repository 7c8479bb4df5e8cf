-- Both control tables after the attempts. An existing row counts as its batch's first event.
WITH events AS (
    SELECT 'month' AS granularity, month_start AS batch_start, status, rows_loaded, processed_at, 0 AS turn,
        true AS sets_count
    FROM batch_control
    UNION ALL
    SELECT 'day', day_start, status, rows_loaded, processed_at, 0, true FROM daily_control
    UNION ALL
    SELECT granularity, batch_start, status, rows_loaded, processed_at,
        dense_rank() OVER (ORDER BY processed_at, attempt_id), status = 'done'
    FROM batch_attempts
    WHERE granularity IN ('month', 'day') AND status IN ('done', 'error')
)
SELECT granularity, batch_start, last(status ORDER BY turn) AS status,
    CASE WHEN bool_or(sets_count) THEN last(rows_loaded ORDER BY sets_count, turn) ELSE 0 END::BIGINT AS rows_loaded,
    first(processed_at ORDER BY turn) AS processed_at
FROM events
GROUP BY ALL
