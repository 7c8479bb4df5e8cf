-- Each month's recorded state against what the store holds.
WITH counted AS (
    SELECT month_start,
        count(*) FILTER (status = 'done') AS done_days, count(*) FILTER (status = 'error') AS error_days,
        (SELECT count(*) FROM articles WHERE articles.month_start = months.month_start) AS n_articles
    FROM months LEFT JOIN daily_control ON date_trunc('month', day_start) = month_start
    GROUP BY month_start
)
SELECT month_start, coalesce(status, 'missing') AS status, rows_loaded::BIGINT AS rows_loaded, done_days, error_days,
    n_articles, coalesce(status = 'error', false) OR error_days > 0 OR n_articles = 0 AS needs_attention,
    (SELECT count(*) FROM articles) AS total_articles, (SELECT max(published_day) FROM articles) AS last_published_day
FROM counted LEFT JOIN batch_control USING (month_start)
