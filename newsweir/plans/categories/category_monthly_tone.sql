-- Every category in every month of the store's span.
WITH grid AS (
    SELECT category, unnest(
        (SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM articles)
    )::DATE AS month_start
    FROM categories
)
SELECT category, month_start, count(gkg_record_id) AS n_articles, n_articles / max(n_month) AS attention,
    avg(tone) AS mean_tone, count(*) FILTER (tone < 0) / nullif(count(tone), 0) AS negative_share,
    n_articles - lag(n_articles, 12) OVER (PARTITION BY category ORDER BY month_start) AS change_on_year
FROM grid
LEFT JOIN (FROM members JOIN articles USING (gkg_record_id)) USING (category, month_start)
LEFT JOIN (SELECT month_start, count(*) AS n_month FROM articles GROUP BY ALL) USING (month_start)
GROUP BY category, month_start
