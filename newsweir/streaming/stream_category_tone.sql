-- Each category in four-week windows that start on Mondays.
SELECT category, window_start, count(*) AS n_articles, count(*) FILTER (tone < 0) AS n_negative, avg(tone) AS mean_tone
FROM (
    SELECT category, tone, date_trunc('week', published_day)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM members JOIN articles USING (gkg_record_id)
    WHERE published_at IS NOT NULL
)
GROUP BY ALL
