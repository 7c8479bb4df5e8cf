-- Each organization's days, with the 30 days that end there.
SELECT DISTINCT ON (value, published_day) value AS organization, published_day,
    count(*) OVER today AS n_articles, avg(tone) OVER today AS mean_tone,
    count(*) OVER lately AS n_articles_30d, avg(tone) OVER lately AS mean_tone_30d
FROM article_values
WHERE kind = 'organization' AND published_at IS NOT NULL
WINDOW today AS (PARTITION BY value, published_day),
    lately AS (PARTITION BY value ORDER BY published_day RANGE INTERVAL 29 DAYS PRECEDING)
