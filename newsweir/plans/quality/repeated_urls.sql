-- URLs with several articles.
SELECT url, count(*) AS n_articles, first(gkg_record_id ORDER BY published_at NULLS LAST, gkg_record_id) AS first_id,
    min(published_at) AS first_published_at, max(published_at) AS last_published_at,
    max(tone) - min(tone) AS tone_spread
FROM articles
WHERE url <> ''
GROUP BY url
HAVING n_articles > 1
