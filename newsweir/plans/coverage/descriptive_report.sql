-- The store at three levels of detail.
SELECT CASE grouping(published_year, media_type) WHEN 0 THEN 'year_type' WHEN 1 THEN 'year' ELSE 'total' END AS level,
    published_year, media_type, count(*) AS n_articles, count(DISTINCT media_outlet) AS n_outlets,
    count(*) FILTER (len(theme_codes) > 0) AS n_with_themes, min(published_at) AS first_published_at,
    max(published_at) AS last_published_at, avg(tone) AS mean_tone
FROM articles
GROUP BY ROLLUP (published_year, media_type)
