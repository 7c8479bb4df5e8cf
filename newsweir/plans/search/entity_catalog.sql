-- Every searchable value with its reach.
SELECT kind, value, count(*) AS n_articles, count(DISTINCT media_outlet) AS n_outlets,
    min(published_at) AS first_seen, max(published_at) AS last_seen,
    first(media_outlet ORDER BY n_here DESC, media_outlet) AS top_outlet
FROM (SELECT *, count(media_outlet) OVER (PARTITION BY kind, value, media_outlet) AS n_here FROM article_values)
GROUP BY ALL
