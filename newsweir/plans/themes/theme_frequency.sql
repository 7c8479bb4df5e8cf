-- Every theme with its reach and rank.
SELECT value AS theme, count(*) AS n_articles, count(*) / (SELECT count(*) FROM articles) AS article_share,
    count(DISTINCT media_outlet) AS n_outlets, count(DISTINCT month_start) AS n_months, avg(tone) AS mean_tone,
    rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM article_values
WHERE kind = 'theme'
GROUP BY value
