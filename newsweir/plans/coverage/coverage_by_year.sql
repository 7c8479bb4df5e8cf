-- Articles against outlets, per year.
SELECT *, n_articles / nullif(n_outlets, 0) AS articles_per_outlet,
    nullif(corr(n_articles, n_outlets) OVER (), 'NaN'::DOUBLE) AS correlation
FROM (
    SELECT published_year, count(*) AS n_articles, count(DISTINCT media_outlet) AS n_outlets
    FROM articles WHERE published_at IS NOT NULL GROUP BY ALL
)
