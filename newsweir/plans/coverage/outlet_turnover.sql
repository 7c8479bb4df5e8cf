-- New, kept, returned and lost outlets per year.
WITH active AS (
    SELECT published_year, count(*) AS n_articles, list(published_year) OVER (PARTITION BY media_outlet) AS years,
        list_min(years) = published_year AS is_new, list_contains(years, published_year - 1) AS is_kept
    FROM articles
    WHERE published_at IS NOT NULL AND media_outlet IS NOT NULL
    GROUP BY published_year, media_outlet
),
lost AS (
    SELECT published_year + 1 AS published_year, count(*) AS n_lost
    FROM active WHERE NOT list_contains(years, published_year + 1) GROUP BY ALL
)
SELECT published_year, count(*) AS n_active, count(*) FILTER (is_new) AS n_new, count(*) FILTER (is_kept) AS n_kept,
    n_active - n_new - n_kept AS n_returned, coalesce(max(n_lost), 0) AS n_lost,
    sum(if(is_new, n_articles, 0)) / sum(n_articles) AS new_article_share
FROM active LEFT JOIN lost USING (published_year)
GROUP BY published_year
