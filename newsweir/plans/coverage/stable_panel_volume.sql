-- Monthly figures of all outlets and of those present in every year.
WITH panel AS (
    SELECT media_outlet, true AS in_panel
    FROM articles
    WHERE media_outlet IS NOT NULL
    GROUP BY media_outlet
    HAVING count(DISTINCT published_year) = (SELECT count(DISTINCT published_year) FROM articles)
)
SELECT month_start, count(*) AS n_articles, count(in_panel) AS panel_articles,
    panel_articles / n_articles AS panel_share, avg(tone) AS mean_tone, avg(tone) FILTER (in_panel) AS panel_tone,
    (SELECT count(*) FROM panel) AS panel_outlets
FROM articles LEFT JOIN panel USING (media_outlet)
WHERE published_at IS NOT NULL
GROUP BY month_start
