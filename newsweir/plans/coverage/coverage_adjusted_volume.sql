-- Monthly volume against its least-squares line on the number of outlets.
WITH volume AS (
    SELECT month_start, count(*) AS n_articles, count(DISTINCT media_outlet) AS n_outlets
    FROM articles WHERE published_at IS NOT NULL GROUP BY ALL
),
fitted AS (
    SELECT *, if(var_pop(n_outlets) OVER () > 0, regr_slope(n_articles, n_outlets) OVER (), 0) AS slope,
        avg(n_articles) OVER () - slope * avg(n_outlets) OVER () AS intercept
    FROM volume
)
SELECT *, intercept + slope * n_outlets AS expected_articles,
    CASE WHEN expected_articles > 0 THEN n_articles / expected_articles END AS volume_ratio
FROM fitted
