-- Days with at least three articles and five times the mean of the 28 days before.
SELECT DISTINCT ON (value, published_day) value AS organization, published_day AS spike_day,
    count(*) OVER today AS n_articles, count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
    avg(tone) OVER today AS tone_on_day, avg(tone) OVER earlier AS tone_before, avg(tone) OVER later AS tone_after
FROM article_values
WHERE kind = 'organization' AND published_at IS NOT NULL
WINDOW today AS (PARTITION BY value, published_day),
    earlier AS (
        PARTITION BY value ORDER BY published_day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ),
    later AS (
        PARTITION BY value ORDER BY published_day RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 7 DAYS FOLLOWING
    )
QUALIFY n_articles >= 3 AND 28 * n_articles >= 5 * n_before
