-- Runs of an organization's articles without a pause of more than 72 hours.
WITH marked AS (
    SELECT value AS organization, published_at, tone,
        published_at > lag(published_at) OVER (PARTITION BY value ORDER BY published_at) + INTERVAL 72 HOURS AS opens
    FROM article_values
    WHERE kind = 'organization' AND published_at IS NOT NULL
)
SELECT organization, min(published_at) AS episode_start, max(published_at) AS episode_end, count(*) AS n_articles,
    avg(tone) AS mean_tone, min(tone) AS min_tone
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY organization ORDER BY published_at) AS episode FROM marked)
GROUP BY organization, episode
HAVING n_articles >= 2
