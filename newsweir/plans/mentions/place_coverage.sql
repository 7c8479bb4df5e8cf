-- Mentions and articles per country and region.
WITH per_article AS (
    SELECT place.country_code, coalesce(place.adm1_code, '') AS adm1_code, gkg_record_id, media_outlet, tone,
        count(*) AS n_mentions
    FROM (SELECT *, unnest(location_mentions) AS place FROM articles)
    WHERE place.country_code <> ''
    GROUP BY ALL
),
countries AS (SELECT country_code, count(DISTINCT gkg_record_id) AS n_country FROM per_article GROUP BY ALL)
SELECT country_code, adm1_code, sum(n_mentions)::BIGINT AS n_mentions, count(*) AS n_articles,
    count(DISTINCT media_outlet) AS n_outlets, avg(tone) AS mean_tone, count(*) / max(n_country) AS country_share
FROM per_article JOIN countries USING (country_code)
GROUP BY ALL
