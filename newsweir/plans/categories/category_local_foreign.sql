-- Each category by whether its articles are local and mention the country.
WITH classified AS (
    SELECT gkg_record_id, tone, coalesce(contains(media_outlet, '.cl'), false) AS is_local,
        coalesce(list_contains([place.country_code FOR place IN location_mentions], 'CI'), false) AS mentions
    FROM articles
)
SELECT category, ['neither', 'outlet_only', 'country_only', 'both'][1 + is_local::INT + 2 * mentions::INT] AS basis,
    count(*) AS n_articles, count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share,
    avg(tone) AS mean_tone, median(tone) AS median_tone
FROM members JOIN classified USING (gkg_record_id)
GROUP BY category, basis
