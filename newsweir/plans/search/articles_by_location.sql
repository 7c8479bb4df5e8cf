-- The default location search.
SELECT gkg_record_id, published_at, media_outlet, url, count(*)::INT AS n_mentions,
    count(DISTINCT place.feature_id)::INT AS n_places, min(place.char_offset) AS first_offset
FROM (SELECT *, unnest(location_mentions) AS place FROM articles)
WHERE place.location_type = 4 AND place.country_code = 'CI' AND place.adm1_code = 'CI03'
GROUP BY ALL
