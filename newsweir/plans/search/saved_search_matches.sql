-- Every search tested against every article.
SELECT search_id, gkg_record_id, published_at
FROM saved_searches AS s
JOIN (SELECT *, [place.country_code FOR place IN location_mentions] AS countries FROM articles) AS a
    ON (coalesce(list_count(all_themes), 0) = 0 OR list_has_all(theme_codes, list_distinct(all_themes)))
    AND (coalesce(list_count(any_organizations), 0) = 0 OR list_has_any(organization_names, any_organizations))
    AND (coalesce(list_count(any_persons), 0) = 0 OR list_has_any(person_names, any_persons))
    AND (country_code IS NULL OR list_contains(countries, country_code))
    AND (s.media_outlet IS NULL OR s.media_outlet = a.media_outlet)
    AND (from_day IS NULL OR published_day >= from_day)
    AND (to_day IS NULL OR published_day < to_day)
