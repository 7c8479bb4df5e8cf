-- The default name search.
SELECT gkg_record_id, published_at, media_outlet, url, tone AS tone_avg,
    list_has_any(organization_names, ['Minera Torvalque', 'Banco Zelmirano']) AS has_organization,
    list_contains(person_names, 'Ilvarax Quenzor') AS has_person
FROM articles
WHERE has_organization OR has_person
