-- The default theme search.
SELECT gkg_record_id, published_at, media_outlet, url, tone AS tone_avg,
    len(list_intersect(theme_codes, ['NATURE_WATER', 'NATURE_GLACIER', 'MINING_TAILINGS']))::INT AS n_any
FROM articles
WHERE list_has_all(theme_codes, ['MINING_COPPER', 'GENERAL_OFFICIAL']) AND n_any > 0
    AND NOT list_contains(theme_codes, 'GENERAL_CRISIS')
