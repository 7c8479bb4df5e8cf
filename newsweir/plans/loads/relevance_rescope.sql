-- The stored articles under the whole-label rule, and the best copies of the ids that only that rule takes.
SELECT gkg_record_id,
    if(contains(media_outlet, '.cl') AND NOT list_contains(string_split(lower(media_outlet), '.')[2:], 'cl')
        AND NOT coalesce(list_contains([place.country_code FOR place IN location_mentions], 'CI'), false),
        'withdrawn', 'kept') AS action,
    published_at, media_outlet, url, tone_raw
FROM stored_articles
UNION ALL
SELECT gkgrecordid, 'added', published_at, sourcecommonname, documentidentifier, v2tone
FROM feed
WHERE list_contains(string_split(lower(sourcecommonname), '.')[2:], 'cl') AND NOT local_outlet AND NOT mentions_country
    AND reason IS NULL AND gkgrecordid NOT IN (SELECT gkg_record_id FROM stored_articles)
QUALIFY row_id = min(row_id) OVER (PARTITION BY gkgrecordid)
