-- The relevant rows of 2019.
SELECT * EXCLUDE (ingest_date),
    coalesce(contains(v2locations, '#CI#'), false) AS mentions_country,
    coalesce(contains(sourcecommonname, '.cl'), false) AS local_outlet
FROM news_feed
WHERE year(ingest_date) = 2019 AND (mentions_country OR local_outlet)
