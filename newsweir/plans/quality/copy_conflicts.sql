-- How the copies of each repeated id differ.
SELECT gkgrecordid, count(*) AS n_copies,
    count(DISTINCT [date, sourcecollectionidentifier, sourcecommonname, documentidentifier, v2tone, v2themes,
        v2organizations, v2persons, v2locations, amounts, quotations, allnames]) AS n_versions,
    count(DISTINCT ingest_month) AS n_months, count(*) FILTER (NOT has_themes) AS n_without_themes,
    min(content_chars) AS min_chars, max(content_chars) AS max_chars,
    max((has_themes, content_chars)) > max((has_themes, content_chars)) FILTER (ingest_month = first_month)
        AS richer_later
FROM (SELECT *, min(ingest_month) OVER (PARTITION BY gkgrecordid) AS first_month FROM feed)
WHERE gkgrecordid IS NOT NULL
GROUP BY gkgrecordid
HAVING n_copies > 1
