-- Outlets on which the substring rule and the whole-label rule disagree.
SELECT sourcecommonname, if(local_outlet, 'loose_only', 'strict_only') AS verdict, count(*) AS n_rows,
    count(*) FILTER (NOT mentions_country) AS n_decided, min(ingest_date) AS first_day, max(ingest_date) AS last_day
FROM feed
WHERE local_outlet <> list_has_any(string_split(sourcecommonname, '.')[2:], ['cl', 'cL', 'Cl', 'CL'])
GROUP BY ALL
