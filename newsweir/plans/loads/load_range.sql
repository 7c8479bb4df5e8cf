-- The store after one range was loaded as a single batch.
SELECT gkg_record_id, false AS inserted, published_at, media_outlet, url, tone_raw FROM stored_articles
UNION ALL
SELECT gkgrecordid, true, published_at, sourcecommonname, documentidentifier, v2tone
FROM relevant ANTI JOIN stored_articles ON gkgrecordid = gkg_record_id
WHERE ingest_date >= DATE '2020-04-01' AND ingest_date < DATE '2020-06-10' AND reason IS NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY gkgrecordid)
