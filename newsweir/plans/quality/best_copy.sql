-- The most complete copy of every id.
SELECT gkgrecordid, count(*) OVER copies AS n_copies, content_chars, date, documentidentifier, v2tone, v2themes,
    ingest_date
FROM feed
WHERE gkgrecordid IS NOT NULL
WINDOW copies AS (PARTITION BY gkgrecordid)
QUALIFY row_id = min(row_id) OVER copies
