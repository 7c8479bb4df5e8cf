-- The most complete relevant copy of every id.
SELECT gkgrecordid, date, sourcecommonname, documentidentifier, v2tone, v2themes, count(*) OVER copies AS n_copies
FROM relevant
WHERE gkgrecordid IS NOT NULL
WINDOW copies AS (PARTITION BY gkgrecordid)
QUALIFY row_id = min(row_id) OVER copies
