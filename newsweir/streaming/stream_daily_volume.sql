-- Relevant rows per publication day.
SELECT published_at::DATE AS published_day, count(*) AS n_rows, count(DISTINCT gkgrecordid) AS n_ids,
    count(*) FILTER (ingest_date > published_at::DATE) AS n_late, max(ingest_date) AS last_ingest_date
FROM relevant
WHERE gkgrecordid IS NOT NULL AND published_at IS NOT NULL
GROUP BY ALL
