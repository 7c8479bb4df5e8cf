-- Ids on both sides or on one, per month.
SELECT coalesce(first_month, month_start, date_trunc('month', loaded_at)::DATE) AS month_start,
    count(*) FILTER (gkgrecordid = gkg_record_id) AS n_both,
    count(*) FILTER (gkg_record_id IS NULL) AS n_feed_only,
    count(*) FILTER (gkgrecordid IS NULL) AS n_store_only
FROM (SELECT gkgrecordid, min(ingest_month) AS first_month FROM relevant WHERE gkgrecordid IS NOT NULL GROUP BY ALL)
FULL JOIN articles ON gkgrecordid = gkg_record_id
GROUP BY 1
