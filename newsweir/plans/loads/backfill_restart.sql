-- The articles that an uninterrupted backfill adds.
SELECT gkgrecordid AS gkg_record_id, batch_start AS month_start, published_at, documentidentifier AS url,
    v2tone AS tone_raw
FROM batch_rows ANTI JOIN stored_articles ON gkgrecordid = stored_articles.gkg_record_id
WHERE granularity = 'month' AND is_kept AND NOT batch_fails
    AND batch_start IN (FROM months EXCEPT SELECT month_start FROM batch_control WHERE status = 'done')
QUALIFY batch_start = min(batch_start) OVER (PARTITION BY gkgrecordid)
