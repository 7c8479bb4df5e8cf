-- Ids by the days from publication to their first delivery.
SELECT delay_days, count(*) AS n_ids,
    sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT min(ingest_date - published_at::DATE)::INT AS delay_days
    FROM relevant
    WHERE gkgrecordid IS NOT NULL AND published_at IS NOT NULL
    GROUP BY gkgrecordid
)
GROUP BY delay_days
