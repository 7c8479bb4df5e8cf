-- Feed rows per month and criteria met.
SELECT ingest_month AS month_start,
    ['neither', 'outlet_only', 'country_only', 'both'][1 + local_outlet::INT + 2 * mentions_country::INT] AS basis,
    count(*) AS n_rows, count(DISTINCT gkgrecordid) AS n_ids, count(DISTINCT sourcecommonname) AS n_outlets,
    count(*) / sum(count(*)) OVER (PARTITION BY ingest_month) AS row_share
FROM feed
GROUP BY ingest_month, basis
