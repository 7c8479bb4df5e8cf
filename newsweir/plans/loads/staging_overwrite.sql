-- What staging holds after each landing.
WITH landed AS (
    SELECT 0 AS landing, gkgrecordid, v2themes FROM staging_batch
    UNION ALL
    SELECT CASE WHEN ingest_month = DATE '2020-05-01' THEN 1
            WHEN ingest_date = DATE '2020-06-02' THEN 2
            WHEN ingest_date BETWEEN DATE '2020-06-03' AND DATE '2020-06-17' THEN 3 END,
        gkgrecordid, v2themes
    FROM relevant
)
SELECT number::INT AS landing, count(landed.landing) AS n_rows, count(DISTINCT gkgrecordid) AS n_ids,
    count(landed.landing) - count(v2themes) AS n_null_themes, count(*) FILTER (v2themes = '') AS n_empty_themes
FROM range(4) AS landings(number) LEFT JOIN landed ON landed.landing = number
GROUP BY number
