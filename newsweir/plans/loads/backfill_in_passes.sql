-- The months, cut greedily into passes of a fifth of their rows.
WITH RECURSIVE extracted AS (FROM relevant WHERE ingest_month IN (FROM months)),
first_months AS (SELECT min(ingest_month) AS month FROM extracted WHERE reason IS NULL GROUP BY gkgrecordid),
sized AS MATERIALIZED (
    SELECT month_start, row_number() OVER (ORDER BY month_start) AS place, count(row_id) AS n_rows,
        count(reason) AS n_bad, (SELECT count(*) FROM first_months WHERE month = month_start) AS n_new,
        ceil(sum(count(row_id)) OVER () / 5) AS budget
    FROM months LEFT JOIN extracted ON ingest_month = month_start
    GROUP BY month_start
),
cut AS (
    SELECT place, 1 AS pass_number, n_rows AS so_far FROM sized WHERE place = 1
    UNION ALL
    SELECT sized.place, pass_number + (so_far + n_rows > budget)::INT, n_rows + if(so_far + n_rows > budget, 0, so_far)
    FROM cut JOIN sized ON sized.place = cut.place + 1
)
SELECT pass_number, min(month_start) AS first_month, max(month_start) AS last_month, sum(n_rows)::BIGINT AS rows_loaded,
    sum(n_bad)::BIGINT AS rows_rejected, sum(n_new)::BIGINT AS rows_inserted, max(place) AS months_done,
    sum(sum(n_new)) OVER (ORDER BY pass_number)::BIGINT AS n_stored
FROM sized JOIN cut USING (place)
GROUP BY pass_number
